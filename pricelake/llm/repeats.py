"""Find hashes that occur more than once in a corpus, and tell their owners.

A slice of texts sends its hashes as a few packed rows, one per bin of the hash range, so a shuffle moves
arrays and not single values. A hash that repeats within a slice is settled there and sent on twice only,
so however often a value occurs, its bin gets a few entries per slice. Settled entries travel in bins of
their own, one per slice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.frames import list_array

SCHEMA = "bin int, hashes binary, owners binary"
_NAMES = ["bin", "hashes", "owners"]
#: Owners of the two entries that stand for a hash already known to repeat.
_NOBODY = np.array([-(2**63), -(2**63) + 1])


def bin_count(spark: SparkSession) -> int:
    """Bins for a shuffle: a few per shuffle partition, so that they spread evenly."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sorted(hashes: np.ndarray, owners: np.ndarray, distinct: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries by hash, and whether each one's hash occurs again; with `distinct`, an owner counts once."""
    order = np.lexsort((owners, hashes)) if distinct else np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    if distinct and len(hashes):
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[fresh], owners[fresh]
    again = np.zeros(len(hashes), bool)
    equal = hashes[1:] == hashes[:-1]
    again[1:] |= equal
    again[:-1] |= equal
    return hashes, owners, again


def pack(hashes: np.ndarray, owners: np.ndarray, bins: int, distinct: bool = False) -> pa.RecordBatch:
    """Rows of SCHEMA for one slice's hashes (unsigned) and owners (signed); settled repeats have a bin below 0."""
    hashes, owners, again = _sorted(hashes, owners, distinct)
    settled = hashes[again]
    firsts = settled[np.r_[True, settled[1:] != settled[:-1]]] if len(settled) else settled
    sent = np.concatenate([hashes[~again], np.repeat(firsts, 2)])
    senders = np.concatenate([owners[~again], np.tile(_NOBODY, len(firsts))])
    order = np.argsort(sent, kind="stable")
    sent, senders = sent[order], senders[order]
    place = ((sent >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    cuts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(sent) else np.zeros(0, np.int64)
    ends = np.r_[cuts[1:], len(sent)]
    rows = [(int(place[a]), sent[a:b].tobytes(), senders[a:b].tobytes()) for a, b in zip(cuts, ends)]
    if len(settled):
        rows.append((-1 - int(np.add.reduce(settled) >> np.uint64(44)), settled.tobytes(), owners[again].tobytes()))
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], _NAMES)


def _by_owner(hashes: np.ndarray, owners: np.ndarray) -> pa.Table:
    order = np.argsort(owners, kind="stable")
    hashes, owners = hashes[order], owners[order]
    cuts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, np.int64)
    return pa.table({"owner": pa.array(owners[cuts], pa.int64()), "found": list_array(pa.array(hashes.view(np.int64)), np.r_[cuts, len(hashes)])})


def _settle(distinct: bool, repeated: bool) -> Callable[[pa.Table], pa.Table]:
    def settle(rows: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(rows["owners"].to_pylist()), np.int64)
        if rows["bin"][0].as_py() < 0:
            told = np.full(len(hashes), repeated)
        else:
            hashes, owners, again = _sorted(hashes, owners, distinct)
            told = (again if repeated else ~again) & (owners > _NOBODY[1])
        return _by_owner(hashes[told], owners[told])

    return settle


def tell_owners(packed: DataFrame, distinct: bool = False, repeated: bool = True) -> DataFrame:
    """(owner, found): the owner's hashes that occur again somewhere, or with repeated=False those that do not.

    With `distinct`, a hash must occur at another owner. An owner may get several rows.
    """
    return packed.groupBy("bin").applyInArrow(_settle(distinct, repeated), "owner long, found array<long>")
