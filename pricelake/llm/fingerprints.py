"""Document fingerprints from prefix hashes, which tell how far two texts agree without reading them.

A polynomial hash of every prefix of a text, modulo a prime, gives the hash of any span at once. The
fingerprint keeps the hashes of the first and last k characters for k on a geometric grid. Where two
fingerprints stop agreeing is found by binary search, which bounds the longest common extension of the
texts from either end. Between the ends, texts are cut into spans where the characters themselves say so, and
the fingerprint keeps a hash of each span. Equal passages so have equal spans wherever they stand.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.frames import read

PRIME = (1 << 31) - 1
BASE = 1_103_515_245
#: Grid points per doubling of the length.
STEPS = 8
#: Characters that decide whether a span ends behind them; one place in SPAN does, on average.
WINDOW = 8
SPAN = 32
#: Ends that follow another one more closely are passed over; longer spans are cut at this length.
SHORTEST, LONGEST = 8, 255

_GRID = np.unique(np.round(2 ** (np.arange(40 * STEPS) / STEPS)).astype(np.int64))
_tables: dict[int, np.ndarray] = {}


def _reduced(values: np.ndarray) -> np.ndarray:
    values = (values & PRIME) + (values >> 31)
    values = (values & PRIME) + (values >> 31)
    return np.where(values == PRIME, 0, values)


def _powers(base: int, size: int) -> np.ndarray:
    table = _tables.get(base, np.ones(1, np.int64))
    while len(table) < size:
        table = np.concatenate([table, _reduced(table * pow(base, len(table), PRIME))])
    _tables[base] = table
    return table


class Prefixes:
    """Hashes of all prefixes of a text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
        self.text, self.size = text, len(codes)
        self.sums = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(_reduced(codes * _powers(BASE, len(codes))[: len(codes)]), out=self.sums[1:])
        self.sums = _reduced(self.sums)


def _spans(size: int, prefix_at) -> str:
    """Length (8 bits) and hash (16 bits) of each span of the text, in order."""
    sums = prefix_at(np.arange(size + 1))
    back = _powers(pow(BASE, -1, PRIME), size + 1)
    windows = _reduced((sums[WINDOW:] - sums[:-WINDOW]) % PRIME * back[: max(size + 1 - WINDOW, 0)])
    ends = np.flatnonzero((windows * 0x9E3779B1 >> 16) % SPAN == 0) + WINDOW
    ends = ends[np.diff(ends, prepend=-SHORTEST) >= SHORTEST]
    edges = np.unique(np.concatenate([[0], ends, [size]]))
    pieces = -(-np.diff(edges) // LONGEST)
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(edges[:-1], pieces) + (np.arange(len(first)) - first) * LONGEST
    stops = np.append(starts[1:], size)[: len(starts)]
    hashes = _reduced((sums[stops] - sums[starts]) % PRIME * back[starts])
    marks = ((stops - starts) << 16 | hashes & 0xFFFF).astype(">u4")
    return base64.b64encode(marks.view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()).decode()


def _shared_between(left: str, right: str, start: int, end: int) -> int:
    """Characters in equal spans of two texts, without their first `start` and last `end` characters."""
    counts = []
    for spans in (left, right):
        marks = np.frombuffer(base64.b64decode(spans), np.uint8).reshape(-1, 3).astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])
        stops = np.cumsum(marks >> 16)
        size = int(stops[-1]) if len(stops) else 0
        counts.append(Counter(marks[(stops - (marks >> 16) >= start) & (stops <= size - end)].tolist()))
    return sum((mark >> 16) * count for mark, count in (counts[0] & counts[1]).items())


def fingerprint(size: int, prefix_at) -> str:
    """The fingerprint of a text of `size` characters whose prefix hashes `prefix_at(lengths)` gives."""
    grid = _GRID[: np.searchsorted(_GRID, size)]
    whole = int(prefix_at(np.array([size]))[0])
    rest = size - grid
    tails = _reduced((whole - prefix_at(rest)) % PRIME * _powers(pow(BASE, -1, PRIME), size + 1)[rest])
    marks = np.concatenate([prefix_at(grid), tails])
    return f"{size:x}.{whole:08x}." + (marks & 0xFFFF).astype(">u2").tobytes().hex() + "." + _spans(size, prefix_at)


def _common(left: str, right: str) -> int:
    """Number of leading marks (4 digits each) that agree, by binary search: once apart, prefixes stay apart."""
    low, high = 0, min(len(left), len(right)) // 4
    while low < high:
        middle = (low + high + 1) // 2
        if left[4 * middle - 4 : 4 * middle] == right[4 * middle - 4 : 4 * middle]:
            low = middle
        else:
            high = middle - 1
    return low


def likeness(left: str, right: str) -> float:
    """Share of the longer text that both texts have in common, at their ends or in equal spans between, from 0 to 1."""
    if left == right:
        return 1.0
    sizes, marks, spans = [], [], []
    for print_ in (left, right):
        size, _, grid, inner = print_.split(".")
        spans.append(inner)
        sizes.append(int(size, 16))
        marks.append((grid[: len(grid) // 2], grid[len(grid) // 2 :]))
    if not min(sizes):
        return 0.0
    start, end = (int(_GRID[n - 1]) if n else 0 for n in (_common(*ends) for ends in zip(*marks)))
    shared = start + end + _shared_between(*spans, start, end)
    return min(shared, min(sizes)) / max(sizes)


def _compared(own: Prefixes, following: Prefixes) -> tuple:
    """The text with its last third replaced by the start of the following text, and both likenesses."""
    cut = own.size - own.size // 3
    taken = min(own.size // 3, following.size)
    scale = int(_powers(BASE, cut + 1)[cut])

    def edited_at(lengths: np.ndarray) -> np.ndarray:
        later = _reduced(following.sums[np.clip(lengths - cut, 0, taken)] * scale)
        return _reduced(own.sums[np.minimum(lengths, cut)] + later)

    mark = fingerprint(own.size, own.sums.__getitem__)
    edited_mark = fingerprint(cut + taken, edited_at)
    next_mark = fingerprint(following.size, following.sums.__getitem__)
    edited = own.text[:cut] + following.text[:taken]
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return own.size, digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark)


def _walk(batches):
    """Compare each row with the one behind it in its range; guests only serve as the last row's next."""
    fields = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    waiting = None  # the row whose next row has not come yet
    for batch in batches:
        out = []
        for part, guest, doc_id, text in zip(*(column.to_pylist() if i < 3 else column for i, column in enumerate(batch.columns))):
            if guest and (waiting is None or waiting[0] != part):
                continue
            current = Prefixes(text.as_py())
            if waiting is not None and waiting[0] == part:
                out.append((waiting[1], *_compared(waiting[2], current)))
            waiting = None if guest else (part, doc_id, current)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], fields)


def compare_neighbours(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited text, and compare with the next document by descending id.

    The edited text has its last third replaced by the start of the next document; the last document's
    next is the first. Null texts are empty, null ids come last, rows with equal ids are ordered by text,
    and a lone document is its own next. Texts are shuffled once, by ranges of ids; each range also gets
    the first document of the range behind it.
    """
    spark = documents.sparkSession
    lowest = F.lit(-(2**63))
    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumn("key", F.coalesce("doc_id", lowest))
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    edges = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(len(edges) - np.searchsorted(edges, keys, side="right"))

    firsts = [(row["part"], row["first"]) for row in
              rows.select("key", range_of("key").alias("part")).groupBy("part").agg(F.max("key").alias("first")).orderBy("part").collect()]
    hosts = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}  # the range ahead of each first row
    guests = spark.createDataFrame(list(hosts.items()) or [(0, 0)], "key long, host int")
    own = rows.withColumn("part", range_of("key")).withColumn("guest", F.lit(False))
    invited = rows.join(F.broadcast(guests), "key").groupBy("host").agg(F.min(F.struct(F.bitwise_not("key").alias("order"), "text", "doc_id")).alias("row"))
    visitors = invited.select(F.col("host").alias("part"), F.lit(True).alias("guest"), "row.doc_id", "row.text")
    everyone = own.select("part", "guest", "doc_id", "text").unionByName(visitors)
    ordered = everyone.repartition(ranges, "part").sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInArrow(
        _walk,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_neighbours(read(spark, root, "documents"))
