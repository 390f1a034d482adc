"""Remove passages that occur more than once, word for word, anywhere in the corpus.

A window of words can only repeat if the shorter windows in it do. So the search goes up level by level:
windows repeated at one length are extended to twice that length, until the full length is reached or none
is left. At the shorter lengths one window speaks for its neighbours: of all short windows inside a full one,
the one with the smallest hash is looked up, which picks the same place wherever the passage occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import repeats
from pricelake.llm.frames import map_texts, read, row_key, saved
from pricelake.llm.words import text_bytes, window_hashes, word_hashes, word_spans
from pricelake.sources.lookups import bounded_broadcast

_LARGEST = np.uint64(2**64 - 1)
#: Documents whose ids are sent to every task, to pick their texts out without a shuffle.
MAX_LISTED_DOCUMENTS = 10_000_000
#: Windows of fewer words are not looked up, except at half the full length.
SHORTEST = 16


def search_lengths(length: int) -> list[int]:
    """Window lengths from the first level to the full length, two at least, each at most twice the one before."""
    if length < 2:
        raise ValueError("a passage has at least two words")
    lengths = [(length + 1) // 2, length]
    while (lengths[0] + 1) // 2 >= SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The least or greatest of every `size` values in a row, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


class Windows:
    """The words of a slice of texts, and which full windows lie within one text."""

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.data, bounds = text_bytes(texts)
        self.starts, self.ends, self.first = word_spans(self.data, bounds)
        self.words = word_hashes(self.data, self.starts, self.ends)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        count = max(len(self.words) - length + 1, 0)
        self.whole = self.row[:count] == self.row[length - 1 :]

    def speakers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of `size` words, and for every full window the least hash inside it."""
        hashes = window_hashes(self.words, size)
        return hashes, _sliding(hashes, self.length - size + 1, np.minimum)

    def places(self, hashes: np.ndarray, least: np.ndarray, live: np.ndarray) -> np.ndarray:
        """Positions of the short windows that speak for at least one live full window."""
        reach = len(hashes) - len(least)
        masked = np.where(live, least, 0)
        spread = np.concatenate([np.zeros(reach, np.uint64), masked, np.zeros(reach, np.uint64)])
        return np.flatnonzero((_sliding(spread, reach + 1, np.maximum) == hashes) & (hashes > 0))


def _members(values: np.ndarray, found: pa.Array) -> np.ndarray:
    """Which values are among the listed hashes of any row."""
    known = np.unique(found.flatten().to_numpy().view(np.uint64))
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    return known[at] == values


def _live(windows: Windows, levels: list[int], found: dict[str, pa.Array]) -> np.ndarray:
    """Full windows whose speakers repeated at all levels so far."""
    live = windows.whole.copy()
    for size in levels:
        live &= _members(windows.speakers(size)[1], found[f"at_{size}"])
    return live


def repeated_windows(documents: DataFrame, length: int) -> tuple[DataFrame | None, list[int]]:
    """For each document with candidates: the hashes that repeated at each shorter length, and the full windows that did not.

    `documents` has key and text. None if nothing repeats at some level.
    """
    bins = repeats.bin_count(documents.sparkSession)
    *shorter, full = search_lengths(length)
    state, levels = None, []
    for size in [*shorter, full]:
        last, passed = size == full, list(levels)

        def look(texts: pa.Array, key: pa.Array, **found: pa.Array) -> pa.RecordBatch | None:
            windows = Windows(texts, full)
            if not windows.whole.any():
                return None
            live = _live(windows, passed, found)
            hashes, least = windows.speakers(size)
            places = np.flatnonzero(live) if last else windows.places(hashes, least, live)
            return repeats.pack(hashes[places], key.to_numpy()[windows.row[places]], bins)

        rows = documents if state is None else with_state(documents, state)
        keep = {"key": F.col("key")} | {f"at_{level}": F.col(f"at_{level}") for level in passed}
        packed = map_texts(rows, F.col("text"), repeats.SCHEMA, look, keep)
        told = repeats.tell_owners(packed, repeated=not last)
        told = told.groupBy("owner").agg(F.flatten(F.collect_list("found")).alias(f"at_{size}")).withColumnRenamed("owner", "key")
        if state is None:
            state = saved(told, "repeated-windows")
        else:
            state = saved(state.join(told, "key", "left" if last else "inner"), "repeated-windows")
        levels.append(size)
        if state.isEmpty():
            return None, levels
    return state, levels


def with_state(documents: DataFrame, state: DataFrame) -> DataFrame:
    """Only the documents that have candidates, with what is known of them."""
    listed = bounded_broadcast(state.select("key"), MAX_LISTED_DOCUMENTS)
    return documents.join(listed, "key", "left_semi").join(state, "key")


def cut_repeated_passages(documents: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a run of `length` words that also starts anywhere else.

    Returns doc_id, n_words, n_removed and kept, the remaining words joined by one space. Every row is a
    document, repeated rows included, which therefore lose all their runs. Null texts have no words.
    """
    rows = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("key"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    state, levels = repeated_windows(rows, length)
    schema = "doc_id long, n_words long, n_removed long, kept string"

    def cut(texts: pa.Array, doc_id: pa.Array, **found: pa.Array) -> pa.RecordBatch:
        windows = Windows(texts, length)
        covered = np.zeros(len(windows.words), bool)
        if found and windows.whole.any():
            *shorter, full = levels
            live = _live(windows, shorter, found)
            live &= ~_members(window_hashes(windows.words, full), found[f"at_{full}"])
            edges = np.zeros(len(covered) + 1, np.int64)
            edges[: len(live)] += live
            edges[length : length + len(live)] -= live
            covered = np.cumsum(edges)[:-1] > 0
        kept = []
        data = windows.data.tobytes()
        starts, ends = windows.starts.tolist(), windows.ends.tolist()
        for a, b in zip(windows.first[:-1].tolist(), windows.first[1:].tolist()):
            here = range(a, b) if not covered[a:b].any() else (np.flatnonzero(~covered[a:b]) + a).tolist()
            kept.append(b" ".join([data[starts[i] : ends[i]] for i in here]).decode())
        sums = np.concatenate([[0], np.cumsum(covered)])
        removed = sums[windows.first[1:]] - sums[windows.first[:-1]]
        return pa.RecordBatch.from_arrays([doc_id, pa.array(np.diff(windows.first)), pa.array(removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    keep = {"doc_id": F.col("doc_id")}
    if state is None:
        return map_texts(rows, F.col("text"), schema, cut, keep)
    listed = bounded_broadcast(state.select("key"), MAX_LISTED_DOCUMENTS)
    clean = map_texts(rows.join(listed, "key", "left_anti"), F.col("text"), schema, cut, keep)
    found = {f"at_{size}": F.col(f"at_{size}") for size in levels}
    return clean.unionByName(map_texts(with_state(rows, state), F.col("text"), schema, cut, keep | found))


def without_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """The documents with repeated passages cut out; texts without any stay as they are, white space included.

    Each row is cut by its own text, so repeated and missing ids do not matter. All columns stay.
    """
    row = row_key(documents["doc_id"], documents["text"])
    keyed = documents.select(row.alias("row"), "text")
    cut = cut_repeated_passages(keyed, length, id_col="row").where("n_removed > 0").select(F.col("doc_id").alias("row"), "kept")
    changed = saved(cut.dropDuplicates(["row"]), "cut-texts")
    joined = documents.join(changed, row == changed["row"], "left")
    text = F.coalesce(changed["kept"], documents["text"]).alias("text")
    return joined.select(*[text if name == "text" else documents[name] for name in documents.columns])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 35 words and more that occur elsewhere."""
    cut = cut_repeated_passages(read(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
