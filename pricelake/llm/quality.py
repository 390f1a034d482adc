"""Quality scores from hashed word n-grams and a logistic regression.

Features are single words and word pairs, and the same for word shapes (which kinds of characters a word
holds, and whether it repeats the word before). They are hashed into a fixed table of weights, learnt by
follow-the-regularised-leader updates. A text's score is the sparse dot product of its n-gram
frequencies with the weights.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, read
from pricelake.llm.words import mix, pair_up, slices, text_bytes, word_hashes, word_spans

TABLE_BITS = 18
KEEP_FROM = 0.3
#: Labelled documents that the weights are fitted on at most.
TRAINING_ROWS = 8_000
#: Rows whose id has this remainder of its checksum are held out from training.
FOLDS = 5

_KINDS = np.zeros(256, np.uint64)
for _byte in range(0x21, 0x7F):
    _character = chr(_byte)
    _kind = 0 if _character.islower() else 1 if _character.isupper() else 2 if _character.isdigit() else 3 + _byte % 48
    _KINDS[_byte] = 1 << _kind
_KINDS[128:] = 1 << 60
_REPEATED = np.uint64(1 << 61)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table positions of the n-grams, one column per word, and each text's first word."""
    data, bounds = text_bytes(texts)
    starts, ends, first = word_spans(data, bounds)
    if not len(starts):
        return np.zeros((4, 0), np.int64), first
    words = word_hashes(data, starts, ends, lower=True)
    shapes = np.bitwise_or.reduceat(_KINDS[data], starts)
    before = np.zeros(len(words), np.uint64)
    before[1:] = words[:-1]
    begins = first[:-1][first[:-1] < len(words)]
    before[begins] = 0
    shapes[words == before] |= _REPEATED
    shapes = mix(shapes + np.uint64(1))
    shape_before = np.zeros(len(words), np.uint64)
    shape_before[1:] = shapes[:-1]
    shape_before[begins] = 0
    grams = np.stack([words, pair_up(before, words), shapes, pair_up(shape_before, shapes)])
    return (grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64), first


def fit(examples: Iterable[tuple[str, int]], epochs: int = 4, alpha: float = 0.5, l1: float = 0.0005, l2: float = 0.001) -> np.ndarray:
    """Learn the weight table from (text, label) pairs; the last entry is the bias."""
    rows = []
    for text, label in examples:
        grams, _ = features(pa.array([text]))
        positions, counts = np.unique(grams, return_counts=True)
        values = np.append(counts / max(grams.shape[1], 1), 1.0)
        rows.append((np.append(positions, 1 << TABLE_BITS), values, label))
    size = (1 << TABLE_BITS) + 1
    gradient_sum, squares = np.zeros(size), np.zeros(size)

    def weights(at) -> np.ndarray:
        z, n = gradient_sum[at], squares[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((0.1 + np.sqrt(n)) / alpha + l2))

    order = random.Random(7)
    for _ in range(epochs):
        order.shuffle(rows)
        for positions, values, label in rows:
            current = weights(positions)
            gradient = (1 / (1 + np.exp(-np.clip(current @ values, -30, 30))) - label) * values
            squared = gradient * gradient
            rate = (np.sqrt(squares[positions] + squared) - np.sqrt(squares[positions])) / alpha
            gradient_sum[positions] += gradient - rate * current
            squares[positions] += squared
    return weights(slice(None))


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The score (0 to 1) of each text without nulls."""
    grams, first = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[grams].sum(axis=0, dtype=np.float64))])
    totals = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
    return 1 / (1 + np.exp(-np.clip(totals + weights[-1], -30, 30)))


def score_texts(documents: DataFrame, table: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts get the score of the bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(table.astype(np.float32))

    def score(texts: pa.Array, doc_id: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([doc_id, pa.array(scores(texts, shared.value))], ["doc_id", "score"])

    return map_texts(documents, F.col(text_col), "doc_id long, score double", score, {"doc_id": F.col(id_col).cast("long")})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; documents without an id are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def fit_on_labels(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from at most `rows` labelled documents, drawn by a hash of their ids.

    Rows held out, without a label or without an id are not used. Without any rows all scores are 0.5.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    drawn = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "quality")
    examples = sorted(((row["doc_id"], row["text"], row["quality"]) for row in joined.toLocalIterator()))
    return fit((text, label) for _, text, label in examples)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    documents = read(spark, root, "documents")
    scored = score_texts(documents, fit_on_labels(documents, read(spark, root, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def keep_good(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """The documents that score at least KEEP_FROM, with all their columns; each row is judged by its own text.

    Null texts score as empty ones.
    """
    shared = documents.sparkSession.sparkContext.broadcast(table.astype(np.float32))
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(place), "")
            for start, stop in slices(texts):
                good = scores(texts.slice(start, stop - start), shared.value) >= KEEP_FROM
                yield batch.slice(start, stop - start).filter(pa.array(good))

    return documents.mapInArrow(keep, documents.schema)
