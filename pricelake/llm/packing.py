"""Pack documents into fixed-length training sequences with little padding.

Texts become token ids with an end id, and documents longer than a sequence are cut. Only a histogram
of the pieces' lengths reaches the driver. Lengths are placed there longest first, each into the open
pack that is shortest so far; packs with the same contents are counted, not listed. The resulting
patterns join the pieces by length and rank, so the cost of packing does not grow with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, read, saved
from pricelake.llm.tokens import tokenizer_file, word_tokenizer
from pricelake.sources.lookups import bounded_broadcast

END_ID = 1


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths that share a sequence, each with the number of sequences that follow it."""
    packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by free space; contents as linked pairs
    roomiest: list[int] = []

    def add(free: int, count: int, contents: tuple) -> None:
        if not packs[free]:
            heappush(roomiest, -free)
        packs[free].append((count, contents))

    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        while left and roomiest and -roomiest[0] >= length:
            free = -roomiest[0]
            count, contents = packs[free].pop()
            used = min(left, count)
            if used < count:
                packs[free].append((count - used, contents))
            if not packs[free]:
                heappop(roomiest)
            left -= used
            if free - length >= length:
                add(free - length, used, (length, contents))
            else:
                placed.append((free - length, used, (length, contents)))
        while left:
            each = min(capacity // length, left)
            contents: tuple = ()
            for _ in range(each):
                contents = (length, contents)
            placed.append((capacity - each * length, left // each, contents))
            left %= each
        for pack in placed:
            add(*pack)
    patterns = []
    for same in packs.values():
        for count, contents in same:
            lengths = []
            while contents:
                lengths.append(contents[0])
                contents = contents[1]
            patterns.append((count, lengths[::-1]))
    return patterns


def pattern_slots(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in each pattern: length, first and last rank that fill it, first sequence, offset."""
    taken: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + count - 1, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return slots


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's ids cut into pieces of at most `capacity`, numbered per task and length."""
    seen: dict[tuple[int, int], np.ndarray] = {}

    def cut(texts: pa.Array, doc_id: pa.Array) -> pa.RecordBatch:
        ids, bounds = word_tokenizer(tokenizer_path).encode(texts)
        sizes = np.diff(bounds) + 1
        joined = np.full(int(sizes.sum()), END_ID, np.uint32)
        begins = np.cumsum(sizes) - sizes
        inner = np.ones(len(joined), bool)
        inner[begins + sizes - 1] = False
        joined[inner] = ids
        pieces = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(sizes[row] - start, capacity)
        task = TaskContext.get()
        key = (task.taskAttemptId(), task.partitionId())
        if key not in seen:
            seen.clear()
            seen[key] = np.zeros(capacity + 1, np.int64)
        counts = seen[key]
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        firsts = np.searchsorted(ordered, ordered)
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - firsts + counts[ordered]
        counts += np.bincount(length, minlength=capacity + 1)
        ends = np.concatenate([[0], np.cumsum(length)]) * 4
        packed = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(joined)])
        return pa.RecordBatch.from_arrays(
            [doc_id.take(pa.array(row)), pa.array(start), pa.array(length), packed.cast(pa.binary()), pa.array(sizes[row]), pa.array(np.full(len(row), task.partitionId(), np.int64)), pa.array(rank)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "task", "task_rank"],
        )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, task long, task_rank long"
    return map_texts(documents, F.col(text_col), schema, cut, {"doc_id": F.col(id_col).cast("long")}, 8_000_000)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document's tokens in sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset. A null or empty text is its end id alone. Each
    row is a document of its own, repeated ids included; other columns are ignored. An empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    pieces = saved(token_pieces(documents, tokenizer_path, capacity, id_col, text_col), "token-pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("base"))
    histogram = {row["length"]: row["pieces"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = spark.createDataFrame(
        pattern_slots(pack_lengths(histogram, capacity)),
        "slot_length long, first_rank long, last_rank long, first_sequence long, offset long",
    )
    ranked = pieces.join(bounded_broadcast(bases), ["task", "length"]).withColumn("rank", F.col("base") + F.col("task_rank"))
    fits = (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    return ranked.join(F.broadcast(slots), fits).select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; each piece's ids as a checksum."""
    packed = pack_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
