"""Training files of token ids: packed matrices with segment boundaries and position resets.

Every task packs the documents it reads, a bounded group at a time: pieces go longest first into the row
with the least free space that still holds them. A segment tree over free space finds that row. Long
documents are split, never shortened, so the ids of all pieces in order give the documents back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, read
from pricelake.llm.packing import END_ID
from pricelake.llm.tokens import gather, tokenizer_file, word_tokenizer

#: Bytes of text packed together; the padding of a group is about half a row.
GROUP_BYTES = 8_000_000


class FreeSpace:
    """Rows by free space, with a segment tree that finds the least free space of at least a length."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The fullest row that holds `length` more, with its free space; None if no row does."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.rows[free].pop(), free


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces by row, each row holding at most `capacity`."""
    space, rows = FreeSpace(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = space.take(length)
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        row, free = found
        rows[row].append(piece)
        if free > length:
            space.put(free - length, row)
    return rows


def token_matrices(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per packed sequence, ready to be written as Parquet.

    input_ids holds `capacity` little-endian unsigned 16-bit ids, padded with 0 behind the last segment;
    cumulative_lengths starts with 0 and ends with the ids used; positions (one per id, unsigned 16-bit)
    restart at 0 in every segment; doc_ids and starts tell which part of which document a segment is. Null
    and empty texts are their end id alone; repeated rows are packed each for itself.
    """

    def pack(texts: pa.Array, doc_id: pa.Array) -> pa.RecordBatch:
        ids, bounds = word_tokenizer(tokenizer_path).encode(texts)
        ids = np.insert(ids, bounds[1:], END_ID).astype("<u2")
        sizes = np.diff(bounds) + 1
        pieces = -(-sizes // capacity)
        document = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(sizes[document] - start, capacity)
        begin = (np.cumsum(sizes) - sizes)[document] + start
        matrix, positions, ends, owners, offsets = [], [], [], [], []
        names = doc_id.to_numpy(zero_copy_only=False)
        for row in best_fit(length, capacity):
            used = length[row]
            cumulative = np.concatenate([[0], np.cumsum(used)])
            line, place = np.zeros((2, capacity), "<u2")
            line[: cumulative[-1]] = gather(ids, begin[row], used)
            place[: cumulative[-1]] = np.arange(cumulative[-1]) - np.repeat(cumulative[:-1], used)
            matrix.append(line.tobytes())
            positions.append(place.tobytes())
            ends.append(cumulative)
            owners.append(names[document[row]])
            offsets.append(start[row])
        columns = [pa.array(matrix, pa.binary()), pa.array(positions, pa.binary()), pa.array(ends, pa.list_(pa.int32())),
                   pa.array(owners, pa.list_(pa.int64())), pa.array(offsets, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["input_ids", "positions", "cumulative_lengths", "doc_ids", "starts"])

    schema = "input_ids binary, positions binary, cumulative_lengths array<int>, doc_ids array<long>, starts array<long>"
    return map_texts(documents, F.col(text_col), schema, pack, {"doc_id": F.coalesce(F.col(id_col).cast("long"), F.lit(-1))}, GROUP_BYTES)


def document_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return token_matrices(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
