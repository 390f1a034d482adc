"""Byte-level BPE by a rank file, run by sentencepiece: encode texts to ids and ids back to bytes.

The rank file's tokens become the pieces of a sentencepiece BPE model, each byte written as a printable
character and each piece scored by its negative rank, so merges happen in rank order. The model does not
normalise. Texts are split by the vocabulary's pattern first, and every match is encoded by itself.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.frames import list_array, map_texts, read
from pricelake.llm.tokens import byte_characters, gather, tokenizer_file

#: The split pattern of the vocabulary: English endings, words, numbers, marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space next to white space: only there does a split depend on more than one space.
_WIDE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}][\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: A chunk that the pattern takes as a whole.
_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: Remembered chunks take about 250 bytes each, in every Python worker.
MAX_CACHED_CHUNKS = 200_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message: an integer, a 32-bit float or length-delimited bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model with these tokens, in order, and an unknown piece behind them."""
    characters = byte_characters()
    pieces = [
        _field(1, _field(1, "".join(characters[b] for b in token).encode()) + _field(2, float(-rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)) + b"".join(
        _field(n, (1 << 64) - 1) for n in (41, 42, 43)
    )
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder of one rank file. Chunks between spaces are encoded once and remembered."""

    def __init__(self, path: str):
        self.tokens = read_ranks(path)
        self._characters = dict(enumerate(byte_characters()))
        self._split = regex.compile(PATTERN).findall
        self._known: dict[str, bytes] = {}
        self._sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self._bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    @cached_property
    def _processor(self):
        """The merging part, loaded by workers that encode; decoding needs the tokens alone."""
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))

    def _learn(self, chunks: list[str]) -> None:
        known, split, compound, fresh = self._known, self._split, [], []
        for chunk in chunks:
            if _ONE_WORD(chunk):
                fresh.append(chunk)
            else:
                parts = split(chunk)
                compound.append((chunk, parts))
                fresh += [part for part in parts if part not in known]
        fresh = list(set(fresh))
        characters = self._characters
        mapped = [part.encode().decode("latin-1").translate(characters) for part in fresh]
        for part, ids in zip(fresh, self._processor.encode(mapped, num_threads=1)):
            known[part] = array("i", ids).tobytes()
        for chunk, parts in compound:
            known[chunk] = b"".join([known[part] for part in parts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and each text's boundaries in them."""
        wide = pc.match_substring_regex(texts, _WIDE_SPACE)
        words = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        coded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        index = coded.indices.to_numpy().astype(np.int64)
        distinct = coded.dictionary.to_pylist()
        # A text's first chunk has no space before it; a text with wide space is one chunk.
        first = [distinct[i] for i in index[offsets[:-1]]]
        for row in np.flatnonzero(wide.to_numpy(zero_copy_only=False)):
            first[row] = texts[int(row)].as_py()
        chunks = [" " + word for word in distinct] + first
        index[offsets[:-1]] = len(distinct) + np.arange(len(first))
        if len(self._known) > MAX_CACHED_CHUNKS:
            self._known.clear()
        known = self._known
        self._learn(list({chunk for chunk in chunks if chunk not in known}))
        entries = [known[chunk] for chunk in chunks]
        for row in np.flatnonzero(wide.to_numpy(zero_copy_only=False)):
            known.pop(first[row], None)
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        counts = sizes[index]
        flat = np.frombuffer(b"".join(entries), np.int32)
        bounds = np.concatenate([[0], np.cumsum(counts)])[offsets]
        return gather(flat, (np.cumsum(sizes) - sizes)[index], counts), bounds

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return gather(self._bytes, (np.cumsum(self._sizes) - self._sizes)[ids], self._sizes[ids])

    def byte_sizes(self, ids: np.ndarray) -> np.ndarray:
        return self._sizes[ids]


_loaded: dict[str, ByteBpe] = {}


def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a rank file, built once per Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def encode_texts(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: one row per input row with doc_id and ids (array of int).

    Null and empty texts have no ids. Repeated rows stay; other columns are ignored.
    """

    def encode(texts: pa.Array, doc_id: pa.Array) -> pa.RecordBatch:
        ids, bounds = byte_bpe(ranks_path).encode(texts)
        return pa.RecordBatch.from_arrays([doc_id, list_array(pa.array(ids), bounds)], ["doc_id", "ids"])

    return map_texts(documents, F.col(text_col), "doc_id long, ids array<int>", encode, {"doc_id": F.col(id_col).cast("long")})


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ids back to bytes: the input's doc_id and ids, and `decoded` (binary; empty without ids)."""

    def run(batches):
        codec = byte_bpe(ranks_path)
        for batch in batches:
            step = 1000
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                column = part.column(1)
                ids = column.flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(codec.byte_sizes(ids))])
                rows = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
                data = pa.py_buffer(np.ascontiguousarray(codec.decode(ids)))
                bounds = pa.py_buffer(ends[rows].astype(np.int32))
                decoded = pa.Array.from_buffers(pa.binary(), len(column), [None, bounds, data])
                yield pa.RecordBatch.from_arrays([part.column(0), column, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode its ids, with digests of both."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(read(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
