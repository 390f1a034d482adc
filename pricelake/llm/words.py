"""Vectorised word hashing over Arrow string columns, shared by the operators that compare word sequences.

A word is a run of bytes other than the space and the control characters 0x09 to 0x0D. Hashes are
64-bit and the same in every task and run. Temporaries stay small however long a text is: texts are
taken in slices, and words are hashed in blocks of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
BLOCK_BYTES = 1 << 17

_RANDOM = np.random.Generator(np.random.PCG64(20_240_601))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_ASCII = np.arange(256, dtype=np.uint8)
_LOWER_ASCII[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column with about `limit` bytes each; a longer text stands alone."""
    ends = np.frombuffer(column.buffers()[1], np.int32 if column.type == pa.string() else np.int64)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop
        row = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and the rows' boundaries in them."""
    ends = np.frombuffer(column.buffers()[1], np.int32 if column.type == pa.string() else np.int64)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word index (one entry more than rows)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = inside[inner]
    stops[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, optionally with A-Z lowered."""
    codes = _BYTE_CODES[_LOWER_ASCII] if lower else _BYTE_CODES
    out = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        low = starts[word]
        stop = max(int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")), word + 1)
        size = int(ends[stop - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low : low + size]] * _power_table(_BASE, size + 1)[:size], out=sums[1:])
        first = starts[word:stop] - low
        hashed = sums[ends[word:stop] - low] - sums[first]
        out[word:stop] = hashed * _power_table(_INVERSE, size + 1)[first]
        word = stop
    return mix(out)


def pair_up(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two adjoining windows from the hashes of each."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` words, built by doubling shorter runs. Runs may cross texts."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    size, hashed = 1, words
    while size < length:
        step = min(size, length - size)
        hashed = pair_up(hashed[: len(hashed) - step], hashed[step:])
        size += step
    return hashed
