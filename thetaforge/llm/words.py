"""Words of Arrow text columns as numpy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return, with ``A-Z`` lower-cased. Words are
represented by 64-bit hashes that depend only on their bytes, so every
executor gives a word the same number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18  # text handled at once; one longer text makes a block of its own

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)  # ASCII signs and white space
NOT_ALPHANUMERIC[[b for b in range(128) if not chr(b).isalnum()]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), np.uint64(0x5851F42D4C957F2D), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (one
    more entry than texts). A null counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batch: pa.RecordBatch, text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts fit ``block_bytes``."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + block_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of a block of texts. ``first[i]:first[i + 1]`` are text i's."""

    data: np.ndarray  # lower-cased bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    offsets: np.ndarray  # where each text starts in ``data``


def words_of(column: pa.Array, breaks: np.ndarray = _SPACE) -> Words:
    """Words of each text; ``breaks`` marks the (lower-cased) bytes that part them."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(column) + 1, dtype=np.int64), offsets)
    inside = ~breaks[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    return Words(data, start, end, span_hashes(data, start, end), np.searchsorted(start, offsets), offsets)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; spans are in order and do not overlap."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    length = end - start
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    codes = _BYTE_CODE[data[np.repeat(start, length) + place]] * _powers(int(length.max()))[place]
    return mix(np.add.reduceat(codes, np.cumsum(length) - length) + length.astype(np.uint64) * _STEP)
