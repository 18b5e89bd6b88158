"""Columnar text handling shared by the corpus operators.

Texts arrive in Arrow batches. A *block* is a bounded run of rows seen as one byte array
with row offsets, so that words and n-grams of many documents are found by a few numpy
passes. Words are maximal runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; a word never crosses a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 2 << 20  # text bytes handled at once; a longer document forms its own block
SMALL_BLOCK = 1 << 19  # for operators with many arrays as long as the text
BLOCK_ROWS = 4096

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def release_memory() -> None:
    """Give back what Arrow holds free; a Python worker outlives its task and serves other stages too."""
    pa.default_memory_pool().release_unused()


@dataclass
class Block:
    """Rows ``first`` to ``first + len(starts) - 1`` of a batch as bytes."""

    first: int
    data: np.ndarray      # uint8, the texts one after the other
    offsets: np.ndarray   # int64, one more than there are rows

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of about ``limit`` bytes; NULL counts as empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    if texts.null_count:   # filling copies all texts of the batch
        texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), row + BLOCK_ROWS, len(texts))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def byte_values(lower: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; equal for both cases of A-Z if ``lower``."""
    values = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values[LOWER] if lower else values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(n + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


class RangeHash:
    """64-bit hashes of any byte ranges of a block, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        size = SMALL_BLOCK if len(data) <= SMALL_BLOCK else 1 << max(21, int(len(data)).bit_length())
        self.power, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values(lower)[data] * self.power[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


@dataclass
class Words:
    """Every word of a block: byte range, row, and for each row its first word."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray   # int64, one more than there are rows

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(block: Block) -> Words:
    inside = ~IS_SPACE[block.data]
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    begins, ends = inside.copy(), inside.copy()
    if n:
        begins[1:] &= ~inside[:-1] | edge[1:n]
        ends[:-1] &= ~inside[1:] | edge[1:n]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, block.offsets)
    return Words(start, np.flatnonzero(ends) + 1, np.repeat(np.arange(block.rows), np.diff(first)), first)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; shorter than the input by ``size - 1``."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + values[i:i + n]) + np.uint64(i + 1)
    return out


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, 0 for rows without any."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[first[1:]] - total[first[:-1]]
