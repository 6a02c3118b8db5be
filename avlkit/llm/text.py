"""Whole blocks of texts as flat byte arrays, for the operators that run in Python workers.

Spark hands a task its texts in Arrow batches. Looping over words in Python would cost
more than the rest of the work, so a batch is cut into blocks of half a megabyte, and
words, their hashes and n-grams of a block come from array operations over its bytes.
A text longer than a block is a block of its own; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 512 << 10
WHITE_SPACE = " \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in WHITE_SPACE]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# One random odd number for each byte value, and the base of the polynomial hash of words.
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Adds row_key, a hash of the columns, null or not.

    Tables may repeat an id, with the same text or another. Results that were worked out
    apart from their rows are joined back on the id and this key, so that each row gets
    exactly one result.
    """
    return docs.withColumn("row_key", F.xxhash64(*columns))


@dataclass
class Block:
    """Some rows of a batch: their positions in it, all their bytes, and where each text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def blocks(batch: pa.RecordBatch, name: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a batch in blocks of at most block_bytes, or of one longer text. A null is an empty text."""
    column = batch.column(batch.schema.get_field_index(name))
    wide = pa.types.is_large_binary(column.type)
    _, ends, values = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes, so that any part of them can be used."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


@dataclass
class Words:
    """The words of a block: byte ranges, and in bounds the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(block: Block) -> Words:
    """The runs of bytes that are not ASCII white space, in each text by itself."""
    solid = np.empty(len(block.data) + 2, bool)
    solid[0] = solid[-1] = False
    np.logical_not(_IS_SPACE[block.data], out=solid[1:-1])
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    joints = block.offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(block.data))]
    opens[joints] = solid[joints + 1]
    closes[joints - 1] = solid[joints]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hashes of the words' bytes, the same in every block, task and run."""
    return range_hashes(_BYTE_VALUES[data], words.starts, words.ends)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges of a sequence; equal ranges have equal hashes, wherever they are."""
    global _powers
    size = len(values)
    if len(_powers) <= size:
        steps = np.full(max(size, BLOCK_BYTES) + 1, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * _powers[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[size - starts] * _inverse_power(size))


def _inverse_power(n: int) -> np.uint64:
    return np.uint64(pow(pow(_BASE, n, 1 << 64), -1, 1 << 64))


def word_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n neighbouring words, those that cross texts included."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    total = hashes[:last].copy()
    for k in range(1, n):
        total *= np.uint64(0xC2B2AE3D27D4EB4F)
        total += hashes[k : k + last]
    return mix(total)
