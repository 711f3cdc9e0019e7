"""Words of many texts at once, as numpy arrays of byte positions and 64-bit hashes.

A block is the UTF-8 bytes of consecutive rows.  Finding words and hashing
them takes a few passes over the block's bytes, whatever the number of rows,
so a task never loops over words in Python.  Blocks are cut by bytes, not by
rows: memory stays bounded when a batch holds very long texts.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_PIECE = 1 << 19

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
ASCII_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
AS_IS = _BYTES.copy()

# Letters, digits and every non-ASCII character; used after lower-casing.
ALNUM = (_BYTES >= 0x80) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD1342543DE82EF95)
_powers: dict[int, np.ndarray] = {}


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of limited size, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers wait for their next task, perhaps through long stages of the JVM alone,
    and would keep it all that time.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept between calls for the usual size."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _PIECE), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= _PIECE:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Block:
    """Words of rows `first` .. `first + rows - 1` of a batch."""

    first: int
    rows: int
    data: np.ndarray  # the rows' bytes after case folding
    offsets: np.ndarray  # rows + 1 byte offsets into data
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    row: np.ndarray  # row of each word, from 0 in this block
    hashes: np.ndarray | None  # 64-bit hash of each word's bytes

    @property
    def word_offsets(self) -> np.ndarray:
        """rows + 1 word positions: where each row's words begin."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def row_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and rows + 1 offsets; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of every word; a word never crosses a row's end."""
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes give equal hashes.  Spans are in order."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE, side="right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[lo:hi]] * _power_table(_BASE, hi - lo)[: hi - lo], out=sums[1:])
        s = starts[i:j] - lo
        out[i:j] = (sums[ends[i:j] - lo] - sums[s]) * _power_table(_BASE_INVERSE, hi - lo)[s]
        i = j
    return mix(out)


def blocks(
    column: pa.Array, fold: np.ndarray, is_word: np.ndarray, hashed: bool = True, max_bytes: int = BLOCK_BYTES
) -> Iterator[Block]:
    """The column's rows in blocks of about `max_bytes`; a longer text is a block of its own."""
    data, offsets = row_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        own = offsets[first : last + 1] - offsets[first]
        part = fold[data[offsets[first] : offsets[last]]]
        starts, ends = find_words(part, own, is_word)
        row = np.searchsorted(own, starts, side="right") - 1
        yield Block(first, last - first, part, own, starts, ends, row, hash_spans(part, starts, ends) if hashed else None)
        first = last
    del data, offsets
    release_memory()


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words; the caller drops windows that cross rows."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _WINDOW_BASE
        out += hashes[k : k + n]
    return mix(out)


def window_rows(row: np.ndarray, size: int) -> np.ndarray:
    """Whether the window that starts at each word lies within one row."""
    n = len(row) - size + 1
    return row[:n] == row[size - 1 :] if n > 0 else np.zeros(0, bool)
