"""Quality rules for documents: counts of words, symbols and lines, and repeated passages.

Repeats come from a suffix array over the words of each text in which any eight
words occur twice, sorted by prefix doubling.  The longest common prefixes of
neighbours in that order are the text's maximal repeats: their spans give the
share of repeated words, their lengths the longest repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spendlens.llm import words as W

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_REPEAT_WORDS = 100  # no passage of this many words may occur twice in a document

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(flags, dtype=np.int64))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_starts(hashes: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """Positions whose window of `size` words occurs at another position of the same row."""
    inside = W.window_rows(row, size)
    keys = W.windows(hashes, size) ^ W.mix(row[: len(inside)].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    maybe = np.zeros(1 << 20, bool)
    maybe[twice >> np.uint64(44)] = True
    candidates = np.flatnonzero(inside & maybe[keys >> np.uint64(44)])
    return candidates[np.isin(keys[candidates], twice)]


def suffix_order(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """All word positions in an order in which suffixes with the longest common prefix are neighbours.

    Prefix doubling: ranks by the first `depth` words order the suffixes by twice
    as many.  A word's first rank depends on its row, so rows don't mix.
    """
    n = len(hashes)
    rank = np.full(n + 1, -1, np.int64)
    word = np.unique(hashes ^ W.mix(row.astype(np.uint64) + np.uint64(1)), return_inverse=True)[1]
    order = np.argsort(word, kind="stable")
    new = np.append(True, np.diff(word[order]) != 0)
    # A suffix's rank is the place of the first one equal to it so far.
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    depth = 1
    while True:
        tied = np.append(False, np.diff(rank[order]) == 0)
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        own = order[at]
        own = own[np.lexsort((rank[np.minimum(own + depth, n)], rank[own]))]
        order[at] = own
        first, after = rank[own], rank[np.minimum(own + depth, n)]
        new = np.append(True, (np.diff(first) != 0) | (np.diff(after) != 0))
        rank[own] = at[np.flatnonzero(new)][np.cumsum(new) - 1]
        depth *= 2


def common_prefixes(hashes: np.ndarray, last: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of positions, the number of equal words from there on; `last` is where each pair's row ends."""
    length = np.zeros(len(a), np.int64)
    most = last - np.maximum(a, b)
    active = np.arange(len(a))
    step = 1
    # Words are compared in runs that double while they agree and halve afterwards.
    sums, power = _prefix_sums(hashes)
    while step <= (most.max() if len(most) else 0):
        step *= 2
    while step:
        fits = active[length + step <= most]
        p, q = a[fits] + length[fits], b[fits] + length[fits]
        shift = np.abs(q - p)
        one, two = sums[p + step] - sums[p], sums[q + step] - sums[q]
        first_is_lower = p <= q
        same = np.where(first_is_lower, one * power[shift] == two, two * power[shift] == one)
        length[fits[same]] += step
        step //= 2
    return length


def _prefix_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power = np.full(len(hashes) + 1, 0x9E3779B97F4A7C15, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    return np.append(np.uint64(0), np.cumsum(hashes * power[:-1])), power


def repeats(block: W.Block, size: int = REPEAT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the words inside repeated passages and the longest repeat's length."""
    starts = repeated_starts(block.hashes, block.row, size)
    covered, longest = np.zeros(block.rows, np.int64), np.zeros(block.rows, np.int64)
    if not len(starts):
        return covered, longest
    # Rows without repeats are left out, so what follows costs only what repeats.
    rows = np.unique(block.row[starts])
    keep = np.isin(block.row, rows)
    hashes, row = block.hashes[keep], block.row[keep]
    order = suffix_order(hashes, row)
    a, b = order[:-1], order[1:]
    together = row[a] == row[b]
    a, b = a[together], b[together]
    ends = np.searchsorted(row, row[a], side="right")
    common = common_prefixes(hashes, ends, a, b)
    long = common >= size
    a, b, common = a[long], b[long], common[long]
    change = np.zeros(len(hashes) + 1, np.int64)
    for at in (a, b):
        np.add.at(change, at, 1)
        np.add.at(change, at + common, -1)
    np.add.at(covered, row, np.cumsum(change[:-1]) > 0)
    np.maximum.at(longest, row[a], common)
    return covered, longest


def count_batch(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The columns of COUNTS for the rows of each block."""
    for block in W.blocks(texts, W.AS_IS, W.NON_SPACE):
        data, offsets = block.data, block.offsets
        characters = _per_row(W.NON_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
        breaks = np.flatnonzero(data == 10)
        starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        starts = starts[starts < len(data)]
        ends = np.append(starts[1:], len(data))
        ends = ends - ((ends > starts) & (data[ends - 1] == 10)) if len(ends) else ends
        worded = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
        starts, ends = starts[worded], ends[worded]
        row = np.searchsorted(offsets, starts, side="right") - 1
        lines = W.hash_spans(data, starts, ends) ^ W.mix(row.astype(np.uint64) + np.uint64(1))
        firsts = row[np.unique(lines, return_index=True)[1]]
        count = lambda r: np.bincount(r, minlength=block.rows)
        covered, longest = repeats(block)
        yield [count(block.row), characters, _per_row(_SYMBOL[data], offsets), count(row) - count(firsts), covered, longest]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    parts = list(count_batch(texts))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def base_failed(counts: Column) -> Column:
    """Fewer than 20 words, or more than 30 percent of the words in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def quality_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`doc_id` with the counts of its text, whether a basic rule failed, and whether it is kept.

    Words are runs of anything but white space.  A document is kept if it passes
    the basic rules and no passage of MAX_REPEAT_WORDS words occurs twice.  Null
    and empty texts have no words and are not kept.  Repeated rows are judged
    alike; columns other than doc_id are not carried.
    """
    counted = docs.select("doc_id", text_counts(F.col(text_col)).alias("c"))
    failed = base_failed(F.col("c"))
    return counted.select(
        "doc_id", *(F.col(f"c.{c}").alias(c) for c in COUNTS),
        failed.alias("base_failed"), (~failed & (F.col("c.longest_repeat") < MAX_REPEAT_WORDS)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that pass the rules of `quality_report`, with their own columns."""
    counts = "__counts"
    counted = docs.withColumn(counts, text_counts(F.col(text_col)))
    good = ~base_failed(F.col(counts)) & (F.col(f"{counts}.longest_repeat") < MAX_REPEAT_WORDS)
    return counted.where(good).drop(counts)
