"""Passages of evaluation items inside training documents.

Every item is cut into windows of consecutive words.  Their hashes are sent to
all executors in blocks of limited size, each document's windows are looked up
there, and a hit counts only when the words themselves are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import words as W
from spendlens.session import new_work_dir

WINDOW_WORDS = 10
BLOCK_WINDOWS = 150_000  # windows sent to the executors at once; each takes about 1 KB in every worker
_BITS = 22

FOUND = (
    "struct<n_words: long, spans: array<struct<first: long, last: long, first_byte: long, last_byte: long>>, items: array<string>>"
)
_SPAN = pa.struct([(n, pa.int64()) for n in ("first", "last", "first_byte", "last_byte")])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


@dataclass
class Windows:
    """Windows of some items: for each window length, texts and item ids by hash."""

    by_length: dict[int, dict[int, dict[bytes, set[str]]]] = field(default_factory=dict)
    count: int = 0

    def add(self, item: str, text: str, size: int) -> None:
        for block in W.blocks(pa.array([text]), W.ASCII_LOWER, W.ALNUM):
            length = min(size, len(block.starts))
            if length:
                for i, h in enumerate(W.windows(block.hashes, length).tolist()):
                    texts = self.by_length.setdefault(length, {}).setdefault(h, {})
                    texts.setdefault(_window_text(block, i, length), set()).add(item)
                    self.count += 1


def _window_text(block: W.Block, first: int, length: int) -> bytes:
    return b" ".join(block.data[s:e].tobytes() for s, e in zip(block.starts[first : first + length], block.ends[first : first + length]))


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[Windows]:
    """The items' windows in blocks of limited size; items come to the driver one partition at a time."""
    held = Windows()
    for item, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if item is not None and text:
            held.add(item, text, size)
            if held.count >= BLOCK_WINDOWS:
                yield held
                held = Windows()
    yield held


def search(texts: pa.Array, windows: Windows) -> pa.Array:
    """Number of words, merged hit spans and items found in each text."""
    tables = {}
    for length, known in windows.by_length.items():
        keys = np.array(list(known), np.uint64)
        maybe = np.zeros(1 << _BITS, bool)
        maybe[keys >> np.uint64(64 - _BITS)] = True
        tables[length] = maybe
    n_words, all_spans, all_items = [], [], []
    for block in W.blocks(texts, W.ASCII_LOWER, W.ALNUM):
        n_words.append(np.bincount(block.row, minlength=block.rows))
        change = np.zeros(len(block.starts) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for length, maybe in tables.items():
            hashes = W.windows(block.hashes, length)
            candidates = np.flatnonzero(maybe[hashes >> np.uint64(64 - _BITS)] & W.window_rows(block.row, length))
            for i in candidates.tolist():
                texts_of = windows.by_length[length].get(int(hashes[i]))
                found = texts_of and texts_of.get(_window_text(block, i, length))
                if found:
                    items.setdefault(int(block.row[i]), set()).update(found)
                    change[i] += 1
                    change[i + length] -= 1
        hit = np.append(np.cumsum(change[:-1]) > 0, False)
        # A span ends where hits stop or the next row begins.
        new_row = np.append(True, np.diff(block.row) != 0) if len(block.row) else np.zeros(0, bool)
        first = np.flatnonzero(hit[:-1] & (np.append(True, ~hit[:-2])[: len(new_row)] | new_row))
        last = np.flatnonzero(hit[:-1] & (~hit[1:] | np.append(new_row[1:], True)[: len(new_row)])) + 1
        word0, byte0 = block.word_offsets, block.offsets
        spans: list[list[dict]] = [[] for _ in range(block.rows)]
        for a, b in zip(first.tolist(), last.tolist(), strict=True):
            r = int(block.row[a])
            spans[r].append({
                "first": a - int(word0[r]), "last": b - int(word0[r]),
                "first_byte": int(block.starts[a] - byte0[r]), "last_byte": int(block.ends[b - 1] - byte0[r]),
            })
        all_spans += spans
        all_items += [sorted(items.get(r, ())) for r in range(block.rows)]
    counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(all_spans, pa.list_(_SPAN)), pa.array(all_items, pa.list_(pa.string()))], fields=list(_FOUND)
    )


def words_covered(spans: Column) -> Column:
    """Number of words inside any of the spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["last"]).alias("upto"),
            (a["n"] + F.greatest(F.lit(0).cast("long"), s["last"] - F.greatest(a["upto"], s["first"]))).alias("n"),
        ),
        lambda a: a["n"],
    )


def _searcher(windows: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(FOUND)
    def look(texts: pa.Array) -> pa.Array:
        return search(texts, windows.value)

    return look


def find_contamination(
    docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """`docs` with a `found` column: n_words, the hit spans, and the ids of items whose windows occur.

    Words are runs of letters, digits and non-ASCII characters, compared with A-Z
    in lower case.  An item of fewer than `size` words is one window.  Null or
    empty documents have no words; items without an id or words are ignored.
    Every row of `docs` is kept; an existing `found` column is replaced.  Items
    beyond one block are searched for in further passes over stored rows, so what
    executors hold stays bounded.
    """
    spark = docs.sparkSession
    out, earlier = docs.drop("found"), None
    for windows in item_windows(items, item_id, item_text, size):
        if earlier is not None:
            path = new_work_dir(spark, "contamination")
            out.write.parquet(path)
            out = spark.read.parquet(path)
        out = out.withColumn("__now", _searcher(spark.sparkContext.broadcast(windows))(F.col(text_col)))
        if earlier is None:
            out = out.withColumnRenamed("__now", "found")
        else:
            out = out.withColumn("found", F.struct(
                F.col("found.n_words"),
                F.concat("found.spans", "__now.spans").alias("spans"),
                F.array_union("found.items", "__now.items").alias("items"),
            )).drop("__now")
        earlier = out
    return out


def decontaminate(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, text_col: str = "text") -> DataFrame:
    """`docs` without the documents that hold a window of any item."""
    found = find_contamination(docs, items, size, text_col)
    return found.where(F.size("found.spans") == 0).drop("found")


def contamination_report(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, text_col: str = "text") -> DataFrame:
    """For each document: its words, the words hit, and the items found, as a count and a digest."""
    hit = words_covered(F.col("found.spans"))
    return find_contamination(docs.select("doc_id", text_col), items, size, text_col).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
