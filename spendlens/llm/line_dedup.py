"""Removal of passages that repeat, line for line, within and across documents.

Every document is a sequence of line ids.  Prefix doubling names runs of 1, 2, 4,
... lines, so that two suffixes agree on their first n lines exactly if the names
of the run at their start and of the run ending at line n agree.  Suffixes with
equal names form the suffix array's longest-common-prefix intervals.  Their order
inside an interval doesn't matter here, so suffixes are grouped, not sorted.

The depth looked at is the least that makes a passage: as many lines as hold
`min_words` words.  A longer repeat is the union of the shortest such runs that start
at one of its lines and those that end at one: lines near its end that have too few
words after them are in the run that ends with the repeat.  Only names and positions
are shuffled, and everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.components import stored

MIN_WORDS = 50
WORD = r"[^ \t-\r]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def line_runs(docs: DataFrame, text_col: str, min_words: int) -> DataFrame:
    """For each line the shortest runs from there and up to there that hold `min_words` words, as a name and their first and last line.

    A run that is both is listed once.  Words are runs of anything but white space;
    lines without any are passed over.
    """
    line = F.col("line")
    lines = (
        docs.select("doc_id", F.xxhash64(text_col).alias("text_id"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
        .select("doc_id", "text_id", "at", F.xxhash64(line).alias("run0"), F.regexp_count(line, F.lit(WORD)).alias("words"))
        .where("words > 0")
    )
    in_order = Window.partitionBy("doc_id", "text_id").orderBy("at")
    # A row that the table holds twice is one document.
    runs = lines.withColumn("again", F.lag("at").over(in_order)).where("again is null or again != at").drop("again")
    runs = runs.withColumn("upto", F.sum("words").over(in_order)).withColumn("before", F.col("upto") - F.col("words"))
    levels = max(0, min_words - 1).bit_length()
    for k in range(1, levels + 1):
        runs = runs.withColumn(f"run{k}", F.xxhash64(f"run{k - 1}", F.lead(f"run{k - 1}", 1 << (k - 1)).over(in_order)))
    # The same names, listed at the last line of each run.
    ending = F.array(*(F.lag(f"run{k}", (1 << k) - 1).over(in_order) for k in range(levels + 1)))
    starting = F.array(*(F.col(f"run{k}") for k in range(levels + 1)))
    runs = runs.select("doc_id", "text_id", "at", "before", "upto", starting.alias("starting"), ending.alias("ending"))
    document = Window.partitionBy("doc_id", "text_id")
    onward = document.orderBy("before").rangeBetween(0, min_words - 1)
    back = document.orderBy("upto").rangeBetween(1 - min_words, 0)
    runs = runs.withColumns({
        "last": F.last(F.struct("at", "ending", "upto")).over(onward), "n_onward": F.count(F.lit(1)).over(onward),
        "first": F.first(F.struct("at", "starting", "before")).over(back), "n_back": F.count(F.lit(1)).over(back),
    })

    def run(first: Column, last: Column, n: Column, starting: Column, ending: Column) -> Column:
        level = F.floor(F.log2(n)).cast("int")
        return F.struct(first.alias("first"), last.alias("last"), F.xxhash64(n, F.get(starting, level), F.get(ending, level)).alias("name"))

    c = F.col
    from_here = F.when(c("last.upto") - c("before") >= min_words, run(c("at"), c("last.at"), c("n_onward"), c("starting"), c("last.ending")))
    # With enough words before its last line, the run is not the shortest from its first line.
    up_to_here = F.when(c("before") - c("first.before") >= min_words, run(c("first.at"), c("at"), c("n_back"), c("first.starting"), c("ending")))
    return runs.select("doc_id", "text_id", F.inline(F.array_compact(F.array(from_here, up_to_here))))


def repeated_runs(runs: DataFrame) -> DataFrame:
    """The runs that occurred before, by doc_id and then by line; a run that overlaps its first copy stays."""
    place = F.struct("doc_id", "text_id", "first")
    first = runs.groupBy("name").agg(F.min(place).alias("copy"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    same_document = F.col("copy.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("copy.text_id") == F.col("text_id"))
    return runs.join(first.select("name", "copy"), "name").where(
        ~same_document | (F.col("first") - F.col("copy.first") > F.col("last") - F.col("first"))
    )


def merged_runs(runs: DataFrame) -> DataFrame:
    """For each document its `spans` of repeated lines, in order and apart from each other."""
    so_far = Window.partitionBy("doc_id", "text_id").orderBy("first", "last")
    reach = F.max("last").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    opened = runs.withColumn("opens", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int")).withColumn("span", F.sum("opens").over(so_far))
    spans = opened.groupBy("doc_id", "text_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the lines of its spans: what lies between them, joined again."""

    def between(lines: Column) -> Column:
        def part(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["last"] + 1)
            end = F.coalesce(F.get(spans, i)["first"], F.size(lines))
            return F.slice(lines, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(spans)), part)), "\n")

    return _let(F.split(text, "\n"), between)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text") -> DataFrame:
    """`docs` without the later copies of passages of whole lines with at least `min_words` words.

    The copy in the smallest doc_id, and there the first, stays.  `lines_removed`
    (long) is added; an existing column of that name is replaced.  Every row is
    kept: a document that only repeats others ends with an empty text.  Null
    and empty texts stay as they are.  Rows equal in doc_id and text count as one
    document and are changed alike.
    """
    runs = stored(line_runs(docs, text_col, min_words), "line_dedup")
    spans = merged_runs(repeated_runs(runs)).withColumnsRenamed({"doc_id": "__doc_id", "text_id": "__text_id", "spans": "__spans"})
    same = docs["doc_id"].eqNullSafe(F.col("__doc_id")) & (F.xxhash64(docs[text_col]) == F.col("__text_id"))
    removed = F.aggregate("__spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return docs.join(spans, same, "left").withColumns({
        text_col: F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(without_spans(F.col(text_col), F.col("__spans"))),
        "lines_removed": F.coalesce(removed, F.lit(0).cast("long")),
    }).drop("__doc_id", "__text_id", "__spans")
