"""CSV files cut into records by many tasks, also where one file is very large.

A quoted value may hold line breaks, so a task that starts inside a file can't tell
from its own lines where a record begins.  A first pass counts the quotes of every
byte range: a range starts inside a value if the ranges before it hold an odd number.
The second pass then joins lines into records within each range; only the few records
that cross from one range to the next are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir, ship_python_code

RANGE_BYTES = 128 * 1024 * 1024
PIECES_SCHEMA = "path string, range long, n long, begun boolean, ended boolean, text string"
# A field and the comma before it; possessive, so that long values need no stack.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


@contextmanager
def _fixed_ranges(spark: SparkSession, size: int) -> Iterator[None]:
    """Cut files alike in both passes, whatever executors there are."""
    own = {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": str(size)}
    before = {k: spark.conf.get(k, None) for k in own}
    for k, v in own.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range"), "value", (quotes % 2).alias("odd"))


def _starting_inside(lines: DataFrame) -> set[tuple[str, int]]:
    """The ranges that start inside a quoted value: at most one entry for every range."""
    quotes = lines.groupBy("path", "range").agg(F.sum("odd").alias("odd"))
    before = F.sum("odd").over(Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    return {(r["path"], r["range"]) for r in quotes.withColumn("before", before).where("before % 2 = 1").select("path", "range").collect()}


def join_lines(batches: Iterator[pa.RecordBatch], inside: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Records of each range, numbered from 0; the first may have begun and the last may end in another one."""
    at, held, begun, n = None, [], True, 0

    def batch(texts: pa.Array, first_begun: bool, last_ended: bool) -> pa.RecordBatch:
        size = len(texts)
        begins, ends = np.ones(size, bool), np.ones(size, bool)
        begins[:1], ends[-1:] = first_begun, last_ended
        columns = [pa.array([at[0]] * size), pa.array(np.full(size, at[1])), pa.array(np.arange(n, n + size)), pa.array(begins), pa.array(ends), texts]
        return pa.RecordBatch.from_arrays(columns, ["path", "range", "n", "begun", "ended", "text"])

    for lines in batches:
        path, start = lines.column(0), lines.column(1).to_numpy()
        # A task may hold several ranges, one after the other.
        change = np.flatnonzero(np.append(True, start[1:] != start[:-1]) | np.append(True, pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False))) if len(lines) else []
        for a, b in zip(change, [*change[1:], len(lines)], strict=True):
            here = (path[a].as_py(), int(start[a]))
            if here != at:
                if held:
                    yield batch(pa.array(["\n".join(held)]), begun, False)
                at, held, n, begun = here, [], 0, here not in inside
            odd = lines.column(3).slice(a, b - a).to_numpy()
            still_open = (np.cumsum(odd) + bool(held or not begun)) % 2 == 1
            ends = np.flatnonzero(~still_open) + 1
            text = lines.column(2).slice(a, b - a)
            if len(ends):
                # The records that end here; blank lines between them don't count.
                whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), text), "\n")
                if held:
                    whole = pa.concat_arrays([pa.array(["\n".join([*held, whole[0].as_py()])]), whole[1:]])
                keep = pc.not_equal(whole, "").to_numpy(zero_copy_only=False)
                keep[0] |= not begun
                whole = whole.filter(pa.array(keep))
                if len(whole):
                    yield batch(whole, begun, True)
                n, begun, held = n + len(whole), True, []
            held += text.slice(ends[-1] if len(ends) else 0).to_pylist()
    if held:
        yield batch(pa.array(["\n".join(held)]), begun, False)


def read_records(spark: SparkSession, paths: list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of CSV files as path, number (from 0, the header) and text; blank lines are left out.

    Line breaks inside quoted values become line feeds.
    """
    folder = new_work_dir(spark, "csv_records")
    ship_python_code()
    with _fixed_ranges(spark, range_bytes):
        lines = _lines(spark, paths)
        inside = spark.sparkContext.broadcast(_starting_inside(lines))
        lines.mapInArrow(lambda batches: join_lines(batches, inside.value), PIECES_SCHEMA).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(PIECES_SCHEMA).parquet(folder)
    in_file = Window.partitionBy("path")
    # At most two pieces for every range: the rest of a record from before, and the start of one that goes on.
    crossing = pieces.where("not (begun and ended)").withColumn("record", F.sum(F.col("begun").cast("long")).over(in_file.orderBy("range", "n")))
    piece = F.struct("range", "n", "text")
    joined = crossing.groupBy("path", "record").agg(F.array_sort(F.collect_list(piece)).alias("parts")).select(
        "path", F.col("parts")[0]["range"].alias("range"), F.col("parts")[0]["n"].alias("n"), F.array_join("parts.text", "\n").alias("text"))
    # One row for every range: how many records begin before it, and its own first one.
    earlier = in_file.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.where("begun").groupBy("path", "range").agg(F.count(F.lit(1)).alias("records"), F.min("n").alias("first"))
    offsets = counts.select("path", "range", (F.coalesce(F.sum("records").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    records = pieces.where("begun and ended").select("path", "range", "n", "text").unionByName(joined)
    return records.join(F.broadcast(offsets), ["path", "range"]).select("path", (F.col("offset") + F.col("n")).alias("number"), "text")


def fields(text: Column) -> Column:
    """The values of a record; empty ones are NULL."""

    def value(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"') & (F.length(field) > 1), inner).otherwise(field), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)), value)
