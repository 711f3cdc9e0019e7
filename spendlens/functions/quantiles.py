"""Exact percentiles that never hold a whole group in one task.

Equal values are counted first, so a value that half of the rows share is one row
from then on.  The distinct values are dealt out by range; running totals of their
counts, within each range and over the ranges before it, give every value's ranks.
Results equal linear interpolation at 0-based rank (n - 1) * p, the definition
used by ``percentile`` and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _ranked_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Distinct values per group with `_below` and `_upto`: rows before a value, and up to it, in (group, value) order."""
    counts = materialize(
        df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
        .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    # Stored with its range number: sampling the ranges again could give others.
    ranges = materialize(counts.repartitionByRange(*by, "_v").withColumn("_range", F.spark_partition_id()))
    totals = ranges.groupBy("_range").agg(F.sum("_c").alias("_t"))
    before = totals.select("_range", (F.sum("_t").over(Window.orderBy("_range")) - F.col("_t")).alias("_before"))
    # One row per shuffle partition, so its size has a bound.
    upto = F.sum("_c").over(Window.partitionBy("_range").orderBy(*by, "_v")) + F.col("_before")
    return ranges.join(F.broadcast(before), "_range").withColumn("_upto", upto).withColumn("_below", F.col("_upto") - F.col("_c"))


def exact_percentiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), names: Sequence[str] | None = None
) -> DataFrame:
    """One row per group of `by` with `n` and one double column per probability.

    NULL values are ignored; groups without a non-NULL value are absent.  Without
    `by` there is always one row, with `n` 0 and no percentiles if there are no values.
    """
    names = list(names) if names is not None else [f"p{i}" for i in range(len(probs))]
    ranked = _ranked_values(df, value, by)
    sizes = ranked.groupBy(*by).agg(F.sum("_c").alias("n"), F.min("_below").alias("_first")).where("n > 0")
    if by:
        sizes = sizes.withColumnsRenamed({c: f"_k{i}" for i, c in enumerate(by)})
        same = reduce(lambda a, b: a & b, [ranked[c].eqNullSafe(sizes[f"_k{i}"]) for i, c in enumerate(by)])
        joined = ranked.join(sizes, same)
    else:
        joined = ranked.join(F.broadcast(sizes))  # a single row

    def at(rank):
        rank = F.least(rank, F.col("n") - 1) + F.col("_first")
        return F.max(F.when((F.col("_below") <= rank) & (rank < F.col("_upto")), F.col("_v")))

    wanted = []
    for i, p in enumerate(probs):
        rank = F.floor(F.lit(float(p)) * (F.col("n") - 1))
        wanted += [at(rank).alias(f"_lo{i}"), at(rank + 1).alias(f"_hi{i}")]
    found = joined.groupBy(*by).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *wanted)

    def between(i: int, p: float):
        rank = F.lit(float(p)) * (F.col("n") - 1)
        return F.col(f"_lo{i}") + (rank - F.floor(rank)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))

    return found.select(*by, "n", *[between(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, names))])


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), **kw) -> DataFrame:
    """Median (mean of the two middle values for an even count) per group."""
    return exact_percentiles(df, value, [0.5], by=by, names=["median"], **kw)
