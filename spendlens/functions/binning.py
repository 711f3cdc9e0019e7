"""Equal-width histograms computed as one aggregate, with every bin present."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of x in `bins` equal-width bins over [lo, hi]; hi falls in the last bin.

    A value on an inner edge belongs to the bin above it.  When lo == hi every
    value is in bin 0.
    """
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((x - lo) / width).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))


def equal_width_histogram(
    spark: SparkSession, values: DataFrame, col: str, bins: int, count_name: str = "count"
) -> DataFrame:
    """Histogram of `col` from its min to its max: bin, lower, upper, count.

    Min and max come from a one-row aggregate, read back as two literals; the
    counts are a partial aggregate on the bin number, so no group grows with
    the data.  An input with no value gives `bins` empty bins with NULL edges.
    """
    v = materialize(values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull()))
    lo_v, hi_v = v.agg(F.min("x"), F.max("x")).first()
    lo = F.lit(lo_v).cast("double")
    hi = F.lit(hi_v).cast("double")
    counts = (
        v.select(bin_index(F.col("x"), lo, hi, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = (hi - lo) / F.lit(bins)
    return (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lower"),
            F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        )
    )
