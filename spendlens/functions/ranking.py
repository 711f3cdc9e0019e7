"""Dense 1-based positions over a total order, computed without a single-task window.

A window with no partition sends every row to one task.  Here the rows are
range-partitioned and sorted by Spark, each partition's size is counted
(one number per partition), and a row's position is its partition's offset
plus its index inside the partition.  The sorted rows are checkpointed first
so that both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def with_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Adds `name`: 1 for the first row in `order`, then 2, 3, ...; `order` must be total."""
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = {r["_part"]: r["n"] for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, seen = [], 0
    for part in range(max(sizes) + 1 if sizes else 0):
        offsets.append(seen)
        seen += sizes.get(part, 0)
    # One number per partition, looked up by partition index.
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
                          F.col("_part") + 1)
    index = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ordered.withColumn(name, (offset + index + 1).cast("long")).drop("_part", "_row")


def small_rank(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """Adds a 1-based rank over a frame already bounded in size (a top-k or a small domain)."""
    from pyspark.sql import Window

    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_totals(df: DataFrame, order: str, sums: list[str]) -> DataFrame:
    """Replaces the columns `sums` by their totals up to each row in `order`, which has no ties.

    Every range of the order sums up its own rows; one row per range carries the totals before it.
    """
    from pyspark.sql import Window

    checkpoint_root(df.sparkSession)
    # Stored with its range number: sampling the ranges again could give others.
    ranges = df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    before = totals.select("_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    within = Window.partitionBy("_range").orderBy(order)
    joined = ranges.join(F.broadcast(before), "_range")
    return joined.withColumns({c: F.sum(c).over(within) + F.col(f"_{c}") for c in sums}).select(*df.columns)
