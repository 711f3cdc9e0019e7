"""Alerts for awards priced far from what earlier deliveries showed for their category.

Files arrive in name order.  Each micro-batch stores its new awards as the incremental
load does, and for every file and category the count, sum and squared deviations of the
amounts.  An award is compared with the combined statistics of the files before its own,
so an alert never rests on anything that came later, and the batches don't matter.

Every table has a partition for each batch, which a replay writes again: no alert is
lost or repeated when the job stops and resumes.  A file that arrives late is compared
with the files before it by name; alerts already given stay.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import cents_sum, half_up_mean
from ..operators.clean import CLEAN_AWARDS_SQL, KEY
from ..operators.enrich import DUCK_HALF_UP_MEAN, ZSCORE_THRESHOLD
from .incremental_load import BATCH, RAW_FEED_SCHEMA, LoadPaths, load_batch, start_stream
from .sinks import read_or_none, write_batch

MIN_EARLIER_AWARDS = 100
LARGEST_ZSCORE = 999_999.9999  # what decimal(10,4) holds

ALERT_SCHEMA = (
    f"{KEY} string, source_file string, recipient_name string, naics_code string, total_dollars_obligated decimal(18,2), "
    "earlier_awards bigint, category_mean decimal(18,2), zscore decimal(10,4)"
)


@dataclass
class AlertPaths(LoadPaths):
    @property
    def file_totals(self) -> str:
        return os.path.join(self.root, "file_totals")

    @property
    def alerts(self) -> str:
        return os.path.join(self.root, "alerts")


def file_totals(awards: DataFrame) -> DataFrame:
    """One row per category and file: count, total in cents, squared deviations, lowest and highest amount."""
    amount = F.col("total_dollars_obligated")
    return awards.groupBy("naics_code", "source_file").agg(
        F.count(F.lit(1)).alias("awards"),
        cents_sum("total_dollars_obligated").alias("cents"),
        (F.var_pop(amount.cast("double")) * F.count(F.lit(1))).alias("squares"),
        F.min(amount).alias("lowest"),
        F.max(amount).alias("highest"),
    )


def earlier_statistics(totals: DataFrame) -> DataFrame:
    """For each row of `totals`, the statistics of its category over all files before its own.

    A category has one row per file and batch here, however many awards it holds.
    Deviations between files are taken from the first file's mean, which keeps them exact
    where amounts are large and alike.
    """
    category = Window.partitionBy("naics_code")
    mean = F.col("cents").cast("double") / F.col("awards") / 100
    by_file = totals.withColumn("_mean", mean).select(
        "*",
        F.dense_rank().over(category.orderBy("source_file")).alias("_file"),
        F.first("_mean").over(category.orderBy("source_file", BATCH)).alias("_first"),
    )
    before = category.orderBy("_file").rangeBetween(Window.unboundedPreceding, -1)
    shift = F.col("_mean") - F.col("_first")
    sums = by_file.select(
        "naics_code", "source_file", BATCH,
        F.sum("awards").over(before).alias("earlier_awards"),
        F.sum("cents").over(before).alias("_cents"),
        F.sum(F.col("squares") + F.col("awards") * shift * shift).over(before).alias("_squares"),
        F.sum(F.col("awards") * shift).over(before).alias("_shift"),
        (F.min("lowest").over(before) < F.max("highest").over(before)).alias("_differ"),
    )
    n = F.col("earlier_awards")
    return sums.where((n > 1) & F.col("_differ")).select(
        "naics_code", "source_file", BATCH, "earlier_awards", "_cents",
        F.sqrt((F.col("_squares") - F.col("_shift") * F.col("_shift") / n) / (n - 1)).alias("_std"),
    )


def price_alerts(awards: DataFrame, statistics: DataFrame, min_earlier: int, threshold: float) -> DataFrame:
    """Awards more than `threshold` deviations from the mean of at least `min_earlier` earlier awards.

    Scores beyond what the column holds are stored as its largest value.
    """
    known = statistics.where((F.col("earlier_awards") >= min_earlier) & (F.col("_std") > 0)).select(
        F.col("naics_code").alias("_code"), F.col("source_file").alias("_source"), "earlier_awards", "_cents", "_std")
    joined = awards.join(known, (F.col("source_file") == F.col("_source")) & F.col("naics_code").eqNullSafe(F.col("_code")))
    mean = F.col("_cents").cast("double") / F.col("earlier_awards") / 100
    z = (F.col("total_dollars_obligated").cast("double") - mean) / F.col("_std")
    bounded = F.greatest(F.least(F.round(z, 4), F.lit(LARGEST_ZSCORE)), F.lit(-LARGEST_ZSCORE))
    return joined.select(
        KEY, "source_file", "recipient_name", "naics_code", "total_dollars_obligated", "earlier_awards",
        half_up_mean("_cents", "earlier_awards").alias("category_mean"),
        bounded.cast("decimal(10,4)").alias("zscore"),
    ).where(F.abs("zscore") > threshold)


def alert_batch(batch: DataFrame, batch_id: int, paths: AlertPaths, min_earlier: int, threshold: float) -> None:
    """Store the batch's new awards, their totals, and the alerts among them."""
    spark, bid = batch.sparkSession, f"{batch_id:012d}"
    load_batch(batch, batch_id, paths)
    stored = read_or_none(spark, paths.awards)
    if stored is None:
        return
    new = stored.where(F.col(BATCH) == bid).drop(BATCH)
    write_batch(file_totals(new), paths.file_totals, BATCH, bid)
    totals = read_or_none(spark, paths.file_totals)
    # Only the batch's own categories are combined again.
    own = totals.where(F.col(BATCH) == bid).select(F.col("naics_code").alias("_own")).distinct()
    totals = totals.join(own, F.col("naics_code").eqNullSafe(F.col("_own")), "left_semi")
    statistics = earlier_statistics(totals).where(F.col(BATCH) == bid)
    write_batch(price_alerts(new, statistics, min_earlier, threshold), paths.alerts, BATCH, bid)


def start_arrival_alerts(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1, available_now: bool = True,
    min_earlier: int = MIN_EARLIER_AWARDS, threshold: float = ZSCORE_THRESHOLD,
):
    """Start the alert job over `source_dir`, to which Parquet files of raw award rows are delivered in name order.

    Restarting with the same `root` resumes after the last committed batch.
    """
    paths = AlertPaths(root)
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).schema(RAW_FEED_SCHEMA).parquet(source_dir)
    return start_stream(files, lambda batch, i: alert_batch(batch, i, paths, min_earlier, threshold), paths, available_now)


def stored_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts given so far; no rows before the first."""
    alerts = read_or_none(spark, AlertPaths(root).alerts)
    return spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts.drop(BATCH)


ARRIVAL_ALERTS_SQL = f"""
WITH c AS ({CLEAN_AWARDS_SQL}),
f AS (SELECT DISTINCT naics_code, source_file FROM c),
s AS (SELECT f.naics_code, f.source_file, count(*) AS n, avg(CAST(e.total_dollars_obligated AS DOUBLE)) AS m,
             stddev_samp(CAST(e.total_dollars_obligated AS DOUBLE)) AS sd,
             {DUCK_HALF_UP_MEAN.format(c='e.total_dollars_obligated')} AS m2
      FROM f JOIN c e ON e.naics_code IS NOT DISTINCT FROM f.naics_code AND e.source_file < f.source_file
      GROUP BY f.naics_code, f.source_file HAVING count(*) >= {MIN_EARLIER_AWARDS})
SELECT c.contract_award_unique_key, c.source_file, c.recipient_name, c.naics_code, c.total_dollars_obligated,
       s.n AS earlier_awards, s.m2 AS category_mean,
       CAST(round((CAST(c.total_dollars_obligated AS DOUBLE) - s.m) / s.sd, 4) AS DECIMAL(10,4)) AS zscore
FROM c JOIN s ON c.naics_code IS NOT DISTINCT FROM s.naics_code AND c.source_file = s.source_file
WHERE s.sd > 0 AND abs(round((CAST(c.total_dollars_obligated AS DOUBLE) - s.m) / s.sd, 4)) > {ZSCORE_THRESHOLD}
"""
