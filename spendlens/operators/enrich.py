"""Enrichment aggregates: vendor frequencies, category z-scores, category profiles.

Category statistics are a partial (map-side combined) aggregate joined back
on the category code, never a window over the category: a window would send a
category holding a third of all awards to one task.  The statistics table has
one row per category, so adaptive execution broadcasts it after measuring it
and falls back to a skew-split sort-merge join if it is ever large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import cents_sum, half_up_mean
from ..functions.quantiles import exact_percentiles
from ..functions.text import cut
from ..session import materialize
from .clean import CLEAN_AWARDS_SQL, KEY

ZSCORE_THRESHOLD = 3.0
NAME_WIDTH = 500


def category_stats(clean: DataFrame) -> DataFrame:
    """Per naics_code (NULL is one category): mean and sample stddev of the amount.

    `_mean` is the exact decimal mean as a double, `_mean2` the mean rounded
    half-up to cents from exact cent totals, `_std` the sample stddev.
    """
    amount = F.col("total_dollars_obligated").cast("double")
    g = clean.groupBy("naics_code").agg(
        cents_sum("total_dollars_obligated").alias("_cents"), F.count("total_dollars_obligated").alias("_n"),
        F.stddev_samp(amount).alias("_std"),
    )
    return g.select(
        "naics_code",
        (F.col("_cents").cast("double") / F.col("_n") / F.lit(100)).alias("_mean"),
        half_up_mean("_cents", "_n").alias("_mean2"),
        "_std",
    )


def against_categories(awards: DataFrame, stats: DataFrame, how: str = "inner", z_type: str = "decimal(10,4)") -> DataFrame:
    """Adds category_mean, category_std (2 dp) and zscore_within_category (4 dp, half-up) by statistics from `category_stats`.

    z uses the unrounded mean and stddev and is 0 when the stddev is 0 or NULL.  With a
    left join, awards of a category without statistics stay and have no z.
    """
    stats = stats.withColumnRenamed("naics_code", "_code")
    joined = awards.join(stats, awards["naics_code"].eqNullSafe(stats["_code"]), how).drop("_code")
    amount = F.col("total_dollars_obligated").cast("double")
    z = F.when(F.col("_mean").isNull(), F.lit(None)).when(F.col("_std").isNull() | (F.col("_std") == 0), F.lit(0.0)).otherwise(
        (amount - F.col("_mean")) / F.col("_std")
    )
    return (
        joined.withColumn("category_mean", F.col("_mean2"))
        .withColumn("category_std", F.round("_std", 2).cast("decimal(18,2)"))
        .withColumn("zscore_within_category", F.round(z, 4).cast(z_type))
        .drop("_mean", "_mean2", "_std")
    )


def with_category_zscores(clean: DataFrame) -> DataFrame:
    """Every award against the statistics of its own category."""
    return against_categories(clean, category_stats(clean))


def category_zscores(clean: DataFrame) -> DataFrame:
    return with_category_zscores(clean).select(
        KEY, "naics_code", "total_dollars_obligated", "category_mean", "category_std", "zscore_within_category"
    )


def price_outliers(clean: DataFrame, threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """Awards whose 4-decimal category z-score exceeds `threshold` in absolute value."""
    return (
        with_category_zscores(clean)
        .where(F.abs(F.col("zscore_within_category")) > F.lit(threshold))
        .select(
            KEY,
            "naics_code",
            "recipient_name",
            "total_dollars_obligated",
            "category_mean",
            "category_std",
            "zscore_within_category",
        )
    )


def vendor_frequency(clean: DataFrame, loaded_vendors: DataFrame) -> DataFrame:
    """Clean awards per vendor name (cut to 500); stored names without awards get 0.

    A union of per-name counts, summed again: both sides combine map-side, so a
    vendor with a tenth of all awards costs one row per input partition.
    """
    counts = clean.select(cut("recipient_name", NAME_WIDTH).alias("recipient_name")).groupBy(
        "recipient_name"
    ).agg(F.count(F.lit(1)).alias("n"))
    stored = loaded_vendors.select("recipient_name", F.lit(0).cast("long").alias("n"))
    return (
        counts.unionByName(stored)
        .groupBy("recipient_name")
        .agg(F.sum("n").cast("int").alias("vendor_frequency"))
    )


def top_categories(clean: DataFrame, min_records: int, top: int) -> DataFrame:
    """The `top` categories by record count among those with at least `min_records`.

    Ties go to the smaller code, NULL last; `rank` is 1..top.  The result has
    at most `top` rows, a bound set by the caller.
    """
    counts = (
        clean.where(F.col("total_dollars_obligated") > 0)
        .groupBy("naics_code")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") >= min_records)
        .orderBy(F.desc("record_count"), F.asc_nulls_last("naics_code"))
        .limit(top)
    )
    w = Window.orderBy(F.desc("record_count"), F.asc_nulls_last("naics_code"))
    return counts.withColumn("rank", F.row_number().over(w))


def category_profile(
    clean: DataFrame, min_records: int = 100, top: int = 10
) -> DataFrame:
    """Count, mean, sample stddev and exact interpolated p99 of the largest categories.

    The top categories are chosen from counts first, so the percentile work
    touches only their rows.
    """
    clean = materialize(clean.select("naics_code", "total_dollars_obligated"))
    chosen = materialize(top_categories(clean, min_records, top)).withColumnRenamed("naics_code", "_code")
    rows = clean.where(F.col("total_dollars_obligated") > 0).join(
        F.broadcast(chosen.select("_code")), F.col("naics_code").eqNullSafe(F.col("_code")), "left_semi"
    )
    amount = F.col("total_dollars_obligated").cast("double")
    moments = rows.groupBy("naics_code").agg(
        F.avg(amount).alias("mean_value"), F.stddev_samp(amount).alias("std_value")
    )
    p99 = exact_percentiles(rows, "total_dollars_obligated", [0.99], by=["naics_code"],
                            names=["p99_value"]).drop("n")
    out = (
        chosen.join(moments, F.col("_code").eqNullSafe(moments["naics_code"]), "left")
        .drop("naics_code")
        .join(p99, F.col("_code").eqNullSafe(p99["naics_code"]), "left")
        .drop("naics_code")
    )
    return out.select(
        F.col("rank").cast("int"),
        F.col("_code").alias("naics_code"),
        F.col("record_count").cast("long"),
        "mean_value",
        "std_value",
        "p99_value",
    ).orderBy("rank")


# Mean rounded half-up to cents from the exact cent total (positive amounts).
DUCK_HALF_UP_MEAN = (
    "CAST(CAST((2 * sum(CAST({c} * 100 AS HUGEINT)) + count({c})) // (2 * count({c})) AS DECIMAL(38,0)) / 100"
    " AS DECIMAL(18,2))"
)

_ZSCORED_SQL = f"""
WITH c AS ({CLEAN_AWARDS_SQL}),
s AS (SELECT naics_code, avg(CAST(total_dollars_obligated AS DOUBLE)) AS m,
             stddev_samp(CAST(total_dollars_obligated AS DOUBLE)) AS sd,
             {DUCK_HALF_UP_MEAN.format(c='total_dollars_obligated')} AS m2
      FROM c GROUP BY naics_code)
SELECT c.contract_award_unique_key, c.naics_code, c.recipient_name, c.total_dollars_obligated,
       s.m2 AS category_mean,
       CAST(round(s.sd, 2) AS DECIMAL(18,2)) AS category_std,
       CAST(CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0
                 ELSE round((CAST(c.total_dollars_obligated AS DOUBLE) - s.m) / s.sd, 4) END
            AS DECIMAL(10,4)) AS zscore_within_category
FROM c JOIN s ON c.naics_code IS NOT DISTINCT FROM s.naics_code
"""

CATEGORY_ZSCORES_SQL = f"""
SELECT contract_award_unique_key, naics_code, total_dollars_obligated, category_mean, category_std,
       zscore_within_category
FROM ({_ZSCORED_SQL})
"""

PRICE_OUTLIERS_SQL = f"""
SELECT * FROM ({_ZSCORED_SQL}) z WHERE abs(zscore_within_category) > 3.0
"""

VENDOR_FREQUENCY_SQL = f"""
WITH c AS ({CLEAN_AWARDS_SQL}),
n AS (SELECT substr(recipient_name, 1, 500) AS recipient_name, count(*) AS n FROM c GROUP BY 1
      UNION ALL SELECT recipient_name, 0 FROM loaded_vendors)
SELECT recipient_name, CAST(sum(n) AS INTEGER) AS vendor_frequency FROM n GROUP BY recipient_name
"""

CATEGORY_PROFILE_SQL = f"""
WITH c AS ({CLEAN_AWARDS_SQL}),
g AS (SELECT naics_code, count(*) AS record_count,
             avg(CAST(total_dollars_obligated AS DOUBLE)) AS mean_value,
             stddev_samp(CAST(total_dollars_obligated AS DOUBLE)) AS std_value,
             quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.99) AS p99_value
      FROM c WHERE total_dollars_obligated > 0 GROUP BY naics_code HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY record_count DESC, naics_code ASC NULLS LAST) AS INTEGER) AS rank,
       naics_code, record_count, mean_value, std_value, p99_value
FROM g ORDER BY rank LIMIT 10
"""
