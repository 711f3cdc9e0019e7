"""Approximate variants of the profiles and counts, for feeds too large for exact answers.

Sketches (`percentile_approx`, `approx_count_distinct`) are mergeable
partial aggregates: every executor summarises its rows in bounded memory and
only the summaries travel.  The accuracy parameters are set so the errors
stay within the stated bounds: a rank error of 1 / accuracy of the group,
and a relative standard deviation of the distinct count of `rsd`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .eda import AMOUNT, BANDS, PROFILE_NAMES, PROFILE_PROBS
from .enrich import category_stats, top_categories


def approx_amount_profile(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    amount = F.col(AMOUNT).cast("double")
    q = F.percentile_approx(amount, F.array(*[F.lit(p) for p in PROFILE_PROBS]), accuracy)
    return clean.agg(
        F.count(F.lit(1)).alias("n"), F.avg(amount).alias("mean"), F.stddev_samp(amount).alias("std"),
        F.min(amount).alias("min"), q.alias("q"), F.max(amount).alias("max"),
    ).select("n", "mean", "std", "min", *[F.col("q")[i].alias(nm) for i, nm in enumerate(PROFILE_NAMES)], "max")


def approx_category_profile(clean: DataFrame, min_records: int = 100, top: int = 10,
                            accuracy: int = 10_000) -> DataFrame:
    chosen = top_categories(clean, min_records, top).withColumnRenamed("naics_code", "_code")
    rows = clean.where(F.col(AMOUNT) > 0).join(
        F.broadcast(chosen.select("_code")), F.col("naics_code").eqNullSafe(F.col("_code")), "left_semi"
    )
    amount = F.col(AMOUNT).cast("double")
    g = rows.groupBy("naics_code").agg(
        F.avg(amount).alias("mean_value"), F.stddev_samp(amount).alias("std_value"),
        F.percentile_approx(amount, 0.99, accuracy).alias("p99_value"),
    )
    return chosen.join(g, F.col("_code").eqNullSafe(g["naics_code"]), "left").select(
        F.col("rank").cast("int"), F.col("_code").alias("naics_code"), F.col("record_count").cast("long"),
        "mean_value", "std_value", "p99_value",
    ).orderBy("rank")


def approx_overview_kpis(clean: DataFrame, flags: DataFrame, rsd: float = 0.005) -> DataFrame:
    total_flags = flags.select(F.count(F.lit(1))).scalar()
    return clean.agg(
        F.count(F.lit(1)).alias("real_records"),
        F.approx_count_distinct("recipient_name", rsd).alias("real_vendors"),
        F.approx_count_distinct("awarding_agency", rsd).alias("agencies"),
    ).select("real_records", total_flags.cast("long").alias("total_flags"),
             F.col("real_vendors").cast("long"), F.col("agencies").cast("long"))


def approx_zscore_bands(clean: DataFrame) -> DataFrame:
    """Bands of z computed in double precision against the category statistics.

    The statistics are one row per category; the band counts are a single
    conditional-count aggregate after the (broadcast-sized) join.
    """
    stats = category_stats(clean).withColumnRenamed("naics_code", "_code")
    amount = F.col(AMOUNT).cast("double")
    z = F.when(F.col("_std").isNull() | (F.col("_std") == 0), F.lit(0.0)).otherwise(
        (amount - F.col("_mean")) / F.col("_std")
    )
    scored = clean.join(stats, clean["naics_code"].eqNullSafe(stats["_code"]), "inner").select(z.alias("z"))
    row = scored.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(t(F.col("z"))).alias(nm) for nm, t in BANDS])
    bands = F.array(*[F.struct(F.lit(nm).alias("band"), F.col(nm).alias("count")) for nm, _ in BANDS])
    return row.select("n", F.explode(bands).alias("b")).select(
        F.col("b.band").alias("band"), F.col("b.count").cast("long").alias("count"),
        F.when(F.col("n") > 0, F.round(F.lit(100.0) * F.col("b.count") / F.col("n"), 1)).cast("double").alias("pct"),
    )

