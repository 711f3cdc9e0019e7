"""Flag explanations, flag types and the flag rows of a model run.

All text is built with column expressions (no Python UDF): the factors form
an array, NULLs are dropped, and the first three are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import hashed_id
from .detect import CONTAMINATION, ZSCORE_THRESHOLD
from .features import YEAREND_END, YEAREND_START
from .inject import VENDOR_DUPLICATE

MODEL_VERSION = "v1.0"
TEXT_WIDTH = 500
FREQUENT_VENDOR = 50
STRONG_SCORE = -0.5


def _fixed(x: Column, decimals: int) -> Column:
    """Half-up rounding to `decimals`, printed with exactly that many decimals and no grouping."""
    return F.format_string(f"%.{decimals}f", F.round(x.cast("decimal(38,10)"), decimals).cast("double"))


def _grouped(x: Column) -> Column:
    """Half-up rounding to a whole number, printed with comma thousands."""
    return F.format_number(F.round(x.cast("decimal(38,10)"), 0), 0)


def _in_yearend(doy: Column) -> Column:
    return doy.between(YEAREND_START, YEAREND_END)


def risk_factors(df: DataFrame) -> Column:
    """Array of the applicable factor texts, in rule order."""
    z = F.col("zscore_within_category")
    doy = F.col("award_day_of_year")
    desc = F.coalesce(F.substring("naics_description", 1, 30), F.lit("category"))
    f1 = F.when(
        F.abs(z) > ZSCORE_THRESHOLD,
        F.format_string(
            "Contract value is %s standard deviations %s the %s category mean (mean: $%s)",
            _fixed(F.abs(z), 1),
            F.when(z > 0, "above").otherwise("below"),
            desc,
            _grouped(F.col("category_mean")),
        ),
    )
    f2 = F.when(
        _in_yearend(doy),
        F.format_string(
            "Contract awarded %d days before fiscal year-end (Sep 30) — year-end clustering pattern detected",
            (F.lit(YEAREND_END) - doy).cast("int"),
        ),
    )
    f3 = F.when(
        F.col("vendor_frequency") > FREQUENT_VENDOR,
        F.format_string(
            "Vendor appears in %s contracts — unusually high award frequency", _grouped(F.col("vendor_frequency"))
        ),
    )
    f4 = F.when(
        F.col("isolation_forest_score") < STRONG_SCORE,
        F.format_string("Isolation Forest anomaly score: %s (strong anomaly signal)",
                        _fixed(F.col("isolation_forest_score"), 3)),
    )
    f5 = F.when(
        F.col("synthetic_anomaly_type") == VENDOR_DUPLICATE,
        F.lit("Vendor name matches another vendor with slight variations — possible duplicate registration pattern"),
    )
    return F.array_compact(F.array(f1, f2, f3, f4, f5))


def explain_flags(flagged: DataFrame) -> DataFrame:
    """Adds risk_factor_explanation and risk_factor_1..3 (each cut to 500 characters)."""
    factors = risk_factors(flagged)
    fallback = F.format_string(
        "Flagged by Isolation Forest algorithm (score: %s)", _fixed(F.col("isolation_forest_score"), 3)
    )
    text = F.when(F.size("_factors") == 0, fallback).otherwise(F.array_join(F.slice("_factors", 1, 3), " | "))
    return (
        flagged.withColumn("_factors", factors)
        .withColumn("risk_factor_explanation", F.substring(text, 1, TEXT_WIDTH))
        .withColumn("risk_factor_1", F.substring(F.get("_factors", 0), 1, TEXT_WIDTH))
        .withColumn("risk_factor_2", F.substring(F.get("_factors", 1), 1, TEXT_WIDTH))
        .withColumn("risk_factor_3", F.substring(F.get("_factors", 2), 1, TEXT_WIDTH))
        .drop("_factors")
    )


def flag_type() -> Column:
    """Fixed precedence; NULL z or day of year never matches its test."""
    z_out = F.coalesce(F.abs(F.col("zscore_within_category")) > ZSCORE_THRESHOLD, F.lit(False))
    yearend = F.coalesce(_in_yearend(F.col("award_day_of_year")), F.lit(False))
    return (
        F.when(F.coalesce(F.col("synthetic_anomaly_type") == VENDOR_DUPLICATE, F.lit(False)), "vendor_duplicate")
        .when(z_out & yearend, "price_outlier_yearend")
        .when(z_out, "price_outlier")
        .when(yearend, "yearend_cluster")
        .otherwise("isolation_forest")
    )


def classify_flags(flagged: DataFrame) -> DataFrame:
    return flagged.withColumn("flag_type", flag_type())


def build_flags(
    scored: DataFrame,
    contamination: float = CONTAMINATION,
    model_version: str = MODEL_VERSION,
    flagged_at: Column | None = None,
) -> DataFrame:
    """Flag rows of one run: every record flagged by either detector.

    `scored` is the analysis frame with isolation_forest_score,
    isolation_forest_flagged and zscore_flagged.  flag_id is a hash of the
    version and the record key, so one record has one flag per version.
    """
    flagged = scored.where(F.col("zscore_flagged") | F.col("isolation_forest_flagged"))
    rows = explain_flags(classify_flags(flagged))
    return rows.select(
        hashed_id(F.lit(model_version), F.col("record_key")).alias("flag_id"),
        "record_key",
        F.round(F.col("isolation_forest_score"), 6).cast("decimal(10,6)").alias("isolation_forest_score"),
        "isolation_forest_flagged",
        F.col("zscore_within_category").cast("decimal(10,4)").alias("zscore_deviation"),
        "zscore_flagged",
        "flag_type",
        "risk_factor_explanation",
        "risk_factor_1",
        "risk_factor_2",
        "risk_factor_3",
        F.lit(contamination).cast("decimal(5,3)").alias("contamination_threshold"),
        F.lit(model_version).alias("model_version"),
        F.lit("pending").alias("analyst_feedback"),
        F.lit(None).cast("string").alias("feedback_notes"),
        F.lit(None).cast("timestamp").alias("feedback_timestamp"),
        F.lit("analyst").alias("reviewed_by_role"),
        "is_synthetic_anomaly",
        "synthetic_anomaly_type",
        (flagged_at if flagged_at is not None else F.current_timestamp()).alias("flagged_at"),
    )
