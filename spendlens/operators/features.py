"""The detector input: the analysis frame, five features, and their scaling.

Imputation values and scaling statistics are fitted once on real rows and
applied to every row.  They are a handful of numbers, read back to the driver
and applied as literals, so the scoring plan stays a narrow projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_amount", "zscore", "log_vendor_freq", "award_day_of_year", "is_yearend"]
YEAREND_START, YEAREND_END = 243, 273

ANALYSIS_COLUMNS = [
    "record_key",
    "recipient_name",
    "vendor_frequency",
    "naics_code",
    "naics_description",
    "awarding_agency",
    "award_day_of_year",
    "award_month",
    "total_dollars_obligated",
    "category_mean",
    "zscore_within_category",
    "is_synthetic_anomaly",
    "synthetic_anomaly_type",
    "is_real",
]


def analysis_frame(load_frame: DataFrame) -> DataFrame:
    """Records with a positive amount and resolved vendor and contract, real and synthetic."""
    return (
        load_frame.where(F.col("total_dollars_obligated") > 0)
        .withColumn("is_real", ~F.col("is_synthetic_anomaly"))
    )


def median_day_of_year(frame: DataFrame) -> float | None:
    """Exact median day of year of real rows (mean of the middle two for an even count).

    The day of year has at most 366 values, so per-day counts are a bounded
    aggregate; the median is read off their running total on the driver.
    """
    rows = (
        frame.where(F.col("is_real") & F.col("award_day_of_year").isNotNull())
        .groupBy("award_day_of_year").count().orderBy("award_day_of_year").collect()
    )
    n = sum(r["count"] for r in rows)
    if n == 0:
        return None

    def at(rank: int) -> float:
        seen = 0
        for r in rows:
            seen += r["count"]
            if seen > rank:
                return float(r["award_day_of_year"])
        raise ValueError(rank)

    return (at((n - 1) // 2) + at(n // 2)) / 2.0


def feature_columns(doy_median: float | None) -> dict[str, Column]:
    """The five features as expressions over analysis-frame columns."""
    doy = F.coalesce(F.col("award_day_of_year").cast("double"), F.lit(doy_median).cast("double"))
    return {
        "log_amount": F.log1p(F.col("total_dollars_obligated").cast("double")),
        "zscore": F.coalesce(F.col("zscore_within_category").cast("double"), F.lit(0.0)),
        "log_vendor_freq": F.log1p(F.coalesce(F.col("vendor_frequency"), F.lit(1)).cast("double")),
        "award_day_of_year": doy,
        "is_yearend": F.when(doy.between(YEAREND_START, YEAREND_END), 1.0).otherwise(0.0),
    }


def engineer_features(frame: DataFrame, doy_median: float | None = None) -> DataFrame:
    """record_key plus the five features; no output value is NULL."""
    if doy_median is None:
        doy_median = median_day_of_year(frame)
    cols = feature_columns(doy_median)
    return frame.select("record_key", *[cols[c].alias(c) for c in FEATURES], "is_real")


@dataclass(frozen=True)
class Scaler:
    means: tuple[float, ...]
    sds: tuple[float, ...]
    n: int

    def scaled(self, cols: dict[str, Column], named: bool = True) -> list[Column]:
        """(value - mean) / sd for each feature expression; a zero sd divides by 1."""
        out = [
            (cols[c] - F.lit(m)) / F.lit(s if s and s > 0 else 1.0)
            for c, m, s in zip(FEATURES, self.means, self.sds)
        ]
        return [e.alias(c) for e, c in zip(out, FEATURES)] if named else out

    def apply(self, features: DataFrame) -> DataFrame:
        cols = self.scaled({c: F.col(c) for c in FEATURES})
        keep = [c for c in features.columns if c not in FEATURES]
        return features.select(*keep[:1], *cols, *keep[1:])


def fit_scaler(features: DataFrame) -> Scaler:
    """Means and population stddevs of the five features over real rows."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = features.where("is_real").agg(*aggs).first()
    return Scaler(
        tuple(row[f"m_{c}"] or 0.0 for c in FEATURES),
        tuple(row[f"s_{c}"] or 0.0 for c in FEATURES),
        int(row["n"]),
    )


def standardize_features(features: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    scaler = scaler or fit_scaler(features)
    return scaler.apply(features)
