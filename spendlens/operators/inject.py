"""Labelled synthetic anomalies, appended so that detectors can be measured.

Two kinds: value outliers (log-normal amounts far above a large category's
99th percentile) and vendor duplicates (a frequent vendor's name with
punctuation changed, carrying a copy of one of its awards).  The sizes are
parameters (categories x draws, vendors x rules), so the injected rows never
grow with the data; the only full-data work is the category and vendor
aggregates that choose where to inject, which combine map-side.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.random import lognormal
from ..functions.text import cut
from .clean import KEY
from .enrich import NAME_WIDTH, category_profile

VALUE_OUTLIER = "value_outlier_lognormal"
VENDOR_DUPLICATE = "vendor_duplicate_perturbation"
DEFAULT_P99 = 1_000_000.0

# Punctuation variants of the full load: plain substring replacements.
DUPLICATE_RULES = [("LLC", "L.L.C."), ("INC", "INC."), ("CORP", "CORP.")]

# Contract attributes a synthetic record inherits from the award it copies.
COPIED_ATTRIBUTES = [
    "naics_description", "awarding_agency", "funding_agency", "award_type", "award_day_of_year",
    "award_month", "fiscal_year", "period_start", "period_end",
]


def _first_award(clean: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """First clean award in delivery order for each value of `key_col` present in `keys`."""
    chosen = clean.join(F.broadcast(keys.select(F.col(key_col).alias("_k"))),
                        clean[key_col].eqNullSafe(F.col("_k")), "left_semi")
    return chosen.groupBy(key_col).agg(
        F.min_by(F.struct(*[c for c in clean.columns if c != key_col]),
                 F.struct("source_file", "source_line")).alias("first")
    )


def value_outliers(
    clean: DataFrame,
    top: int = 5,
    per_category: int = 10,
    min_records: int = 100,
    seed: int = 42,
    log_sd: float = 0.5,
    multiplier: float = 3.0,
) -> DataFrame:
    """Synthetic records for the `top` largest categories, `per_category` draws each.

    Amount ~ LogNormal(ln(multiplier x p99), log_sd), rounded to cents; each
    record reuses the vendor and contract of its category's first clean award.
    """
    profile = category_profile(clean, min_records=min_records, top=top).select("naics_code", "p99_value", "rank")
    first = _first_award(clean, "naics_code", profile).withColumnRenamed("naics_code", "_fk")
    cats = profile.join(first, profile["naics_code"].eqNullSafe(first["_fk"]), "inner").drop("_fk")
    draws = cats.select("*", F.explode(F.sequence(F.lit(0), F.lit(per_category - 1))).alias("draw"))
    p99 = F.coalesce(F.col("p99_value"), F.lit(DEFAULT_P99))
    mu = F.log(F.lit(multiplier) * p99)
    amount = F.round(lognormal(seed, mu, log_sd, F.lit(VALUE_OUTLIER), F.coalesce("naics_code", F.lit("")),
                               F.col("naics_code").isNull(), "draw"), 2).cast("decimal(18,2)")
    return draws.select(
        F.concat_ws("-", F.lit("SYN"), F.lit("VALUE"), F.coalesce("naics_code", F.lit("NULL")), F.col("draw")).alias("record_key"),
        "naics_code",
        F.col("first.recipient_name").alias("recipient_name"),
        F.col(f"first.{KEY}").alias(KEY),
        F.col("first.source_file").alias("source_file"),
        F.col("first.source_line").alias("source_line"),
        F.col("first.recipient_state_code").alias("state"),
        *[F.col(f"first.{c}").alias(c) for c in COPIED_ATTRIBUTES],
        amount.alias("total_dollars_obligated"),
        amount.alias("current_total_value"),
        amount.alias("potential_total_value"),
        F.lit(True).alias("is_synthetic_anomaly"),
        F.lit(VALUE_OUTLIER).alias("synthetic_anomaly_type"),
    )


def _top_vendors(counts: DataFrame, count_col: str, top: int) -> DataFrame:
    return counts.orderBy(F.desc(count_col), F.asc("recipient_name")).limit(top)


def vendor_variants(clean: DataFrame, vendors: DataFrame, rules) -> DataFrame:
    """Synthetic vendors and records from `vendors` (a small, already chosen name list).

    `rules` is a list of functions from a name column to the variant name column
    (NULL when the rule does not apply).  Each variant that differs from the name
    copies the vendor's first clean award in delivery order.
    """
    named = clean.withColumn("recipient_name", cut("recipient_name", NAME_WIDTH))
    first = _first_award(named, "recipient_name", vendors)
    variants = first.select(
        "recipient_name",
        "first",
        F.explode(F.array(*[F.struct(F.lit(i).alias("rule"), r(F.col("recipient_name")).alias("name"))
                            for i, r in enumerate(rules)])).alias("v"),
    ).where(F.col("v.name").isNotNull() & (F.col("v.name") != F.col("recipient_name")))
    return variants.select(
        F.concat_ws("-", F.lit("SYN"), F.lit("VENDOR"), F.col("v.name")).alias("record_key"),
        F.col("recipient_name").alias("original_name"),
        F.col("v.name").alias("synthetic_name"),
        F.col("first.naics_code").alias("naics_code"),
        F.col("first.recipient_state_code").alias("state"),
        F.col(f"first.{KEY}").alias(KEY),
        F.col("first.source_file").alias("source_file"),
        F.col("first.source_line").alias("source_line"),
        *[F.col(f"first.{c}").alias(c) for c in COPIED_ATTRIBUTES],
        F.col("first.total_dollars_obligated").alias("total_dollars_obligated"),
        F.col("first.current_total_value").alias("current_total_value"),
        F.col("first.potential_total_value").alias("potential_total_value"),
        F.lit(True).alias("is_synthetic_anomaly"),
        F.lit(VENDOR_DUPLICATE).alias("synthetic_anomaly_type"),
    )


def _replace_rule(old: str, new: str):
    return lambda c: F.replace(c, F.lit(old), F.lit(new))


def _replace_or_append(old: str, new: str, suffix: str):
    return lambda c: F.when(F.instr(c, old) > 0, F.replace(c, F.lit(old), F.lit(new))).otherwise(F.concat(c, F.lit(suffix)))


def vendor_duplicates(clean: DataFrame, frequency: DataFrame, loaded_vendors: DataFrame, top: int = 5) -> DataFrame:
    """The full load's preset: the `top` non-synthetic vendors by frequency, three replacement rules."""
    synthetic = loaded_vendors.where(F.col("is_synthetic")).select("recipient_name")
    eligible = frequency.join(synthetic, "recipient_name", "left_anti")
    chosen = _top_vendors(eligible, "vendor_frequency", top)
    return vendor_variants(clean, chosen, [_replace_rule(a, b) for a, b in DUPLICATE_RULES])


def sample_profile(clean: DataFrame, seed: int = 42):
    """The sample load's preset: (value outliers, vendor variants).

    5 categories with at least 10 awards, 5 draws each; the 3 vendors with the
    most awards, each with rule A ('LLC' -> 'L.L.C.', else append ' II') and
    rule B ('INC' -> 'INC.', else append ' CO').
    """
    values = value_outliers(clean, top=5, per_category=5, min_records=10, seed=seed)
    counts = clean.groupBy(cut("recipient_name", NAME_WIDTH).alias("recipient_name")).agg(
        F.count(F.lit(1)).alias("records")
    )
    chosen = _top_vendors(counts, "records", 3)
    variants = vendor_variants(
        clean, chosen, [_replace_or_append("LLC", "L.L.C.", " II"), _replace_or_append("INC", "INC.", " CO")]
    )
    return values, variants


def inject_sample_profile(clean: DataFrame, seed: int = 42) -> DataFrame:
    values, variants = sample_profile(clean, seed)
    return values.select("synthetic_anomaly_type", "naics_code", "recipient_name", "total_dollars_obligated").unionByName(
        variants.select(
            "synthetic_anomaly_type", "naics_code", F.col("synthetic_name").alias("recipient_name"), "total_dollars_obligated"
        )
    )
