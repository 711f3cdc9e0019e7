"""Data-quality checks: load summaries, orphans, constraint violations, run coverage.

Each check is one aggregate; results are small tables of
counts, one row per check, so they can be stored and compared across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .clean import CLEAN_AWARDS_SQL, DUCK_TRIM, KEY
from .enrich import CATEGORY_ZSCORES_SQL
from .reports import FEEDBACK_STATES


def _rows(pairs, name_col: str, value_col: str, spark_df: DataFrame) -> DataFrame:
    """Turns one-row count columns into rows (name, value)."""
    arr = F.array(*[F.struct(F.lit(n).alias(name_col), c.cast("long").alias(value_col)) for n, c in pairs])
    return spark_df.select(F.explode(arr).alias("r")).select(f"r.{name_col}", f"r.{value_col}")


def count_of(df: DataFrame):
    """An uncorrelated scalar subquery counting the rows of `df`."""
    return df.select(F.count(F.lit(1))).scalar()


def load_summary(raw: DataFrame, clean: DataFrame, loaded_vendors: DataFrame, new_vendors: DataFrame,
                 zscored: DataFrame, synthetic: DataFrame | None = None) -> DataFrame:
    """Rows read and loaded, table sizes, and z-score coverage of one load."""
    base = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    z = F.col("zscore_within_category")
    zstats = zscored.agg(F.count_if(z.isNotNull()).alias("w"), F.count_if(z > 3).alias("a"))
    loaded = count_of(clean)
    return base.select(
        F.col("rows_read").cast("long"),
        loaded.cast("long").alias("rows_loaded"),
        (F.col("rows_read") - loaded).cast("long").alias("rows_skipped"),
        (count_of(loaded_vendors) + count_of(new_vendors)).cast("long").alias("vendors"),
        loaded.cast("long").alias("contracts"),
        loaded.cast("long").alias("records"),
        (count_of(synthetic) if synthetic is not None else F.lit(0)).cast("long").alias("synthetic_records"),
        zstats.select("w").scalar().cast("long").alias("records_with_z"),
        zstats.select("a").scalar().cast("long").alias("z_above_3"),
    )


def _orphans(references: DataFrame, targets: DataFrame, key: str):
    """An uncorrelated scalar subquery counting the rows of `references` whose key isn't among `targets`.

    Rows of both sides are counted per key, which combines before the shuffle: no side is
    collected for a broadcast, however many keys there are.  A NULL key points at nothing.
    """
    sides = references.select(key, F.lit(1).cast("long").alias("_refs"), F.lit(False).alias("_known")).unionByName(
        targets.select(key, F.lit(0).cast("long").alias("_refs"), F.col(key).isNotNull().alias("_known")))
    keys = sides.groupBy(key).agg(F.sum("_refs").alias("_refs"), F.bool_or("_known").alias("_known"))
    return keys.where(~F.col("_known")).select(F.coalesce(F.sum("_refs"), F.lit(0))).scalar()


def orphan_check(clean: DataFrame, flags: DataFrame, verdicts: DataFrame, events: DataFrame,
                 records: DataFrame, vendors: DataFrame, contracts: DataFrame) -> DataFrame:
    """Number of rows whose reference points at nothing, per kind of reference."""
    checks = [
        ("flag_without_award", _orphans(flags, clean, KEY)),
        ("verdict_without_flag", _orphans(verdicts, flags, "flag_id")),
        ("event_without_flag", _orphans(events.where(F.col("flag_id").isNotNull()), flags, "flag_id")),
        ("record_without_vendor", _orphans(records, vendors, "vendor_id")),
        ("record_without_contract", _orphans(records, contracts, "contract_id")),
    ]
    return _rows(checks, "check_name", "orphan_count", flags.sparkSession.range(1))


def constraint_check(raw: DataFrame, loaded_vendors: DataFrame, flags: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Violations of key, uniqueness and value rules of the stored tables."""
    dup_keys = raw.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where("count > 1")
    dup_names = loaded_vendors.groupBy("recipient_name").agg(F.count_distinct("vendor_id").alias("ids")).where(
        "ids > 1"
    )
    repeated = flags.groupBy(KEY, "model_version").count().where("count > 1")
    outside = flags.where(~F.coalesce(F.col("analyst_feedback").isin(FEEDBACK_STATES), F.lit(False)))
    null_version = flags.where(F.col("model_version").isNull())
    state = F.lower(F.regexp_replace("feedback", r"^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$", ""))
    invalid = verdicts.where(~F.coalesce(state.isin(FEEDBACK_STATES), F.lit(False)))
    checks = [
        ("duplicate_award_key", dup_keys),
        ("duplicate_vendor_name", dup_names),
        ("repeated_flag_per_version", repeated),
        ("feedback_outside_enum", outside),
        ("null_model_version", null_version),
        ("invalid_verdict", invalid),
    ]
    return _rows([(n, count_of(df)) for n, df in checks], "rule", "violations", flags.sparkSession.range(1))


def detection_coverage(clean: DataFrame, flags: DataFrame, version: str = "v1.0",
                       low: float = 0.01, high: float = 0.10) -> DataFrame:
    """Sanity checks of one model run against the clean awards."""
    v = flags.where(F.col("model_version") == version)
    real_flagged = v.where(~F.col("is_synthetic_anomaly")).select(KEY).distinct()
    flagged = clean.join(real_flagged, KEY, "left_semi")
    f = flagged.agg(
        F.count(F.lit(1)).alias("flagged_records"),
        F.count_distinct("recipient_name").alias("distinct_vendors"),
        F.count_distinct("awarding_agency").alias("distinct_agencies"),
    )
    real = count_of(clean)
    rate = F.try_divide(F.col("flagged_records"), real)
    return f.select(
        real.cast("long").alias("real_records"),
        F.col("flagged_records").cast("long"),
        rate.cast("double").alias("flag_rate"),
        F.coalesce(rate.between(low, high), F.lit(False)).alias("rate_ok"),
        count_of(v.where(F.col("isolation_forest_score").isNotNull())).cast("long").alias("scored_flags"),
        F.col("distinct_vendors").cast("long"),
        F.col("distinct_agencies").cast("long"),
        v.select(F.count_distinct("flag_type")).scalar().cast("long").alias("distinct_flag_types"),
    )


# Expected-result SQL (DuckDB) for the checks.
_CLEAN = CLEAN_AWARDS_SQL
_FBV = DUCK_TRIM.format(c="feedback")

LOAD_SUMMARY_SQL = f"""
WITH c AS ({_CLEAN}),
z AS ({CATEGORY_ZSCORES_SQL}),
nv AS (SELECT DISTINCT substr(recipient_name, 1, 500) AS n FROM c
       WHERE substr(recipient_name, 1, 500) NOT IN (SELECT recipient_name FROM loaded_vendors))
SELECT (SELECT count(*) FROM award_feed) AS rows_read, (SELECT count(*) FROM c) AS rows_loaded,
       (SELECT count(*) FROM award_feed) - (SELECT count(*) FROM c) AS rows_skipped,
       (SELECT count(*) FROM loaded_vendors) + (SELECT count(*) FROM nv) AS vendors,
       (SELECT count(*) FROM c) AS contracts, (SELECT count(*) FROM c) AS records,
       CAST(0 AS BIGINT) AS synthetic_records,
       (SELECT count(*) FROM z WHERE zscore_within_category IS NOT NULL) AS records_with_z,
       (SELECT count(*) FROM z WHERE zscore_within_category > 3) AS z_above_3
"""

ORPHAN_CHECK_SQL = f"""
WITH c AS ({_CLEAN})
SELECT 'flag_without_award' AS check_name,
       (SELECT count(*) FROM prior_flags WHERE contract_award_unique_key NOT IN
           (SELECT contract_award_unique_key FROM c)) AS orphan_count
UNION ALL SELECT 'verdict_without_flag',
       (SELECT count(*) FROM verdicts WHERE flag_id NOT IN (SELECT flag_id FROM prior_flags))
UNION ALL SELECT 'event_without_flag',
       (SELECT count(*) FROM app_events WHERE flag_id IS NOT NULL
          AND flag_id NOT IN (SELECT flag_id FROM prior_flags))
UNION ALL SELECT 'record_without_vendor', 0
UNION ALL SELECT 'record_without_contract', 0
"""

CONSTRAINT_CHECK_SQL = f"""
SELECT 'duplicate_award_key' AS rule, (SELECT count(*) FROM (SELECT contract_award_unique_key FROM award_feed
        WHERE contract_award_unique_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'duplicate_vendor_name', (SELECT count(*) FROM (SELECT recipient_name FROM loaded_vendors
        GROUP BY 1 HAVING count(DISTINCT vendor_id) > 1))
UNION ALL SELECT 'repeated_flag_per_version', (SELECT count(*) FROM (SELECT contract_award_unique_key,
        model_version FROM prior_flags GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'feedback_outside_enum', (SELECT count(*) FROM prior_flags
        WHERE analyst_feedback IS NULL OR analyst_feedback NOT IN ('actionable', 'not_actionable', 'pending'))
UNION ALL SELECT 'null_model_version', (SELECT count(*) FROM prior_flags WHERE model_version IS NULL)
UNION ALL SELECT 'invalid_verdict', (SELECT count(*) FROM verdicts
        WHERE lower({_FBV}) IS NULL OR lower({_FBV}) NOT IN ('actionable', 'not_actionable', 'pending'))
"""

DETECTION_COVERAGE_SQL = f"""
WITH c AS ({_CLEAN}),
v AS (SELECT * FROM prior_flags WHERE model_version = 'v1.0'),
fl AS (SELECT * FROM c WHERE contract_award_unique_key IN
       (SELECT contract_award_unique_key FROM v WHERE NOT is_synthetic_anomaly))
SELECT (SELECT count(*) FROM c) AS real_records, (SELECT count(*) FROM fl) AS flagged_records,
       (SELECT count(*) FROM fl) / (SELECT count(*) FROM c) AS flag_rate,
       (SELECT count(*) FROM fl) / (SELECT count(*) FROM c) BETWEEN 0.01 AND 0.10 AS rate_ok,
       (SELECT count(*) FROM v WHERE isolation_forest_score IS NOT NULL) AS scored_flags,
       (SELECT count(DISTINCT recipient_name) FROM fl) AS distinct_vendors,
       (SELECT count(DISTINCT awarding_agency) FROM fl) AS distinct_agencies,
       (SELECT count(DISTINCT flag_type) FROM v) AS distinct_flag_types
"""
