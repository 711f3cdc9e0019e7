"""Review reporting: overview counts, flag summaries, agency tables, the queue.

Stored flags are joined to clean awards on the award key.  Per-agency and
per-type results have one row per agency or type (a small domain), so their
ranks are computed over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import cents_sum, half_up_mean
from ..functions.ranking import small_rank, with_position
from ..functions.text import utrim
from .clean import CLEAN_AWARDS_SQL, DUCK_TRIM, KEY
from .enrich import DUCK_HALF_UP_MEAN

FEEDBACK_STATES = ["actionable", "not_actionable", "pending"]
ACTIONABILITY_TARGET = 85.0
TYPE_LABELS = [
    ("price_outlier", "Price Outlier"),
    ("price_outlier_yearend", "Price Outlier + Year-End"),
    ("yearend_cluster", "Year-End Cluster"),
    ("vendor_duplicate", "Vendor Duplicate"),
    ("isolation_forest", "IF Algorithm"),
]


def overview_kpis(clean: DataFrame, flags: DataFrame) -> DataFrame:
    """Real records, all stored flags, distinct vendors and distinct non-NULL agencies."""
    total_flags = flags.select(F.count(F.lit(1))).scalar()
    return clean.agg(
        F.count(F.lit(1)).alias("real_records"),
        F.count_distinct("recipient_name").alias("real_vendors"),
        F.count_distinct("awarding_agency").alias("agencies"),
    ).select("real_records", total_flags.cast("long").alias("total_flags"), "real_vendors", "agencies")


def flags_by_type(flags: DataFrame, version: str | None = None) -> DataFrame:
    if version is not None:
        flags = flags.where(F.col("model_version") == version)
    g = flags.groupBy("flag_type").agg(
        F.count(F.lit(1)).alias("flag_count"),
        F.round(F.avg("isolation_forest_score"), 3).cast("double").alias("avg_if_score"),
        F.round(F.avg("zscore_deviation"), 2).cast("double").alias("avg_zscore"),
    )
    ranked = small_rank(g, F.desc("flag_count"), F.asc("flag_type"))
    return ranked.select("rank", "flag_type", "flag_count", "avg_if_score", "avg_zscore").orderBy("rank")


def normalized_feedback(col: str = "analyst_feedback"):
    return F.lower(utrim(col))


def actionability_rate(flags: DataFrame, exclude_synthetic: bool = True, version: str | None = None) -> DataFrame:
    """Counts by feedback state and 100 x actionable / reviewed (1 dp, NULL if none reviewed)."""
    if exclude_synthetic:
        flags = flags.where(~F.col("is_synthetic_anomaly"))
    if version is not None:
        flags = flags.where(F.col("model_version") == version)
    fb = normalized_feedback()
    act, nact = F.count_if(fb == "actionable"), F.count_if(fb == "not_actionable")
    return flags.agg(
        F.count(F.lit(1)).alias("total_flags"),
        act.alias("actionable"),
        nact.alias("not_actionable"),
        F.count_if(fb == "pending").alias("pending"),
    ).withColumn(
        "actionability_pct",
        F.when(
            F.col("actionable") + F.col("not_actionable") > 0,
            F.round(F.lit(100.0) * F.col("actionable") / (F.col("actionable") + F.col("not_actionable")), 1),
        ),
    )


def review_progress(flags: DataFrame, target: float = ACTIONABILITY_TARGET) -> DataFrame:
    rate = actionability_rate(flags)
    return rate.select(
        F.when(F.col("total_flags") > 0, (F.col("total_flags") - F.col("pending")) / F.col("total_flags")).alias(
            "reviewed_share"
        ),
        "actionability_pct",
        F.coalesce(F.col("actionability_pct") >= F.lit(target), F.lit(False)).alias("meets_target"),
    )


def agency_summary(clean: DataFrame, flags: DataFrame, version: str | None = "v1.0") -> DataFrame:
    """Per agency (NULL is one group): records, flags of `version`, flag rate and spend."""
    if version is not None:
        flags = flags.where(F.col("model_version") == version)
    per_key = flags.groupBy(KEY).agg(F.count(F.lit(1)).alias("_flags"))
    g = (
        clean.join(per_key, KEY, "left")
        .groupBy("awarding_agency")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.coalesce(F.sum("_flags"), F.lit(0)).cast("long").alias("total_flags"),
            cents_sum("total_dollars_obligated").alias("_cents"),
            F.count("total_dollars_obligated").alias("_n"),
            F.sum("total_dollars_obligated").cast("decimal(38,2)").alias("total_value"),
        )
        .withColumn("avg_value", half_up_mean("_cents", "_n"))
        .withColumn(
            "flag_rate_pct", F.round(F.lit(100.0) * F.col("total_flags") / F.col("total_records"), 2).cast("double")
        )
    )
    ranked = small_rank(g, F.desc("total_flags"), F.asc_nulls_last("awarding_agency"))
    return ranked.select(
        "rank", "awarding_agency", "total_records", "total_flags", "flag_rate_pct", "avg_value", "total_value"
    ).orderBy("rank")


def list_agencies(clean: DataFrame) -> DataFrame:
    agencies = clean.where(F.col("awarding_agency").isNotNull()).select("awarding_agency").distinct()
    return small_rank(agencies, "awarding_agency", name="position").select("position", "awarding_agency").orderBy(
        "position"
    )


FLAG_DETAIL_COLUMNS = [
    "flag_id",
    KEY,
    "model_version",
    "flag_type",
    "isolation_forest_score",
    "zscore_deviation",
    "analyst_feedback",
    "recipient_name",
    "awarding_agency",
    "naics_code",
    "total_dollars_obligated",
    "action_date",
]


def flag_details(flags: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored flags joined to their clean awards; flags on unknown keys drop out."""
    return flags.join(clean, KEY, "inner").select(*FLAG_DETAIL_COLUMNS)


def flagged_contracts(flags: DataFrame, clean: DataFrame) -> DataFrame:
    """Flag details, most anomalous first (score ascending, NULL last, then flag_id)."""
    details = flag_details(flags, clean)
    ranked = with_position(details, F.asc_nulls_last("isolation_forest_score"), F.asc("flag_id"))
    return ranked.select("position", *FLAG_DETAIL_COLUMNS)


def review_queue(
    flags: DataFrame,
    clean: DataFrame,
    agency: str | None = None,
    flag_type: str | None = None,
    max_score: float | None = None,
    limit: int = 100,
) -> DataFrame:
    """The `limit` newest flags (highest flag_id), optionally filtered."""
    d = flag_details(flags, clean)
    if agency is not None:
        d = d.where(F.col("awarding_agency") == agency)
    if flag_type is not None:
        d = d.where(F.col("flag_type") == flag_type)
    if max_score is not None:
        d = d.where(F.col("isolation_forest_score") <= F.lit(max_score))
    return d.orderBy(F.desc("flag_id")).limit(limit).select(
        "flag_id",
        KEY,
        "recipient_name",
        "awarding_agency",
        "flag_type",
        "isolation_forest_score",
        "total_dollars_obligated",
        "analyst_feedback",
    )


def _money_text(amount):
    a = amount.cast("decimal(38,6)")
    millions = F.format_string("$%.2fM", F.bround(a, -4).cast("double") / F.lit(1_000_000))
    thousands = F.format_string("$%.1fK", F.bround(a, -2).cast("double") / F.lit(1_000))
    units = F.concat(F.lit("$"), F.format_number(F.bround(a, 2), 2))
    return (
        F.when(amount.isNull(), "N/A")
        .when(a >= 1_000_000, millions)
        .when(a >= 1_000, thousands)
        .otherwise(units)
    )


def flag_report(details: DataFrame) -> DataFrame:
    """Display columns for flag details: money text, severity, type label, cut names."""
    score = F.col("isolation_forest_score")
    severity = (
        F.when(score.isNull(), "N/A").when(score < -0.6, "Strong").when(score < -0.4, "Moderate").otherwise("Mild")
    )
    label = F.col("flag_type")
    for code, text in reversed(TYPE_LABELS):
        label = F.when(F.col("flag_type") == code, F.lit(text)).otherwise(label)
    return details.select(
        "flag_id",
        _money_text(F.col("total_dollars_obligated")).alias("amount_display"),
        severity.alias("severity"),
        label.alias("type_label"),
        F.substring("recipient_name", 1, 50).alias("vendor_short"),
        F.substring("awarding_agency", 1, 40).alias("agency_short"),
    )


# Expected-result SQL (DuckDB) for the report queries.

_FB = DUCK_TRIM.format(c="analyst_feedback")

OVERVIEW_KPIS_SQL = f"""
WITH c AS ({CLEAN_AWARDS_SQL})
SELECT count(*) AS real_records, (SELECT count(*) FROM prior_flags) AS total_flags,
       count(DISTINCT recipient_name) AS real_vendors, count(DISTINCT awarding_agency) AS agencies
FROM c
"""

FLAGS_BY_TYPE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, flag_type) AS INTEGER) AS rank, flag_type,
       count(*) AS flag_count, round(avg(isolation_forest_score), 3) AS avg_if_score,
       round(avg(zscore_deviation), 2) AS avg_zscore
FROM prior_flags GROUP BY flag_type
"""

ACTIONABILITY_RATE_SQL = f"""
WITH f AS (SELECT lower({_FB}) AS fb FROM prior_flags WHERE NOT is_synthetic_anomaly)
SELECT count(*) AS total_flags, count(*) FILTER (WHERE fb = 'actionable') AS actionable,
       count(*) FILTER (WHERE fb = 'not_actionable') AS not_actionable,
       count(*) FILTER (WHERE fb = 'pending') AS pending,
       CASE WHEN count(*) FILTER (WHERE fb IN ('actionable', 'not_actionable')) > 0 THEN
         round(100.0 * count(*) FILTER (WHERE fb = 'actionable')
               / count(*) FILTER (WHERE fb IN ('actionable', 'not_actionable')), 1) END AS actionability_pct
FROM f
"""

REVIEW_PROGRESS_SQL = f"""
SELECT CASE WHEN total_flags > 0 THEN (total_flags - pending) / total_flags END AS reviewed_share,
       actionability_pct, COALESCE(actionability_pct >= 85.0, false) AS meets_target
FROM ({ACTIONABILITY_RATE_SQL})
"""

AGENCY_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_AWARDS_SQL}),
k AS (SELECT contract_award_unique_key, count(*) AS n FROM prior_flags WHERE model_version = 'v1.0' GROUP BY 1),
g AS (SELECT awarding_agency, count(*) AS total_records, CAST(COALESCE(sum(k.n), 0) AS BIGINT) AS total_flags,
             {DUCK_HALF_UP_MEAN.format(c='total_dollars_obligated')} AS avg_value,
             CAST(sum(total_dollars_obligated) AS DECIMAL(38,2)) AS total_value
      FROM c LEFT JOIN k USING (contract_award_unique_key) GROUP BY awarding_agency)
SELECT CAST(row_number() OVER (ORDER BY total_flags DESC, awarding_agency ASC NULLS LAST) AS INTEGER) AS rank,
       awarding_agency, total_records, total_flags,
       round(100.0 * total_flags / total_records, 2) AS flag_rate_pct, avg_value, total_value
FROM g
"""

LIST_AGENCIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY awarding_agency) AS INTEGER) AS position, awarding_agency
FROM (SELECT DISTINCT awarding_agency FROM ({CLEAN_AWARDS_SQL}) WHERE awarding_agency IS NOT NULL)
"""

FLAG_DETAILS_SQL = f"""
SELECT f.flag_id, f.contract_award_unique_key, f.model_version, f.flag_type, f.isolation_forest_score,
       f.zscore_deviation, f.analyst_feedback, c.recipient_name, c.awarding_agency, c.naics_code,
       c.total_dollars_obligated, c.action_date
FROM prior_flags f JOIN ({CLEAN_AWARDS_SQL}) c USING (contract_award_unique_key)
"""

FLAGGED_CONTRACTS_SQL = f"""
SELECT row_number() OVER (ORDER BY isolation_forest_score ASC NULLS LAST, flag_id) AS position, *
FROM ({FLAG_DETAILS_SQL})
"""

REVIEW_QUEUE_SQL = f"""
SELECT flag_id, contract_award_unique_key, recipient_name, awarding_agency, flag_type, isolation_forest_score,
       total_dollars_obligated, analyst_feedback
FROM ({FLAG_DETAILS_SQL}) ORDER BY flag_id DESC LIMIT 100
"""
