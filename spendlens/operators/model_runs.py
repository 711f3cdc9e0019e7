"""What analysts' verdicts say about model runs: how two runs differ, and how far down a ranking holds good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import running_totals
from .review import APPLY_FEEDBACK_SQL, apply_feedback, normalized

KEY = "contract_award_unique_key"
TARGET_PCT = 85.0


def _flags_of(flags: DataFrame, version: str, side: str) -> DataFrame:
    """The flag with the highest id for each award that the version flags."""
    last = F.max_by(F.struct("flag_id", "flag_type", "isolation_forest_score"), "flag_id")
    return flags.where(F.col("model_version") == version).groupBy(KEY).agg(last.alias("f")).select(
        KEY, F.col("f.flag_id").alias(f"flag_{side}"), F.col("f.flag_type").alias(f"type_{side}"), F.col("f.isolation_forest_score").alias(f"score_{side}"))


def compare_model_runs(flags: DataFrame, verdicts: DataFrame, before: str = "v0.9", after: str = "v1.0") -> DataFrame:
    """Awards that only the later run flags (new), only the earlier one (dropped), or both (kept), with the earlier flag's feedback."""
    feedback = apply_feedback(flags, verdicts).select(F.col("flag_id").alias("flag_before"), F.col("analyst_feedback").alias("feedback_before"))
    known = _flags_of(flags, before, "before").join(feedback, "flag_before", "left")
    change = F.when(F.col("flag_before").isNull(), "new").when(F.col("flag_after").isNull(), "dropped").otherwise("kept")
    return known.join(_flags_of(flags, after, "after"), KEY, "full").select(
        KEY, change.alias("change"), "type_before", "type_after", "score_before", "score_after", "feedback_before")


def score_cutoff_from_reviews(flags: DataFrame, verdicts: DataFrame, version: str = "v1.0", target_pct: float = TARGET_PCT) -> DataFrame:
    """For every score among reviewed real flags, the share of actionable ones down to it, and the last score where the target is met."""
    ranked = flags.where((F.col("model_version") == version) & ~F.col("is_synthetic_anomaly") & F.col("isolation_forest_score").isNotNull())
    feedback = apply_feedback(flags, verdicts).select("flag_id", normalized("analyst_feedback").alias("state"))
    reviewed = ranked.select("flag_id", "isolation_forest_score").join(feedback.where(F.col("state").isin("actionable", "not_actionable")), "flag_id")
    by_score = reviewed.groupBy("isolation_forest_score").agg(F.count(F.lit(1)).alias("reviewed"), F.count_if(F.col("state") == "actionable").alias("actionable"))
    shares = running_totals(by_score, "isolation_forest_score", sums=["reviewed", "actionable"]).withColumn(
        "actionability_pct", 100 * F.col("actionable") / F.col("reviewed")).withColumn("meets_target", F.col("actionability_pct") >= target_pct)
    cutoff = shares.where("meets_target").agg(F.max("isolation_forest_score")).first()[0]
    is_cutoff = F.coalesce(F.col("isolation_forest_score") == F.lit(cutoff).cast("decimal(10,6)"), F.lit(False))
    return shares.select("isolation_forest_score", "reviewed", "actionable", "actionability_pct", "meets_target", is_cutoff.alias("is_cutoff"))


COMPARE_MODEL_RUNS_SQL = f"""
WITH feedback AS ({APPLY_FEEDBACK_SQL}),
latest AS (SELECT * FROM prior_flags WHERE model_version IN ('v0.9', 'v1.0')
           QUALIFY row_number() OVER (PARTITION BY contract_award_unique_key, model_version ORDER BY flag_id DESC) = 1),
b AS (SELECT l.*, f.analyst_feedback AS feedback FROM latest l JOIN feedback f USING (flag_id) WHERE model_version = 'v0.9'),
a AS (SELECT * FROM latest WHERE model_version = 'v1.0')
SELECT COALESCE(a.contract_award_unique_key, b.contract_award_unique_key) AS contract_award_unique_key,
       CASE WHEN b.flag_id IS NULL THEN 'new' WHEN a.flag_id IS NULL THEN 'dropped' ELSE 'kept' END AS change,
       b.flag_type AS type_before, a.flag_type AS type_after, b.isolation_forest_score AS score_before,
       a.isolation_forest_score AS score_after, b.feedback AS feedback_before
FROM b FULL JOIN a ON a.contract_award_unique_key = b.contract_award_unique_key
"""

SCORE_CUTOFF_SQL = rf"""
WITH feedback AS ({APPLY_FEEDBACK_SQL}),
reviewed AS (SELECT isolation_forest_score, lower(regexp_replace(f.analyst_feedback, '^\s+|\s+$', '', 'g')) AS state
             FROM prior_flags JOIN feedback f USING (flag_id)
             WHERE model_version = 'v1.0' AND NOT is_synthetic_anomaly AND isolation_forest_score IS NOT NULL),
running AS (SELECT isolation_forest_score, CAST(sum(count(*)) OVER w AS BIGINT) AS reviewed,
                   CAST(sum(count(*) FILTER (state = 'actionable')) OVER w AS BIGINT) AS actionable
            FROM reviewed WHERE state IN ('actionable', 'not_actionable') GROUP BY 1 WINDOW w AS (ORDER BY isolation_forest_score)),
shares AS (SELECT *, 100.0::DOUBLE * actionable / reviewed AS actionability_pct FROM running)
SELECT *, actionability_pct >= 85 AS meets_target,
       COALESCE(isolation_forest_score = (SELECT max(isolation_forest_score) FROM shares WHERE actionability_pct >= 85), false) AS is_cutoff
FROM shares
"""
