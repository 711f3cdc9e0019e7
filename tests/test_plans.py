"""Physical plans: no pair-producing joins, pruned scans, map-side combining."""

import pytest

from spendlens import jobs
from spendlens.operators import quality as Q

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["price_outliers", "agency_summary", "overview_kpis", "orphan_check",
                                  "constraint_check", "vendor_frequency", "apply_feedback", "cleaning_rejects",
                                  "load_summary", "detection_coverage"])
def test_no_pair_producing_joins(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert not any(p in plan for p in PAIR_JOINS)


def test_orphans_are_counted_without_collecting_keys(spark, tmp_path):
    """All rows are made up for the test."""
    key = "contract_award_unique_key"

    def table(name, rows, schema):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, schema).write.parquet(path)
        return spark.read.parquet(path)

    clean = table("clean", [("A",), ("B",)], f"{key} string")
    flags = table("flags", [(1, "A"), (2, "gone"), (3, "gone"), (4, None)], f"flag_id long, {key} string")
    verdicts = table("verdicts", [(1,), (9,), (9,)], "flag_id long")
    events = table("events", [(2,), (8,), (None,)], "flag_id long")
    records = table("records", [(1, 1), (2, 5)], "vendor_id long, contract_id long")
    found = Q.orphan_check(clean, flags, verdicts, events, records, records.select("vendor_id"), records.select("contract_id").limit(0))
    assert {r["check_name"]: r["orphan_count"] for r in found.collect()} == {
        "flag_without_award": 3, "verdict_without_flag": 2, "event_without_flag": 1, "record_without_vendor": 0, "record_without_contract": 2}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "BroadcastExchange" not in plan
