"""Jobs over an award feed with no rows finish and return empty or zero results."""

import shutil

import pytest

from spendlens import jobs

CHEAP = [
    "clean_awards", "cleaning_rejects", "price_outliers", "category_zscores", "vendor_frequency",
    "category_profile", "build_vendors", "build_records", "load_summary", "overview_kpis", "agency_summary",
    "list_agencies", "flagged_contracts", "review_queue", "amount_profile", "amount_histogram",
    "zscore_histogram", "zscore_bands", "top_vendors", "vendor_frequency_distribution", "awards_by_day",
    "awards_by_month", "agency_spend", "eda_summary", "orphan_check", "constraint_check",
    "approx_amount_profile", "approx_category_profile", "approx_overview_kpis", "approx_zscore_bands",
]


@pytest.fixture(scope="module")
def empty_feed(spark, tiny, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    spark.read.parquet(f"{tiny}/award_feed.parquet").limit(0).write.parquet(str(root / "award_feed.parquet"))
    for t in ["loaded_vendors", "prior_flags", "verdicts", "app_events"]:
        shutil.copytree(f"{tiny}/{t}.parquet", root / f"{t}.parquet") if __import__("os").path.isdir(
            f"{tiny}/{t}.parquet") else shutil.copy(f"{tiny}/{t}.parquet", root / f"{t}.parquet")
    return str(root)


@pytest.mark.parametrize("name", CHEAP)
def test_job_runs_on_empty_feed(spark, empty_feed, name):
    rows = getattr(jobs, name)(spark, empty_feed).collect()
    if name == "clean_awards":
        assert rows == []
    if name == "awards_by_month":
        assert [r["count"] for r in rows] == [0] * 12
