"""The stored load against expected-result SQL, and the approximate variants against exact answers."""

import bisect

from pyspark.sql import functions as F

from sqlcheck import compare, duck
from spendlens import jobs
from spendlens.operators import clean as CL
from spendlens.operators import enrich as EN
from spendlens.plans.load import build_load
from spendlens.sources import tables as T


def test_etl_load_real_rows(spark, odd):
    rows = jobs.etl_load(spark, odd)
    real = rows.where(~F.col("is_synthetic_anomaly")).select(
        "record_key", "recipient_name", "naics_code", "total_dollars_obligated", "vendor_frequency",
        "category_mean", "category_std", "zscore_within_category")
    sql = f"""
    SELECT z.contract_award_unique_key AS record_key, substr(z.recipient_name, 1, 500) AS recipient_name,
           z.naics_code, z.total_dollars_obligated, f.vendor_frequency, z.category_mean, z.category_std,
           z.zscore_within_category
    FROM ({EN.PRICE_OUTLIERS_SQL.replace('WHERE abs(zscore_within_category) > 3.0', '')}) z
    JOIN ({EN.VENDOR_FREQUENCY_SQL}) f ON f.recipient_name = substr(z.recipient_name, 1, 500)
    """
    assert compare(real, duck(odd), sql) == []
    syn = rows.where("is_synthetic_anomaly")
    assert syn.where(F.col("zscore_within_category").isNotNull() | F.col("category_mean").isNotNull()).count() == 0
    dup = syn.where("synthetic_anomaly_type = 'vendor_duplicate_perturbation'")
    assert dup.where("vendor_frequency != 0").count() == 0


def test_sample_load_injects_the_small_preset(spark, tiny):
    rows = jobs.sample_etl_load(spark, tiny)
    counts = {r[0]: r[1] for r in rows.where("is_synthetic_anomaly").groupBy("synthetic_anomaly_type").count().collect()}
    assert counts["value_outlier_lognormal"] == 25
    assert counts["vendor_duplicate_perturbation"] == 6


def _amounts(spark, root):
    return sorted(float(r[0]) for r in CL.clean_awards(
        spark.read.parquet(f"{root}/award_feed.parquet")).select("total_dollars_obligated").collect())


def test_approx_amount_profile_rank_error(spark, tiny):
    vals = _amounts(spark, tiny)
    n = len(vals)
    r = jobs.approx_amount_profile(spark, tiny).first()
    assert r["n"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
    last = float("-inf")
    for name, p in [("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9), ("p95", .95), ("p99", .99)]:
        rank = bisect.bisect_right(vals, r[name])
        assert abs(rank - p * n) <= 0.01 * n + 1
        assert r[name] >= last
        last = r[name]


def test_approx_kpis_within_two_percent(spark, odd):
    exact = jobs.overview_kpis(spark, odd).first()
    approx = jobs.approx_overview_kpis(spark, odd).first()
    assert approx["real_records"] == exact["real_records"] and approx["total_flags"] == exact["total_flags"]
    for c in ["real_vendors", "agencies"]:
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]


def test_approx_bands_close_to_exact(spark, odd):
    exact = {r["band"]: r["count"] for r in jobs.zscore_bands(spark, odd).collect()}
    approx = {r["band"]: r["count"] for r in jobs.approx_zscore_bands(spark, odd).collect()}
    n = jobs.clean_awards(spark, odd).count()
    assert all(abs(approx[b] - exact[b]) <= 0.005 * n + 10 for b in exact)


def test_approx_category_profile_rank_error(spark, tiny):
    exact = {r["rank"]: r for r in jobs.category_profile(spark, tiny).collect()}
    approx = {r["rank"]: r for r in jobs.approx_category_profile(spark, tiny).collect()}
    assert exact.keys() == approx.keys()
    clean = CL.clean_awards(spark.read.parquet(f"{tiny}/award_feed.parquet"))
    for k, e in exact.items():
        a = approx[k]
        assert (a["naics_code"], a["record_count"]) == (e["naics_code"], e["record_count"])
        vals = sorted(float(r[0]) for r in clean.where(F.col("naics_code") == e["naics_code"])
                      .select("total_dollars_obligated").collect())
        rank = bisect.bisect_right(vals, a["p99_value"])
        n = len(vals)
        assert abs(rank - 0.99 * n) <= 0.001 * n + 1


def test_load_builds_vendors_and_their_frequencies_once(spark, tiny):
    load = build_load(T.award_feed(spark, tiny), T.loaded_vendors(spark, tiny))
    for table in (load.new_vendors, load.frequency):
        assert "Aggregate" not in table._jdf.queryExecution().optimizedPlan().toString()
