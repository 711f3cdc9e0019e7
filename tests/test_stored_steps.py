"""What single jobs store and fit, over the smallest tables."""

import os

from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.operators.enrich import category_zscores
from spendlens.operators import star as S
from spendlens.sources.tables import award_feed, loaded_vendors
from spendlens.operators.clean import clean_awards
from spendlens.plans.load import build_load
from spendlens.session import checkpoint_root


def test_new_vendors_are_appended_once(spark, tiny):
    loaded = loaded_vendors(spark, tiny)
    want = S.build_vendors(clean_awards(award_feed(spark, tiny)), loaded)
    got = jobs.build_vendors(spark, tiny)
    assert got.columns == want.columns and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    table = jobs._vendor_table(spark, loaded, want)
    assert table.count() == loaded.count() + want.count()
    assert table.join(want, "recipient_name", "left_semi").groupBy("recipient_name").count().where("count > 1").count() == 0


def _tables_of(spark, job):
    """The star tables that the last run of `job` stored."""
    root = os.path.join(checkpoint_root(spark).removeprefix("file:"), "spendlens", job)
    folder = max((os.path.join(root, f) for f in os.listdir(root)), key=os.path.getmtime)
    return {t: spark.read.parquet(os.path.join(folder, t)) for t in ("vendors", "records") if os.path.isdir(os.path.join(folder, t))}


def test_zscores_are_stored_on_the_record_table(spark, tiny):
    got = jobs.category_zscores(spark, tiny)
    want = category_zscores(clean_awards(award_feed(spark, tiny)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    records = _tables_of(spark, "category_zscores")["records"]
    assert records.count() == want.count() and records.where("zscore_within_category is null").count() == 0


def test_injected_rows_are_appended_to_the_stored_tables(spark, tiny):
    real = clean_awards(award_feed(spark, tiny)).count()
    for job, folder in ((jobs.inject_value_outliers, "value_outliers"), (jobs.inject_vendor_duplicates, "vendor_duplicates")):
        got = job(spark, tiny).collect()
        tables = _tables_of(spark, folder)
        records, vendors = tables["records"], tables["vendors"]
        added = records.where("is_synthetic_anomaly")
        assert got and added.count() == len(got) and records.count() == real + len(got)
        assert sorted(r["total_dollars_obligated"] for r in got) == sorted(r["total_dollars_obligated"] for r in added.collect())
        assert records.join(vendors, "vendor_id", "left_anti").count() == 0
        assert records.groupBy("record_id").count().where("count > 1").count() == 0
        if folder == "vendor_duplicates":
            names = {r["recipient_name"] for r in added.join(vendors.where("is_synthetic"), "vendor_id").collect()}
            assert names == {r["synthetic_name"] for r in got}


def test_forest_nodes_make_whole_trees(spark, tiny):
    nodes = jobs.iforest_fit(spark, tiny)
    assert nodes.agg(F.countDistinct("tree")).first()[0] == 100
    inner = nodes.where("feature >= 0")
    children = inner.select("tree", F.explode(F.array("left", "right")).alias("node"))
    # Every node but the root is the child of exactly one other.
    others = nodes.where("node > 0").select("tree", "node")
    assert children.exceptAll(others).count() == 0 and others.exceptAll(children).count() == 0
    assert nodes.where("feature < 0 and (leaf_path is null or isnan(leaf_path))").count() == 0


def test_the_feed_is_sorted_only_after_it_is_dealt_out_by_key(spark, tiny):
    plan = clean_awards(award_feed(spark, tiny))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange ")


def test_awards_stay_where_they_are_to_meet_their_category(spark, tiny):
    load = build_load(award_feed(spark, tiny), loaded_vendors(spark, tiny), preset="none")
    plan = load.wide._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(coalesce(naics_code" not in plan
