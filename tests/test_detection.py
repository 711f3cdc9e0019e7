"""Laws of the detection job over the smallest table set."""

import pytest
from pyspark.sql import functions as F
from spendlens.plans.load import build_load
from spendlens.sources import tables as T


@pytest.fixture(scope="module")
def load(spark, tiny):
    return build_load(T.award_feed(spark, tiny), T.loaded_vendors(spark, tiny))


def test_injected_rows(load):
    counts = {r[0]: r[1] for r in load.wide.groupBy("synthetic_anomaly_type").count().collect()}
    assert counts.get("value_outlier_lognormal", 0) % 10 == 0 and counts.get("value_outlier_lognormal", 0) <= 50
    assert counts.get("vendor_duplicate_perturbation", 0) <= 15
    syn = load.wide.where("is_synthetic_anomaly")
    assert syn.where(F.col("zscore_within_category").isNotNull()).count() == 0
