"""Exact percentiles equal a brute-force answer, ties and empty groups included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.functions.quantiles import exact_percentiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]


def brute(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


def test_grouped_percentiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [("a", float(v)) for v in rng.lognormal(10, 2, 3000)]
    rows += [("b", 25000.0)] * 500  # one group with a single repeated value
    rows += [(None, float(v)) for v in rng.integers(0, 5, 41)]  # a NULL group with many ties
    rows += [("a", None), ("c", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_percentiles(df, "v", PROBS, by=["g"]).collect()
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert len(got) == len(by_group)
    for r in got:
        vals = by_group[r["g"]]
        assert r["n"] == len(vals)
        for i, p in enumerate(PROBS):
            assert r[f"p{i}"] == pytest.approx(brute(vals, p), rel=1e-12, abs=1e-9)


def test_whole_table(spark):
    df = spark.range(0, 20001).select(((F.col("id") * 7919) % 20001).cast("double").alias("v"))
    r = exact_percentiles(df, "v", [0.05, 0.5]).first()
    assert (r["p0"], r["p1"]) == (1000.0, 10000.0)


def test_half_the_values_equal_and_no_values(spark):
    df = spark.range(0, 10000).select(F.when(F.col("id") % 2 == 0, 7.0).otherwise(F.col("id").cast("double")).alias("v"))
    values = [7.0 if i % 2 == 0 else float(i) for i in range(10000)]
    r = exact_percentiles(df, "v", PROBS).first()
    assert [r[f"p{i}"] for i in range(len(PROBS))] == pytest.approx([brute(values, p) for p in PROBS])
    assert tuple(exact_percentiles(df.where("false"), "v", [0.5]).first()) == (0, None)
    assert exact_percentiles(df.where("false").withColumn("g", F.lit(1)), "v", [0.5], by=["g"]).count() == 0
