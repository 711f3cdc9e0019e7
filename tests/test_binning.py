"""Equal-width histograms: edges, the closed last bin, constant input."""

from spendlens.functions.binning import equal_width_histogram


def _hist(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return {r["bin"]: r for r in equal_width_histogram(spark, df, "x", bins).collect()}


def test_inner_edges_go_up_and_max_stays_in_last_bin(spark):
    h = _hist(spark, [0.0, 1.0, 2.0, 2.5, 4.0, None], 4)
    assert [h[b]["count"] for b in range(4)] == [1, 1, 2, 1]
    assert (h[0]["lower"], h[3]["upper"]) == (0.0, 4.0)


def test_constant_values_fill_bin_zero(spark):
    h = _hist(spark, [25000.0] * 7, 5)
    assert [h[b]["count"] for b in range(5)] == [7, 0, 0, 0, 0]


def test_counts_sum_to_rows(spark):
    vals = [float(i % 97) * 1.37 for i in range(1000)]
    h = _hist(spark, vals, 60)
    assert sum(r["count"] for r in h.values()) == 1000 and len(h) == 60
