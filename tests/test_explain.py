"""Flag types and explanation texts on hand-built flagged rows."""

from spendlens.operators import explain as X

COLS = ("record_key string, zscore_within_category double, award_day_of_year int, vendor_frequency int, "
        "isolation_forest_score double, synthetic_anomaly_type string, naics_description string, "
        "category_mean double")


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_explanation_texts(spark):
    df = _rows(spark, [
        ("pump", 3.4, 40, 2, -0.41, None, "Pump Wholesalers", 912.5),
        ("cheap", -7.06, 40, 2, -0.41, None, None, 2_500_000.0),
        ("last day", 1.1, 273, 2, -0.41, None, "Pump Wholesalers", 912.5),
        ("twin", 1.1, 40, 2, -0.41, "vendor_duplicate_perturbation", "Pump Wholesalers", 912.5),
        ("forest", 1.1, 40, 2, -0.4321, None, "Pump Wholesalers", 912.5),
        ("all", 12.0, 250, 731, -0.41, None, "Marine " * 12, 912.5),
    ])
    got = {r["record_key"]: r for r in X.explain_flags(df).collect()}
    text = {k: r["risk_factor_explanation"] for k, r in got.items()}
    assert text["pump"] == "Contract value is 3.4 standard deviations above the Pump Wholesalers category mean (mean: $913)"
    assert text["cheap"] == "Contract value is 7.1 standard deviations below the category category mean (mean: $2,500,000)"
    assert text["last day"] == "Contract awarded 0 days before fiscal year-end (Sep 30) — year-end clustering pattern detected"
    assert text["twin"] == "Vendor name matches another vendor with slight variations — possible duplicate registration pattern"
    assert text["forest"] == "Flagged by Isolation Forest algorithm (score: -0.432)" and got["forest"]["risk_factor_1"] is None
    assert got["pump"]["risk_factor_2"] is None
    assert text["all"].split(" | ") == [got["all"][f"risk_factor_{i}"] for i in (1, 2, 3)] and len(text["all"]) <= 500
    assert got["all"]["risk_factor_3"] == "Vendor appears in 731 contracts — unusually high award frequency"


def test_flag_type_precedence(spark):
    twin = "vendor_duplicate_perturbation"
    cases = [  # z-score, day of year, injected type, flag type
        (3.01, 245, twin, "vendor_duplicate"), (3.01, 245, None, "price_outlier_yearend"), (-3.01, 20, None, "price_outlier"),
        (2.99, 245, None, "yearend_cluster"), (2.99, 20, None, "isolation_forest"), (None, None, None, "isolation_forest"),
    ]
    df = _rows(spark, [(str(i), z, day, 2, -0.41, kind, "Pump Wholesalers", 912.5) for i, (z, day, kind, _) in enumerate(cases)])
    got = {r["record_key"]: r["flag_type"] for r in X.classify_flags(df).collect()}
    assert got == {str(i): case[3] for i, case in enumerate(cases)}
