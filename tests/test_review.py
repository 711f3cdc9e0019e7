"""Feedback, audit and display rules on hand-built rows (all names and texts are made up)."""

import datetime as dt
from decimal import Decimal

from spendlens.operators import reports as R

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
FLAGS = ("flag_id long, analyst_feedback string, feedback_timestamp timestamp, reviewed_by_role string, "
         "is_synthetic_anomaly boolean")
VERDICTS = ("verdict_id long, flag_id long, feedback string, feedback_notes string, reviewer string, "
            "reviewer_role string, submitted_at timestamp, received_at timestamp")
EVENTS = ("event_id long, occurred_at timestamp, event_type string, user_name string, user_role string, "
          "ip_address string, session_token_hash string, page string, flag_id long, old_threshold double, "
          "new_threshold double, reason string")


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_display_columns(spark):
    details = spark.createDataFrame([
        (1, Decimal("1234567.50"), -0.61, "price_outlier", "V" * 60, "A" * 50),
        (2, Decimal("2250.00"), -0.45, "yearend_cluster", "v", None),
        (3, Decimal("999.995"), -0.4, "new_type", "v", "a"),
        (4, None, None, "isolation_forest", "v", "a"),
        (5, Decimal("1250000.00"), -0.2, "vendor_duplicate", "v", "a"),
    ], "flag_id long, total_dollars_obligated decimal(18,3), isolation_forest_score double, flag_type string, "
       "recipient_name string, awarding_agency string")
    got = {r["flag_id"]: r for r in R.flag_report(details).collect()}
    assert [got[i]["amount_display"] for i in range(1, 6)] == ["$1.23M", "$2.2K", "$1,000.00", "N/A", "$1.25M"]
    assert [got[i]["severity"] for i in range(1, 6)] == ["Strong", "Moderate", "Mild", "N/A", "Mild"]
    assert [got[i]["type_label"] for i in range(1, 6)] == [
        "Price Outlier", "Year-End Cluster", "new_type", "IF Algorithm", "Vendor Duplicate"]
    assert len(got[1]["vendor_short"]) == 50 and len(got[1]["agency_short"]) == 40
