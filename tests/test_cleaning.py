"""Cleaning rules on hand-built raw rows, including odd ones."""

import datetime as dt
from decimal import Decimal

from rows import award, raw_rows
from spendlens.operators import clean as C


def test_rows_without_a_name_or_amount_are_dropped(spark):
    rows = [award("whole"), award("no name", name=None), award("no amount", amount=None), award("neither", name=None, amount=None)]
    assert [r[C.KEY] for r in C.clean_awards(raw_rows(spark, rows)).collect()] == ["whole"]


def test_the_smallest_award_kept_is_one_dollar(spark):
    amounts = {"cent below": "0.99", "one": "1", "one point": "1.00", "refund": "-812.40", "nothing": "0.00"}
    rows = [award(k, amount=v) for k, v in amounts.items()]
    assert {r[C.KEY] for r in C.clean_awards(raw_rows(spark, rows)).collect()} == {"one", "one point"}


def test_names_lose_outer_white_space_and_become_upper_case(spark):
    names = {"tab": "\tHarbor pumps ", "wide space": "\u3000ørsted kabel\u00a0", "inner space": "north  quay", "sharp s": "groß & söhne"}
    rows = [award(k, name=v) for k, v in names.items()]
    got = {r[C.KEY]: r["recipient_name"] for r in C.clean_awards(raw_rows(spark, rows)).collect()}
    assert got == {"tab": "HARBOR PUMPS", "wide space": "ØRSTED KABEL", "inner space": "NORTH  QUAY", "sharp s": "GROSS & SÖHNE"}


def test_blank_name_becomes_empty_string(spark):
    df = raw_rows(spark, [award("K1", name=" \t ")])
    assert C.clean_awards(df).first()["recipient_name"] == ""


def test_first_row_per_key_in_delivery_order_wins(spark):
    df = raw_rows(spark, [
        award("K1", amount="100", source_file="f2.csv", source_line=1),
        award("K1", amount="200", source_file="f1.csv", source_line=9),
        award("K1", amount="300", source_file="f1.csv", source_line=3),
    ])
    rows = C.clean_awards(df).collect()
    assert len(rows) == 1 and rows[0]["total_dollars_obligated"] == Decimal("300.00")


def test_key_whose_first_row_fails_takes_next_valid_row(spark):
    df = raw_rows(spark, [award("K1", amount="N/A"), award("K1", amount="12.50")])
    assert C.clean_awards(df).first()["total_dollars_obligated"] == Decimal("12.50")


def test_money_parsing(spark):
    texts = ["1250.00", "-3.5", "1,250.00", "$4,000", "12.5.0", "N/A", "", "  ", "TBD", "7", "0.99"]
    df = raw_rows(spark, [award(f"K{i}", amount=t) for i, t in enumerate(texts)])
    got = {r[C.KEY]: r["total_dollars_obligated"] for r in C.coerce_amounts(df).collect()}
    expect = [Decimal("1250.00"), Decimal("-3.50"), None, None, None, None, None, None, None, Decimal("7.00"),
              Decimal("0.99")]
    assert [got[f"K{i}"] for i in range(len(texts))] == expect


def test_dates_and_calendar(spark):
    df = raw_rows(spark, [award("K1", action_date="2023-09-01"), award("K2", action_date="2023-02-30"),
                          award("K3", action_date="N/A", action_date_fiscal_year="FY23"),
                          award("K4", action_date="2024-12-31", action_date_fiscal_year="2025")])
    got = {r[C.KEY]: r for r in C.clean_awards(df).collect()}
    assert got["K1"]["action_date"] == dt.date(2023, 9, 1) and got["K1"]["award_day_of_year"] == 244
    assert got["K2"]["action_date"] is None and got["K2"]["award_month"] is None
    assert got["K3"]["fiscal_year"] == 2023
    assert got["K4"]["award_day_of_year"] == 366 and got["K4"]["fiscal_year"] == 2025


def test_codes_and_states_are_cut(spark):
    df = raw_rows(spark, [award("K1", naics_code=" 33641100 ", recipient_state_code=" cal ")])
    r = C.clean_awards(df).first()
    assert (r["naics_code"], r["recipient_state_code"]) == ("336411", "CA")


def test_rejects_partition_the_raw_rows(spark):
    df = raw_rows(spark, [award(None), award("K1", name=None), award("K2", amount="TBD"), award("K3", amount="0.5"),
                          award("K4"), award("K4")])
    reasons = sorted(r["reason"] for r in C.cleaning_rejects(df).collect())
    assert reasons == ["bad_amount", "below_min_value", "duplicate_key", "missing_field", "null_key"]
    assert C.clean_awards(df).count() + len(reasons) == df.count()


def test_cleaning_is_idempotent(spark, tiny):
    from spendlens.sources.tables import award_feed

    clean = C.clean_awards(award_feed(spark, tiny))
    again = clean.select(
        C.KEY, "award_id_piid", "recipient_name", "recipient_name_raw", "recipient_state_code",
        clean["total_dollars_obligated"].cast("string").alias("total_dollars_obligated"),
        clean["current_total_value"].cast("string").alias("current_total_value_of_award"),
        clean["potential_total_value"].cast("string").alias("potential_total_value_of_award"),
        clean["action_date"].cast("string").alias("action_date"),
        clean["fiscal_year"].cast("string").alias("action_date_fiscal_year"),
        clean["period_start"].cast("string").alias("period_of_performance_start_date"),
        clean["period_end"].cast("string").alias("period_of_performance_current_end_date"),
        clean["awarding_agency"].alias("awarding_agency_name"), clean["funding_agency"].alias("funding_agency_name"),
        "award_type", "naics_code", "naics_description", "source_file", "source_line")
    twice = C.clean_awards(again)
    assert twice.exceptAll(clean).count() == 0 and clean.exceptAll(twice).count() == 0
