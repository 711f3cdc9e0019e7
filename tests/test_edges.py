"""Rare inputs, all made up for these tests, that once gave wrong values."""

import datetime as dt

from pyspark.sql import functions as F

from spendlens.functions.parse import parse_fiscal_year, parse_money
from spendlens.operators.enrich import with_category_zscores
from spendlens.operators.reports import _money_text


def test_text_with_a_final_line_break_is_not_a_number(spark):
    row = spark.createDataFrame([("100.00\n", "2022\n")], "a string, y string").select(parse_money("a"), parse_fiscal_year("y")).first()
    assert tuple(row) == (None, 2023)


def test_scores_use_the_unrounded_mean(spark):
    clean = spark.createDataFrame([("k", "1.00"), ("k", "1.00"), ("k", "1.01")], "naics_code string, v string").select(
        "naics_code", F.col("v").cast("decimal(18,2)").alias("total_dollars_obligated"))
    scores = [float(r[0]) for r in with_category_zscores(clean).select("zscore_within_category").collect()]
    assert max(scores) == 1.1547


def test_amounts_are_rounded_once(spark):
    row = spark.sql("select cast(1005000.25 as decimal(18,2)) a, cast(1250.00 as decimal(18,2)) b")
    assert tuple(row.select(_money_text(F.col("a")), _money_text(F.col("b"))).first()) == ("$1.01M", "$1.2K")
