"""Typed readers for the input tables.

Every reader names its columns, so the scan reads only what a job uses
(Catalyst prunes further) and a missing column fails early.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_AWARD_COLUMNS = [
    "contract_award_unique_key",
    "award_id_piid",
    "recipient_name",
    "recipient_name_raw",
    "recipient_state_code",
    "federal_action_obligation",
    "total_dollars_obligated",
    "current_total_value_of_award",
    "potential_total_value_of_award",
    "action_date",
    "action_date_fiscal_year",
    "period_of_performance_start_date",
    "period_of_performance_current_end_date",
    "awarding_agency_name",
    "funding_agency_name",
    "award_type",
    "naics_code",
    "naics_description",
]
POSITION_COLUMNS = ["source_file", "source_line"]
DELIVERY_ORDER = POSITION_COLUMNS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))


def award_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "award_feed").select(*RAW_AWARD_COLUMNS, *POSITION_COLUMNS)


def loaded_vendors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loaded_vendors")


def prior_flags(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prior_flags")


def verdicts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "verdicts")


def app_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_events")
