"""The load job as one lazy plan: clean, star schema, enrichment, injection.

`build_load` returns the tables a load produces as DataFrames, so a caller
can query them directly (Catalyst then prunes whatever a query does not
need) or store them with `plans.etl.run_etl`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.groups import stored
from ..functions.ids import hashed_id, row_position_id
from ..functions.text import cut
from ..operators import clean as C
from ..operators import enrich as E
from ..operators import inject as I
from ..operators import star as S
from ..session import checkpoint_root

KEY = C.KEY

LOAD_COLUMNS = [
    "record_key",
    "recipient_name",
    "naics_code",
    "total_dollars_obligated",
    "vendor_frequency",
    "category_mean",
    "category_std",
    "zscore_within_category",
    "is_synthetic_anomaly",
    "synthetic_anomaly_type",
]

# Columns of the wide per-record frame: the record with its vendor and contract.
WIDE_COLUMNS = [
    "record_key",
    "record_id",
    "vendor_id",
    "contract_id",
    "recipient_name",
    "state",
    "vendor_frequency",
    "naics_code",
    "naics_description",
    "awarding_agency",
    "funding_agency",
    "award_type",
    "award_day_of_year",
    "award_month",
    "fiscal_year",
    "total_dollars_obligated",
    "current_total_value",
    "potential_total_value",
    "category_mean",
    "category_std",
    "zscore_within_category",
    "is_synthetic_anomaly",
    "synthetic_anomaly_type",
    "source_file",
    "source_line",
]


@dataclass
class Load:
    clean: DataFrame
    new_vendors: DataFrame
    frequency: DataFrame
    categories: DataFrame  # statistics of the amounts in each category
    wide: DataFrame  # one row per record (real and synthetic) with vendor and contract columns
    values: DataFrame  # injected value outliers
    variants: DataFrame  # injected vendor variants


def _real_rows(clean: DataFrame, categories: DataFrame, vendor_info: DataFrame) -> DataFrame:
    z = E.against_categories(clean, categories).withColumn("recipient_name", cut("recipient_name", E.NAME_WIDTH))
    with_vendor = z.join(vendor_info, "recipient_name", "inner")
    pos = row_position_id("source_file", "source_line")
    return with_vendor.select(
        F.col(KEY).alias("record_key"),
        pos.alias("record_id"),
        "vendor_id",
        pos.alias("contract_id"),
        "recipient_name",
        F.col("recipient_state_code").alias("state"),
        "vendor_frequency",
        "naics_code",
        "naics_description",
        "awarding_agency",
        "funding_agency",
        "award_type",
        "award_day_of_year",
        "award_month",
        "fiscal_year",
        "total_dollars_obligated",
        "current_total_value",
        "potential_total_value",
        "category_mean",
        "category_std",
        "zscore_within_category",
        F.lit(False).alias("is_synthetic_anomaly"),
        F.lit(None).cast("string").alias("synthetic_anomaly_type"),
        "source_file",
        "source_line",
    )


def _synthetic_rows(rows: DataFrame, name: str, vendor_id, frequency) -> DataFrame:
    return rows.select(
        "record_key",
        hashed_id(F.lit("synthetic"), F.col("record_key")).alias("record_id"),
        vendor_id.alias("vendor_id"),
        row_position_id("source_file", "source_line").alias("contract_id"),
        F.col(name).alias("recipient_name"),
        "state",
        frequency.alias("vendor_frequency"),
        "naics_code",
        "naics_description",
        "awarding_agency",
        "funding_agency",
        "award_type",
        "award_day_of_year",
        "award_month",
        "fiscal_year",
        "total_dollars_obligated",
        "current_total_value",
        "potential_total_value",
        F.lit(None).cast("decimal(18,2)").alias("category_mean"),
        F.lit(None).cast("decimal(18,2)").alias("category_std"),
        F.lit(None).cast("decimal(10,4)").alias("zscore_within_category"),
        "is_synthetic_anomaly",
        "synthetic_anomaly_type",
        "source_file",
        "source_line",
    )


def build_load(
    raw: DataFrame, loaded_vendors: DataFrame, preset: str = "full", seed: int = 42, materialize: bool = True
) -> Load:
    """All tables of a load over `raw` (the award feed or a sample of it).

    preset 'full' injects 5 x 10 value outliers and up to 15 vendor variants;
    'sample' injects 5 x 5 value outliers and 3 x 2 vendor variants; 'none'
    injects nothing.  With `materialize` the clean awards are checkpointed to
    the shared checkpoint folder once, since vendors, frequencies, z-scores
    and both injections all read them; so are the vendors and their frequencies,
    which every later table joins.  The statistics of the categories are stored too:
    Spark then knows how small they are and doesn't move the awards to join them.
    """
    clean = C.clean_awards(raw)
    if materialize:
        checkpoint_root(raw.sparkSession)
        clean = clean.checkpoint(eager=True)
    new_vendors = S.build_vendors(clean, loaded_vendors)
    if materialize:
        new_vendors = new_vendors.checkpoint(eager=True)
    lookup = S.vendor_lookup(new_vendors, loaded_vendors)
    frequency = E.vendor_frequency(clean, loaded_vendors)
    if materialize:
        frequency = frequency.checkpoint(eager=True)
    categories = E.category_stats(clean)
    if materialize:
        categories = stored(categories, "category_stats")
    # Id and frequency per vendor name, so record-sized rows are joined on the name once.
    vendor_info = lookup.join(frequency, "recipient_name", "left")
    real = _real_rows(clean, categories, vendor_info)
    if preset == "full":
        values = I.value_outliers(clean, seed=seed)
        variants = I.vendor_duplicates(clean, frequency, loaded_vendors)
    elif preset == "sample":
        values, variants = I.sample_profile(clean, seed)
    elif preset == "none":
        return Load(clean, new_vendors, frequency, categories, real, None, None)
    else:
        raise ValueError(f"unknown injection preset {preset!r}")
    value_rows = values.withColumn("recipient_name", cut("recipient_name", E.NAME_WIDTH)).join(
        vendor_info, "recipient_name", "inner"
    )
    wide = real.unionByName(
        _synthetic_rows(value_rows, "recipient_name", F.col("vendor_id"), F.col("vendor_frequency"))
    ).unionByName(
        _synthetic_rows(variants, "synthetic_name", hashed_id(F.lit("vendor"), F.col("synthetic_name")),
                        F.lit(0))
    )
    return Load(clean, new_vendors, frequency, categories, wide, values, variants)


def load_rows(load: Load) -> DataFrame:
    """The final record table joined to vendor and contract, in the load's column set."""
    return load.wide.select(*LOAD_COLUMNS)
