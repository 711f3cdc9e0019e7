"""Star-schema construction: vendors, contracts and fact records.

Surrogate keys come from each row's delivered position (file, line), so they
are unique, repeat exactly on a rerun and need no global counter.  "First
seen" attributes use `min_by` in a grouped aggregate, which combines map-side:
a vendor holding a tenth of the feed never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import row_position_id
from ..functions.text import cut
from .clean import KEY

NAME_WIDTH = 500

VENDOR_COLUMNS = [
    "vendor_id", "recipient_name", "recipient_name_raw", "state", "vendor_category", "country", "is_synthetic",
]


def _delivery(df: DataFrame):
    return F.struct(F.col("source_file"), F.col("source_line"))


def build_vendors(clean: DataFrame, loaded_vendors: DataFrame) -> DataFrame:
    """One new vendor per clean name (cut to 500) not stored yet; first raw name and state win."""
    first = clean.groupBy(cut("recipient_name", NAME_WIDTH).alias("recipient_name")).agg(
        F.min_by(
            F.struct("recipient_name_raw", "recipient_state_code", "source_file", "source_line"), _delivery(clean)
        ).alias("f")
    )
    new = first.join(loaded_vendors.select("recipient_name"), "recipient_name", "left_anti")
    return new.select(
        row_position_id(F.col("f.source_file"), F.col("f.source_line")).alias("vendor_id"),
        "recipient_name",
        F.col("f.recipient_name_raw").alias("recipient_name_raw"),
        F.col("f.recipient_state_code").alias("state"),
        F.lit(None).cast("string").alias("vendor_category"),
        F.lit("United States").alias("country"),
        F.lit(False).alias("is_synthetic"),
    )


def vendor_lookup(new_vendors: DataFrame, loaded_vendors: DataFrame) -> DataFrame:
    """Name -> vendor_id; a name stored twice resolves to its smallest id."""
    stored = loaded_vendors.groupBy("recipient_name").agg(F.min("vendor_id").alias("vendor_id"))
    return new_vendors.select("recipient_name", "vendor_id").unionByName(stored)


def build_contracts(clean: DataFrame) -> DataFrame:
    """One contract per clean award, with columns renamed and cut to their stored widths."""
    return clean.select(
        row_position_id("source_file", "source_line").alias("contract_id"),
        cut(KEY, 200).alias("award_id"),
        cut("award_id_piid", 200).alias("piid"),
        cut("awarding_agency", 300).alias("awarding_agency"),
        cut("funding_agency", 300).alias("funding_agency"),
        cut("award_type", 200).alias("contract_type"),
        cut("naics_code", 20).alias("naics_code"),
        cut("naics_description", 500).alias("naics_description"),
        "period_start",
        "period_end",
        "award_day_of_year",
        "award_month",
        "fiscal_year",
        F.lit(False).alias("is_synthetic"),
    )


def build_records(clean: DataFrame, loaded_vendors: DataFrame, new_vendors: DataFrame | None = None) -> DataFrame:
    """One fact per clean award whose vendor and contract resolve.

    Besides the stored fact columns the rows carry the vendor name, the
    category code and the delivered position, which loads and checks use.

    The vendor join is on the name; adaptive execution broadcasts the lookup
    while it is small and splits the partition of a very large vendor when it
    is not.
    """
    if new_vendors is None:
        new_vendors = build_vendors(clean, loaded_vendors)
    lookup = vendor_lookup(new_vendors, loaded_vendors)
    facts = clean.select(
        row_position_id("source_file", "source_line").alias("record_id"),
        KEY,
        cut("recipient_name", NAME_WIDTH).alias("recipient_name"),
        row_position_id("source_file", "source_line").alias("contract_id"),
        "total_dollars_obligated",
        "current_total_value",
        "potential_total_value",
        cut("source_file", 100).alias("dataset_source"),
        F.lit(False).alias("is_synthetic_anomaly"),
        F.lit(None).cast("string").alias("synthetic_anomaly_type"),
        "naics_code",
        "source_file",
        "source_line",
    )
    return facts.join(lookup, "recipient_name", "inner").select(
        "record_id",
        KEY,
        "vendor_id",
        "contract_id",
        "total_dollars_obligated",
        "current_total_value",
        "potential_total_value",
        "dataset_source",
        "is_synthetic_anomaly",
        "synthetic_anomaly_type",
        "recipient_name",
        "naics_code",
        "source_file",
        "source_line",
    )
