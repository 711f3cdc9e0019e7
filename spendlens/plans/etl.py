"""The stored load: write the star schema, enrich it, inject anomalies, summarise.

Enrichment is derived, not updated in place: vendor frequencies and
z-scores are computed from the clean awards and written with the tables.
Synthetic rows are appended after enrichment, so their z, category mean and
standard deviation are NULL and a synthetic vendor's frequency is 0.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import hashed_id, row_position_id
from ..functions.text import cut
from ..operators import enrich as E
from ..operators import quality as Q
from ..operators import star as S
from ..sources import store
from .load import KEY, LOAD_COLUMNS, Load, build_load


@dataclass
class StoredLoad:
    load: Load
    tables: dict[str, DataFrame]  # vendors, contracts, records as read back
    counts: DataFrame
    summary: DataFrame

    def rows(self) -> DataFrame:
        """Records joined to vendors and contracts, in the load's column set."""
        return load_rows_from_tables(self.tables)


def load_rows_from_tables(t: dict[str, DataFrame]) -> DataFrame:
    r = t["records"]
    v = t["vendors"].select("vendor_id", "recipient_name", "vendor_frequency")
    c = t["contracts"].select("contract_id", "naics_code")
    return (
        r.join(v, "vendor_id", "inner")
        .join(c, "contract_id", "inner")
        .withColumn("record_key", F.col(KEY))
        .select(*LOAD_COLUMNS)
    )


def run_etl(raw: DataFrame, loaded_vendors: DataFrame, folder: str, preset: str = "full", seed: int = 42) -> StoredLoad:
    """Clean, build and store vendors, contracts and records (with injected rows) under `folder`."""
    load = build_load(raw, loaded_vendors, preset=preset, seed=seed)
    wide = load.wide
    now = F.current_timestamp()
    real_vendors = load.new_vendors.join(load.frequency, "recipient_name", "left").withColumn("created_at", now)
    stored_vendors = loaded_vendors.drop("vendor_frequency").join(load.frequency, "recipient_name", "left")
    synthetic_vendors = wide.where(
        F.col("synthetic_anomaly_type") == "vendor_duplicate_perturbation"
    ).select(
        "vendor_id", "recipient_name", "state",
        F.lit("United States").alias("country"), F.lit(0).alias("vendor_frequency"),
        F.lit(True).alias("is_synthetic"), now.alias("created_at"),
    )
    if load.variants is not None:
        synthetic_vendors = synthetic_vendors.join(
            load.variants.select(F.col("synthetic_name").alias("recipient_name"),
                                 F.col("original_name").alias("recipient_name_raw")), "recipient_name", "left")
    vendors = store.conform(stored_vendors, store.VENDORS_SCHEMA).unionByName(
        store.conform(real_vendors, store.VENDORS_SCHEMA)).unionByName(
        store.conform(synthetic_vendors, store.VENDORS_SCHEMA))
    contracts = S.build_contracts(load.clean)
    records = wide.withColumn(KEY, F.col("record_key")).withColumn(
        "dataset_source",
        F.when(F.col("is_synthetic_anomaly"), F.lit("synthetic")).otherwise(cut("source_file", 100)),
    )
    counts = store.write_star_schema(vendors, contracts, records, folder)
    tables = store.read_star_schema(raw.sparkSession, folder)
    zscored = E.against_categories(load.clean, load.categories)
    synthetic = tables["records"].where(F.col("is_synthetic_anomaly"))
    summary = store.write_table(
        Q.load_summary(raw, load.clean, loaded_vendors, load.new_vendors, zscored, synthetic),
        os.path.join(folder, "load_summary"))
    return StoredLoad(load, tables, counts, summary)


def append_injected(rows: DataFrame, records: DataFrame, vendors: DataFrame, folder: str) -> DataFrame:
    """Store `records` and `vendors` under `folder`, then append the injected `rows` to both.

    A row with a `synthetic_name` brings a vendor of that name; any other belongs to the
    vendor it names.  Returns `rows` with label and amount as read back from the record table.
    """
    paths = store.star_paths(folder)
    store.write_table(vendors, paths["vendors"], store.VENDORS_SCHEMA)
    store.write_table(records, paths["records"], store.RECORDS_SCHEMA)
    if "synthetic_name" in rows.columns:
        owned = rows.withColumn("vendor_id", hashed_id(F.lit("vendor"), F.col("synthetic_name")))
        added = owned.select(
            "vendor_id", F.col("synthetic_name").alias("recipient_name"), F.col("original_name").alias("recipient_name_raw"),
            "state", F.lit("United States").alias("country"), F.lit(True).alias("is_synthetic"), F.current_timestamp().alias("created_at"))
        store.write_table(added, paths["vendors"], store.VENDORS_SCHEMA, mode="append")
    else:
        # The record copied from tells the vendor, whatever its stored name looks like.
        owned = rows.join(records.select(KEY, "vendor_id"), KEY)
    numbered = owned.withColumn("record_id", hashed_id(F.lit("synthetic"), F.col("record_key")))
    facts = numbered.withColumn(KEY, F.col("record_key")).withColumn(
        "contract_id", row_position_id("source_file", "source_line")).withColumn("dataset_source", F.lit("synthetic"))
    table = store.write_table(facts, paths["records"], store.RECORDS_SCHEMA, mode="append")
    stored = ["total_dollars_obligated", "is_synthetic_anomaly", "synthetic_anomaly_type"]
    return numbered.drop(*stored).join(table.where("is_synthetic_anomaly").select("record_id", *stored), "record_id")
