"""Stored tables: Parquet folders, and the star schema in three of them.

Tables are Parquet folders with explicit schemas.  Jobs never overwrite a
folder their own plan is reading: a replacement is written as a new folder
(copy-on-write), and the caller points readers at it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)

VENDORS_SCHEMA = StructType([
    StructField("vendor_id", LongType(), False),
    StructField("recipient_name", StringType(), False),
    StructField("recipient_name_raw", StringType()),
    StructField("vendor_category", StringType()),
    StructField("state", StringType()),
    StructField("country", StringType()),
    StructField("vendor_frequency", IntegerType()),
    StructField("is_synthetic", BooleanType()),
    StructField("created_at", TimestampType()),
])

CONTRACTS_SCHEMA = StructType([
    StructField("contract_id", LongType(), False),
    StructField("award_id", StringType()),
    StructField("piid", StringType()),
    StructField("awarding_agency", StringType()),
    StructField("funding_agency", StringType()),
    StructField("contract_type", StringType()),
    StructField("naics_code", StringType()),
    StructField("naics_description", StringType()),
    StructField("period_start", DateType()),
    StructField("period_end", DateType()),
    StructField("award_day_of_year", IntegerType()),
    StructField("award_month", IntegerType()),
    StructField("fiscal_year", IntegerType()),
    StructField("is_synthetic", BooleanType()),
])

RECORDS_SCHEMA = StructType([
    StructField("record_id", LongType(), False),
    StructField("contract_award_unique_key", StringType()),
    StructField("vendor_id", LongType(), False),
    StructField("contract_id", LongType(), False),
    StructField("total_dollars_obligated", MONEY),
    StructField("current_total_value", MONEY),
    StructField("potential_total_value", MONEY),
    StructField("category_mean", MONEY),
    StructField("category_std", MONEY),
    StructField("zscore_within_category", DecimalType(10, 4)),
    StructField("dataset_source", StringType()),
    StructField("is_synthetic_anomaly", BooleanType()),
    StructField("synthetic_anomaly_type", StringType()),
    StructField("source_file", StringType()),
    StructField("source_line", LongType()),
])


# Values stored where a row has none.
DEFAULTS = {"vendor_frequency": 0, "is_synthetic": False, "is_synthetic_anomaly": False}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast `df` to `schema`; what is absent gets its default, or NULL where there is none."""
    cols = set(df.columns)

    def value(name):
        default = F.lit(DEFAULTS.get(name))
        return F.coalesce(F.col(name), default) if name in cols else default

    return df.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, schema: StructType | None = None, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write `df` (conformed to `schema` when given) and return the table read back."""
    out = conform(df, schema) if schema is not None else df
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # The schema is given: a partitioned write of no rows leaves no files to infer it from.
    return df.sparkSession.read.schema(out.schema).parquet(path)


def star_paths(folder: str) -> dict[str, str]:
    return {t: os.path.join(folder, t) for t in ("vendors", "contracts", "records")}


def write_star_schema(vendors: DataFrame, contracts: DataFrame, records: DataFrame, folder: str) -> DataFrame:
    """Store the three tables with their schemas and defaults; return the row counts read back.

    Each table is written once (a rerun into the same folder replaces it).  The
    rows are counted and their hashes added up while they are written, and again
    when they are read back, so a lost, doubled or changed row fails the job.
    """
    spark = vendors.sparkSession
    paths = star_paths(folder)
    written = {}
    for name, df, schema in [("vendors", vendors, VENDORS_SCHEMA), ("contracts", contracts, CONTRACTS_SCHEMA),
                             ("records", records, RECORDS_SCHEMA)]:
        rows = conform(df, schema)
        digest = [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("hashes")]
        observed = Observation()
        back = write_table(rows.observe(observed, *digest), paths[name])
        found = back.agg(*digest).first().asDict()
        if found != observed.get:
            raise RuntimeError(f"{name}: read back {found}, written {observed.get}")
        written[name] = found["rows"]
        if name == "records":
            real = back.where(~F.coalesce(F.col("is_synthetic_anomaly"), F.lit(False))).count()
    if written["contracts"] != real:
        raise RuntimeError(f"contracts ({written['contracts']}) and real records ({real}) differ")
    return spark.createDataFrame([(k, v) for k, v in written.items()], "table_name string, row_count long")


def read_star_schema(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {k: spark.read.parquet(p) for k, p in star_paths(folder).items()}
