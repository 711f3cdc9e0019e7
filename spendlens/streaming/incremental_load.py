"""Incremental loading of delivered award files as a file stream.

Each micro-batch (by default one delivered file, as Parquet or CSV) is cleaned as in
the batch load, and its awards are appended to a log, in partitions by a hash of the
award key.  Of the rows with one key the first by file name and line counts: a batch
skips awards that are stored from an earlier place, and a file that arrives late
replaces those from a later one.  Vendors, contracts, records, frequencies and z-scores
are derived from the first row of every award once the stream has caught up.  So none
of the tables depends on the order or the batches in which files arrive.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import clean as C
from ..operators import enrich as E
from ..operators import star as S
from ..sources.award_csv import read_awards_csv
from ..sources.store import write_table
from ..sources.tables import RAW_AWARD_COLUMNS
from .sinks import others, read_or_none, write_batch

RAW_FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_AWARD_COLUMNS]
    + [StructField("source_file", StringType()), StructField("source_line", LongType())]
)
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
BATCH, BUCKET = "batch_id", "key_bucket"
BUCKETS = 32


@dataclass
class LoadPaths:
    root: str

    @property
    def awards(self) -> str:
        return os.path.join(self.root, "awards")

    @property
    def derived(self) -> str:
        return os.path.join(self.root, "derived")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def load_batch(batch: DataFrame, batch_id: int, paths: LoadPaths) -> None:
    """Append the awards of one micro-batch that aren't stored from an earlier place.

    The batch's rows meet the stored keys and places in their key partition, where the first
    place of each key tells whether the batch brings it.  So rows are moved and sorted once.
    """
    spark = batch.sparkSession
    bid = f"{batch_id:012d}"
    place = ["source_file", "source_line"]
    rows = C.surviving_rows(batch, C.MIN_CONTRACT_VALUE)
    other = [c for c in rows.columns if c not in (C.KEY, *place)]
    # One column for what stored keys don't need, which keeps their rows short.
    rows = rows.select(
        F.pmod(F.xxhash64(C.KEY), F.lit(BUCKETS)).cast("int").alias(BUCKET), C.KEY, *place, F.struct(*other).alias("_award"))
    seen = others(spark, paths.awards, BATCH, bid)
    if seen is not None:
        rows = rows.unionByName(seen.select(BUCKET, C.KEY, *place), allowMissingColumns=True)
    first = Window.partitionBy(BUCKET, C.KEY).orderBy(*place, F.col("_award").isNotNull())
    new = rows.repartition(BUCKET).withColumn("_pos", F.row_number().over(first)).where("_pos = 1 and _award is not null")
    # One file for each key partition.
    write_batch(new.select(C.KEY, *place, "_award.*", BUCKET), paths.awards, BATCH, bid, outer=[BUCKET])


def start_stream(stream: DataFrame, load: Callable[[DataFrame, int], None], paths: LoadPaths, available_now: bool):
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_incremental_load(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1, available_now: bool = True, file_format: str = "parquet"
):
    """Start the file stream over `source_dir`: Parquet files of raw award rows, or `csv` files as delivered.

    `files_per_batch` files make one micro-batch.  With
    `available_now` the query processes what is there and stops; restarting
    with the same `root` resumes after the last committed batch.
    """
    paths = LoadPaths(root)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "parquet":
        return start_stream(reader.schema(RAW_FEED_SCHEMA).parquet(source_dir), lambda batch, i: load_batch(batch, i, paths), paths, available_now)

    def load_csv(files: DataFrame, batch_id: int) -> None:
        names = [r["path"] for r in files.select("path").collect()]  # at most files_per_batch
        load_batch(read_awards_csv(files.sparkSession, names).rows, batch_id, paths)

    # The stream only carries paths; the CSV reader reads the files in parallel.
    return start_stream(reader.format("binaryFile").schema(FILE_SCHEMA).load(source_dir).select("path"), load_csv, paths, available_now)


def loaded_awards(spark: SparkSession, root: str) -> DataFrame | None:
    """The clean awards loaded so far, one row per award key; None before the first."""
    stored = read_or_none(spark, LoadPaths(root).awards)
    return None if stored is None else C.first_in_delivery_order(stored).where("_pos = 1").drop("_pos", BATCH, BUCKET)


def store_tables(spark: SparkSession, root: str, loaded_vendors: DataFrame) -> dict[str, DataFrame]:
    """Writes new vendors, contracts, records, vendor frequencies and category z-scores of everything loaded to a new folder.

    Returns the tables as stored; nothing before the first award.
    """
    awards = loaded_awards(spark, root)
    if awards is None:
        return {}
    folder = os.path.join(LoadPaths(root).derived, uuid.uuid4().hex)
    # Every table reads the awards, and the records also the vendors.
    awards = write_table(awards, os.path.join(folder, "awards"))
    vendors = write_table(S.build_vendors(awards, loaded_vendors), os.path.join(folder, "vendors"))
    tables = {
        "contracts": S.build_contracts(awards),
        "records": S.build_records(awards, loaded_vendors, vendors),
        "vendor_frequency": E.vendor_frequency(awards, loaded_vendors),
        "category_zscores": E.category_zscores(awards),
    }
    return {"vendors": vendors} | {name: write_table(table, os.path.join(folder, name)) for name, table in tables.items()}
