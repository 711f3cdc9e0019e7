"""Reading delivered award CSV files, and taking a sample in delivery order.

Files may hold any columns in any order: the 18 award columns are found by
header name.  Large files are cut into records by many tasks.
"""

from __future__ import annotations

import os
from collections import defaultdict
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .csv_records import RANGE_BYTES, fields, read_records
from .tables import DELIVERY_ORDER, POSITION_COLUMNS, RAW_AWARD_COLUMNS

ROWS_SCHEMA = ", ".join(f"{c} string" for c in [*RAW_AWARD_COLUMNS, "source_file"]) + ", source_line long"
MALFORMED_SCHEMA = f"source_file string, source_line long, text string, {RAW_AWARD_COLUMNS[0]} string"


@dataclass
class CsvRead:
    rows: DataFrame  # the 18 raw columns plus source_file and source_line
    malformed: DataFrame  # records with the wrong number of fields: source_file, source_line, text, parsed key
    missing_files: list[str]
    rejected_files: list[str]  # files whose header lacks one of the 18 columns


def _plain(path: str) -> str:
    """The path without scheme and host, as it was before any URL encoding."""
    return unquote(urlsplit(path).path) if urlsplit(path).scheme else path


def _existing(spark: SparkSession, paths: list[str]) -> set[str]:
    """The paths that exist, with one listing for each folder."""
    jvm = spark.sparkContext._jvm
    by_folder = defaultdict(list)
    for path in paths:
        by_folder[os.path.dirname(path)].append(path)
    found = set()
    for folder, members in by_folder.items():
        place = jvm.org.apache.hadoop.fs.Path(folder or ".")
        fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = {f.getPath().getName() for f in fs.listStatus(place)} if fs.exists(place) else set()
        found |= {m for m in members if os.path.basename(m) in names}
    return found


def read_awards_csv(spark: SparkSession, paths: list[str], range_bytes: int = RANGE_BYTES) -> CsvRead:
    """Read award CSV files (header, UTF-8, `"` quotes, doubled inside values), all values as text.

    Other columns than the 18 are ignored, and so are blank lines.  An empty field reads as NULL.
    source_line counts the file's records after the header.  Files that do not exist, and files
    that lack one of the 18 columns, are skipped and listed.  A file of more than `range_bytes`
    is read by several tasks.
    """
    existing = _existing(spark, paths)
    found = [p for p in paths if p in existing]
    missing = [p for p in paths if p not in existing]
    if not found:
        return CsvRead(*(spark.createDataFrame([], s) for s in (ROWS_SCHEMA, MALFORMED_SCHEMA)), missing, [])
    records = read_records(spark, found, range_bytes)
    names = fields(F.ltrim(F.col("text"), F.lit("\ufeff")))
    headers = records.where("number = 0").select("path", names.alias("names"))
    headers = materialize(headers.select("path", F.size("names").alias("width"), F.array(*[F.array_position("names", c) for c in RAW_AWARD_COLUMNS]).alias("places")))
    complete = ~F.array_contains("places", 0)
    usable = {_plain(r["path"]) for r in headers.where(complete).select("path").collect()}
    rejected = [p for p in found if _plain(p) not in usable]
    name = F.url_decode(F.replace(F.element_at(F.split("path", "/"), -1), F.lit("+"), F.lit("%2B")))
    # One row for every file: the texts stay where they are.
    values = records.where("number > 0").join(F.broadcast(headers.where(complete)), "path").select(
        "text", "width", "places", fields(F.col("text")).alias("values"), name.alias("source_file"), F.col("number").alias("source_line"))
    whole = F.size("values") == F.col("width")
    columns = [F.get("values", F.col("places")[i].cast("int") - 1).alias(c) for i, c in enumerate(RAW_AWARD_COLUMNS)]
    return CsvRead(values.where(whole).select(*columns, *POSITION_COLUMNS), values.where(~whole).select(*POSITION_COLUMNS, "text", columns[0]), missing, rejected)


def sample_awards(raw: DataFrame, n: int = 50_000) -> DataFrame:
    """The first `n` raw rows in delivery order (file name, then line), all columns unchanged.

    A feed without recipient_name_raw gets it copied from recipient_name; other
    absent raw columns are NULL.
    """
    cols = set(raw.columns)
    filled = raw
    for c in RAW_AWARD_COLUMNS:
        if c not in cols:
            filled = filled.withColumn(
                c, F.col("recipient_name") if c == "recipient_name_raw" and "recipient_name" in cols
                else F.lit(None).cast("string"))
    return filled.orderBy(*DELIVERY_ORDER).limit(n).select(*RAW_AWARD_COLUMNS, *POSITION_COLUMNS)
