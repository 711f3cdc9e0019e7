"""The stored flags of all model versions, and the analysts' feedback on them.

Below the store's folder:

- `flags`: flag rows, one partition for each replacement (`run`)
- `runs`: which run holds the rows of which version; the latest one counts
- `feedback`: the verdicts on replaced flags, by award and version

Replacing a version adds one partition of flags and then names it in `runs`.  No
other version is read or written, readers never see half a replacement, and one
that stopped half way has no effect.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .store import conform

KEY = ["contract_award_unique_key", "model_version"]
FEEDBACK = ["analyst_feedback", "feedback_notes", "feedback_timestamp", "reviewed_by_role"]
FLAGS_SCHEMA = (
    StructType()
    .add("flag_id", "long")
    .add("contract_award_unique_key", "string")
    .add("model_version", "string")
    .add("isolation_forest_score", "decimal(10,6)")
    .add("isolation_forest_flagged", "boolean")
    .add("zscore_deviation", "decimal(10,4)")
    .add("zscore_flagged", "boolean")
    .add("flag_type", "string")
    .add("risk_factor_explanation", "string")
    .add("risk_factor_1", "string")
    .add("risk_factor_2", "string")
    .add("risk_factor_3", "string")
    .add("contamination_threshold", "decimal(5,3)")
    .add("is_synthetic_anomaly", "boolean")
    .add("synthetic_anomaly_type", "string")
    .add("flagged_at", "timestamp")
    .add("analyst_feedback", "string")
    .add("feedback_notes", "string")
    .add("feedback_timestamp", "timestamp")
    .add("reviewed_by_role", "string")
)
RUNS_SCHEMA = StructType().add("model_version", "string").add("run", "long")
FEEDBACK_SCHEMA = StructType([FLAGS_SCHEMA[c] for c in KEY + FEEDBACK])


def _read(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(folder, table))


def _append(df: DataFrame, folder: str, table: str) -> None:
    df.write.mode("append").parquet(os.path.join(folder, table))


def _add_run(flags: DataFrame, versions: DataFrame | None, folder: str) -> None:
    run = time.time_ns()
    conform(flags, FLAGS_SCHEMA).write.parquet(os.path.join(folder, "flags", f"run={run}"))
    versions = flags.select("model_version").distinct() if versions is None else versions
    _append(versions.withColumn("run", F.lit(run)), folder, "runs")


def create(flags: DataFrame, folder: str) -> None:
    """Start a store in the new `folder` with `flags` of any versions (a NULL version is one of its own)."""
    _append(flags.sparkSession.createDataFrame([], FEEDBACK_SCHEMA), folder, "feedback")
    _add_run(flags, None, folder)


def current_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The flag rows of every version's latest run."""
    latest = _read(spark, folder, "runs", RUNS_SCHEMA).groupBy("model_version").agg(F.max("run").alias("run"))
    latest = latest.withColumnRenamed("model_version", "_version").withColumnRenamed("run", "_run")
    flags = _read(spark, folder, "flags", StructType([*FLAGS_SCHEMA, RUNS_SCHEMA["run"]]))
    held = (F.col("run") == F.col("_run")) & F.col("model_version").eqNullSafe(F.col("_version"))
    return flags.join(latest, held, "left_semi").drop("run")


def _reviewed(flags: DataFrame) -> DataFrame:
    return flags.where(F.col("feedback_timestamp").isNotNull() | (F.col("analyst_feedback") != "pending"))


def replace_model_flags(new_flags: DataFrame, version: str, folder: str) -> DataFrame:
    """Make `new_flags` the flags of `version` (none, if empty); return the flags of all versions.

    The verdicts on the replaced flags are kept in the feedback table first.
    """
    spark = new_flags.sparkSession
    old = current_flags(spark, folder).where(F.col("model_version") == version)
    _append(_reviewed(old).select(*KEY, *FEEDBACK), folder, "feedback")
    only = spark.createDataFrame([(version,)], "model_version string")
    _add_run(new_flags.withColumn("model_version", F.lit(version)), only, folder)
    return current_flags(spark, folder)


def feedback(spark: SparkSession, folder: str) -> DataFrame:
    """The latest verdict on each award's flag of each version, whether or not that flag was replaced since."""
    given = _read(spark, folder, "feedback", FEEDBACK_SCHEMA).unionByName(
        _reviewed(current_flags(spark, folder)).select(*KEY, *FEEDBACK))
    latest = Window.partitionBy(*KEY).orderBy(F.desc_nulls_last("feedback_timestamp"), *FEEDBACK)
    return given.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")


def with_feedback(flags: DataFrame, given: DataFrame) -> DataFrame:
    """`flags` with the verdicts that `given` holds on the same award and version."""
    given = given.select(*KEY, F.struct(*FEEDBACK).alias("_given"))
    joined = flags.join(given, KEY, "left")
    for c in FEEDBACK:
        joined = joined.withColumn(c, F.when(F.col("_given").isNotNull(), F.col(f"_given.{c}")).otherwise(F.col(c)))
    return joined.select(*flags.columns)
