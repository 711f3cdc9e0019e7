"""Session settings and the shared work folder.

Jobs that persist tables (the star schema, flag versions, stream checkpoints,
quarantined rows) write below the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins
# from runtime sizes (broadcasting a side only when its measured size is under
# the threshold, else a sort-merge join with skewed partitions split) and
# coalesces small shuffle partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sizes are measured compressed; in memory, where the driver holds several of them at once
    # and every task counts them as its own, hash tables take many times as much.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(8 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(8 * 1024 * 1024),
    # A task that looks for duplicates sorts its part of the feed, which takes about six times
    # the part's compressed size in memory.
    "spark.sql.files.maxPartitionBytes": str(32 * 1024 * 1024),
    # A sample of more rows than this is sorted and cut, not kept in each task's memory.
    "spark.sql.execution.topKSortFallbackThreshold": "1000000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "spendlens", **conf: str) -> SparkSession:
    """A session with the settings above; extra settings override them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**SCALE_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def apply_scale_conf(spark: SparkSession) -> None:
    """Apply the runtime settings above to an existing session."""
    for k, v in SCALE_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings of an already started session stay as they are
            pass


def ship_python_code() -> None:
    """Send this package's functions to Python workers inside the pickled UDFs.

    With by-value pickling, pandas UDFs defined here run on executors that do
    not have the package installed.
    """
    import spendlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(spendlens)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from `spark.checkpoint.dir`.

    A local session without the setting gets a new private folder, which is
    then registered as its checkpoint folder; any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="spendlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.conf.get("spark.checkpoint.dir")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of `job`, never shared with another run."""
    return os.path.join(checkpoint_root(spark), "spendlens", job, uuid.uuid4().hex)


def materialize(df):
    """Checkpoint `df` to the shared folder and return the stored copy.

    Used where an operator makes several passes over a narrow projection
    (percentile brackets, histogram ranges): the upstream plan then runs once,
    and a lost executor recomputes from the stored rows, not from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
