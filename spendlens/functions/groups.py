"""Connected groups of a graph given as pairs of nodes (numbers or texts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written to the shared folder and read back, so later steps don't repeat its work."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(df: DataFrame) -> None:
    """Delete the folder that `stored` has written for `df`."""
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(df.inputFiles()[0]).getParent() if df.inputFiles() else None
    if folder is not None:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one."""
    if large:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = near.join(least, "a")
    moved = linked.where("b > a" if large else "b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = linked.select("a", F.col("low").alias("b"))
    return (moved if large else moved.unionByName(own)).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every node of the pairs (a, b).

    Alternates large and small stars, which halves the distance to the root about
    every round; the pairs stay distributed, and only their digest is compared.
    """
    # A small star first: it leaves about one pair a node, however many each has.
    given = stored(edges.select("a", "b").where("a != b").distinct(), "components")
    now = stored(_star(given, large=False), "components")
    _remove(given)
    digest = None
    while True:
        before, now = now, stored(_star(_star(now, large=True), large=False), "components")
        _remove(before)  # the pairs of one round are on disk, not those of all
        new = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == digest:
            break
        digest = new
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
