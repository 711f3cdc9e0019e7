"""Session settings that bound what one task holds."""

from pyspark.sql import functions as F

from spendlens.session import apply_scale_conf


def test_a_large_file_is_read_in_several_parts_even_by_one_core(spark, tmp_path):
    path = str(tmp_path / "feed")
    rows = spark.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("value"))  # about 48 MB, as hashes don't compress
    rows.write.option("parquet.block.size", 8 * 1024 * 1024).parquet(path)
    apply_scale_conf(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        parts = spark.read.parquet(path).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(r["count"] for r in parts) == 6_000_000
    assert max(r["count"] for r in parts) < 5_000_000
