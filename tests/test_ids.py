"""Position-derived ids: unique per delivered row, repeatable, clear of small stored ids."""

from pyspark.sql import functions as F

from spendlens.functions.ids import file_id_collisions, row_position_id


def test_row_ids_unique_stable_and_large(spark):
    rows = spark.range(0, 20000).select(
        F.format_string("file_%03d.csv", (F.col("id") % 40).cast("int")).alias("source_file"),
        (F.col("id") / 40 + 1).cast("long").alias("source_line"))
    ids = rows.select(row_position_id("source_file", "source_line").alias("i"))
    assert ids.distinct().count() == 20000
    assert ids.agg(F.min("i")).first()[0] >= 1 << 62
    again = rows.repartition(7).select(row_position_id("source_file", "source_line").alias("i"))
    assert again.exceptAll(ids).count() == 0
    assert file_id_collisions(rows) == 0
