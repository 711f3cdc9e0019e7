"""Every delivered version of each award.

Deliveries repeat awards with changed values.  Cleaning keeps the first row of each
award; the history keeps all of them, so that a reader can see how an amount changed,
or what was known after any delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .clean import KEY, MIN_CONTRACT_VALUE, TYPED_AWARDS_SQL, surviving_rows

BLOCK_LINES = 1_000_000


def award_history(raw: DataFrame, minimum: str | float = MIN_CONTRACT_VALUE, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per version, numbered from 1 in delivery order, with its change of amount and the file that replaced it.

    Versions are numbered within blocks of lines, then blocks within an award, so one
    award repeated in a third of the feed is spread over as many tasks as it has blocks.
    """
    amount = "total_dollars_obligated"
    rows = surviving_rows(raw, minimum).select(KEY, "source_file", "source_line", "recipient_name", amount)
    rows = rows.dropDuplicates([KEY, "source_file", "source_line"]).withColumn("_block", F.floor(F.col("source_line") / block_lines))
    block = [KEY, "source_file", "_block"]
    inside = Window.partitionBy(*block).orderBy("source_line")
    placed = rows.withColumns({
        "_at": F.row_number().over(inside),
        "_previous": F.lag(amount).over(inside),
        "_followed": F.lead("source_line").over(inside).isNotNull(),
    })
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_size"), F.max_by(amount, "source_line").alias("_end"))
    along = Window.partitionBy(KEY).orderBy("source_file", "_block")
    around = blocks.select(
        *block,
        F.coalesce(F.sum("_size").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_end").over(along).alias("_previous_end"),
        F.lead("source_file").over(along).alias("_next_file"),
    )
    return placed.join(around, block).select(
        KEY, (F.col("_before") + F.col("_at")).cast("int").alias("version"), "source_file", "source_line", "recipient_name", amount,
        (F.col(amount) - F.coalesce("_previous", "_previous_end")).cast("decimal(18,2)").alias("amount_change"),
        F.when(F.col("_followed"), F.col("source_file")).otherwise(F.col("_next_file")).alias("replaced_in"))


AWARD_HISTORY_SQL = f"""
WITH versions AS (SELECT DISTINCT contract_award_unique_key, source_file, source_line, recipient_name, total_dollars_obligated
                  FROM ({TYPED_AWARDS_SQL}) WHERE total_dollars_obligated >= 1.00)
SELECT contract_award_unique_key, CAST(row_number() OVER w AS INTEGER) AS version, source_file, source_line, recipient_name,
       total_dollars_obligated, total_dollars_obligated - lag(total_dollars_obligated) OVER w AS amount_change,
       lead(source_file) OVER w AS replaced_in
FROM versions WINDOW w AS (PARTITION BY contract_award_unique_key ORDER BY source_file, source_line)
"""
