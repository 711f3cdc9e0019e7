"""Purchases that may have been split into small awards to stay below a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .clean import CLEAN_AWARDS_SQL, KEY

SIMPLIFIED_LIMIT = 250_000
PERIOD_DAYS = 7
TOGETHER = ["recipient_name", "awarding_agency", "naics_code"]


def split_purchases(clean: DataFrame, limit: int = SIMPLIFIED_LIMIT, days: int = PERIOD_DAYS) -> DataFrame:
    """Awards below `limit` that reach it together with others of the same vendor, agency and category within `days` days.

    highest_total is the highest total of any such period that contains the award's
    date.  Amounts are added up by day first, so the windows see at most one row a day
    however many awards a vendor has.
    """
    amount = F.col("total_dollars_obligated")
    small = clean.where((amount < limit) & F.col("action_date").isNotNull() & F.col("awarding_agency").isNotNull() & F.col("naics_code").isNotNull())
    small = small.select(KEY, *TOGETHER, "action_date", "total_dollars_obligated")
    by_day = small.groupBy(*TOGETHER, "action_date").agg(F.sum(amount).alias("_spent")).withColumn("_day", F.unix_date("action_date"))
    near = Window.partitionBy(*TOGETHER).orderBy("_day")
    # The best period around a day can always start on a day with awards, since amounts are positive.
    totals = by_day.withColumn("_period", F.sum("_spent").over(near.rangeBetween(0, days - 1)))
    highest = totals.withColumn("highest_total", F.max("_period").over(near.rangeBetween(1 - days, 0)).cast("decimal(38,2)"))
    reached = highest.where(F.col("highest_total") >= limit).select(*TOGETHER, "action_date", "highest_total")
    return small.join(reached, [*TOGETHER, "action_date"]).select(KEY, *TOGETHER, "action_date", "total_dollars_obligated", "highest_total")


# Every period of seven days around each award is added up on its own.
SPLIT_PURCHASES_SQL = f"""
WITH small AS (SELECT contract_award_unique_key, recipient_name, awarding_agency, naics_code, action_date, total_dollars_obligated
               FROM ({CLEAN_AWARDS_SQL}) WHERE total_dollars_obligated < 250000 AND action_date IS NOT NULL
                 AND awarding_agency IS NOT NULL AND naics_code IS NOT NULL),
periods AS (SELECT a.contract_award_unique_key, start, sum(b.total_dollars_obligated) AS total
            FROM small a CROSS JOIN range(7) AS r(start)
            JOIN small b ON a.recipient_name = b.recipient_name AND a.awarding_agency = b.awarding_agency AND a.naics_code = b.naics_code
             AND b.action_date BETWEEN a.action_date - CAST(start AS INTEGER) AND a.action_date - CAST(start AS INTEGER) + 6
            GROUP BY ALL)
SELECT small.*, CAST(highest AS DECIMAL(38,2)) AS highest_total
FROM small JOIN (SELECT contract_award_unique_key, max(total) AS highest FROM periods GROUP BY 1) USING (contract_award_unique_key)
WHERE highest >= 250000
"""
