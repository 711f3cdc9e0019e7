"""Cleaning of the raw award feed.

Raw rows are text exactly as delivered.  Cleaning drops incomplete rows,
parses money and dates, normalises names and codes, and keeps the first
surviving row of every award key in delivery order (file name, then line).
Each step is a narrow projection or filter; the only shuffle is the final
per-key deduplication, hashed on the award key, which is nearly unique, so a
vendor or agency holding a third of the feed does not create a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import parse_date, parse_fiscal_year, parse_money
from ..functions.text import norm_name, utrim
from ..sources.tables import DELIVERY_ORDER

KEY = "contract_award_unique_key"
MIN_CONTRACT_VALUE = "1.00"

# Expected-result SQL (DuckDB) for the cleaning steps; the other expected-result queries
# build on CLEAN_AWARDS_SQL as a common table expression.
WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"
DUCK_TRIM = "regexp_replace({c}, '^" + WS.replace("{", "{{").replace("}", "}}") + "+|" + WS.replace("{", "{{").replace("}", "}}") + "+$', '', 'g')"
DUCK_MONEY = (
    "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DECIMAL(18,2)) END"
)
DUCK_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) END"
)


def _t(c: str) -> str:
    return DUCK_TRIM.format(c=c)


TYPED_AWARDS_SQL = f"""
SELECT contract_award_unique_key, award_id_piid,
       replace(replace(upper({_t('recipient_name')}), 'ẞ', 'SS'), 'ß', 'SS') AS recipient_name,
       {_t('recipient_name_raw')} AS recipient_name_raw,
       substr(upper({_t('recipient_state_code')}), 1, 2) AS recipient_state_code,
       {DUCK_MONEY.format(c='total_dollars_obligated')} AS total_dollars_obligated,
       {DUCK_MONEY.format(c='current_total_value_of_award')} AS current_total_value,
       {DUCK_MONEY.format(c='potential_total_value_of_award')} AS potential_total_value,
       {DUCK_DATE.format(c='action_date')} AS action_date,
       CAST(dayofyear({DUCK_DATE.format(c='action_date')}) AS INTEGER) AS award_day_of_year,
       CAST(month({DUCK_DATE.format(c='action_date')}) AS INTEGER) AS award_month,
       COALESCE(CASE WHEN regexp_full_match(action_date_fiscal_year, '[0-9]+')
                     THEN TRY_CAST(action_date_fiscal_year AS INTEGER) END, 2023) AS fiscal_year,
       {DUCK_DATE.format(c='period_of_performance_start_date')} AS period_start,
       {DUCK_DATE.format(c='period_of_performance_current_end_date')} AS period_end,
       {_t('awarding_agency_name')} AS awarding_agency,
       {_t('funding_agency_name')} AS funding_agency,
       award_type,
       substr({_t('naics_code')}, 1, 6) AS naics_code,
       naics_description, source_file, source_line
FROM award_feed
WHERE contract_award_unique_key IS NOT NULL AND recipient_name IS NOT NULL
  AND total_dollars_obligated IS NOT NULL
"""

CLEAN_AWARDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_award_unique_key
                               ORDER BY source_file, source_line) AS rn
  FROM ({TYPED_AWARDS_SQL}) t
  WHERE total_dollars_obligated >= 1.00
) WHERE rn = 1
"""

CLEANING_REJECTS_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY contract_award_unique_key
                               ORDER BY source_file, source_line) AS rn
  FROM ({TYPED_AWARDS_SQL}) t WHERE total_dollars_obligated >= 1.00
), r AS (
  SELECT contract_award_unique_key, source_file, source_line,
    CASE WHEN contract_award_unique_key IS NULL THEN 'null_key'
         WHEN recipient_name IS NULL OR total_dollars_obligated IS NULL THEN 'missing_field'
         WHEN ({DUCK_MONEY.format(c='total_dollars_obligated')}) IS NULL THEN 'bad_amount'
         WHEN ({DUCK_MONEY.format(c='total_dollars_obligated')}) < 1.00 THEN 'below_min_value'
    END AS reason
  FROM award_feed
)
SELECT * FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT contract_award_unique_key, source_file, source_line, 'duplicate_key' FROM s WHERE rn > 1
"""

DEDUPE_AWARDS_SQL = """
SELECT contract_award_unique_key, source_file, source_line, total_dollars_obligated, action_date
FROM (SELECT *, row_number() OVER (PARTITION BY contract_award_unique_key
                                   ORDER BY source_file, source_line) AS rn
      FROM award_feed WHERE contract_award_unique_key IS NOT NULL)
WHERE rn = 1
"""


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows with a vendor name and an amount text (tested before any trimming)."""
    return raw.where(F.col("recipient_name").isNotNull() & F.col("total_dollars_obligated").isNotNull())


def coerce_amounts(raw: DataFrame) -> DataFrame:
    """Parse the three money columns to decimal(18,2); unreadable text becomes NULL."""
    return (
        raw.withColumn("current_total_value", parse_money("current_total_value_of_award"))
        .withColumn("potential_total_value", parse_money("potential_total_value_of_award"))
        .withColumn("total_dollars_obligated", parse_money("total_dollars_obligated"))
        .drop("current_total_value_of_award", "potential_total_value_of_award")
    )


def filter_min_value(df: DataFrame, minimum: str | float = MIN_CONTRACT_VALUE) -> DataFrame:
    """Rows whose parsed amount is at least `minimum` (inclusive); NULL amounts go."""
    return df.where(F.col("total_dollars_obligated") >= F.lit(minimum).cast("decimal(18,2)"))


def normalize_text(raw: DataFrame) -> DataFrame:
    """Trim names, agencies and codes; upper-case vendor names and states; cut codes."""
    return (
        raw.withColumn("recipient_name", norm_name("recipient_name"))
        .withColumn("recipient_name_raw", utrim("recipient_name_raw"))
        .withColumn("recipient_state_code", F.substring(F.upper(utrim("recipient_state_code")), 1, 2))
        .withColumn("awarding_agency", utrim("awarding_agency_name"))
        .withColumn("funding_agency", utrim("funding_agency_name"))
        .withColumn("naics_code", F.substring(utrim("naics_code"), 1, 6))
        .drop("awarding_agency_name", "funding_agency_name")
    )


def derive_award_calendar(raw: DataFrame, default_fiscal_year: int = 2023) -> DataFrame:
    """Parse the three dates and derive day of year, month and fiscal year."""
    return (
        raw.withColumn("action_date", parse_date("action_date"))
        .withColumn("award_day_of_year", F.dayofyear("action_date"))
        .withColumn("award_month", F.month("action_date"))
        .withColumn("fiscal_year", parse_fiscal_year("action_date_fiscal_year", default_fiscal_year))
        .withColumn("period_start", parse_date("period_of_performance_start_date"))
        .withColumn("period_end", parse_date("period_of_performance_current_end_date"))
        .drop("action_date_fiscal_year", "period_of_performance_start_date", "period_of_performance_current_end_date")
    )


def first_in_delivery_order(df: DataFrame, key: str = KEY, order=DELIVERY_ORDER) -> DataFrame:
    """Adds `_pos`, the 1-based position of each row among the rows of its key."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w))


def dedupe_awards(raw: DataFrame) -> DataFrame:
    """First row of every non-NULL award key in delivery order; identical repeats are one row."""
    return (
        first_in_delivery_order(raw.where(F.col(KEY).isNotNull()))
        .where(F.col("_pos") == 1)
        .drop("_pos")
    )


CLEAN_COLUMNS = [
    KEY,
    "award_id_piid",
    "recipient_name",
    "recipient_name_raw",
    "recipient_state_code",
    "total_dollars_obligated",
    "current_total_value",
    "potential_total_value",
    "action_date",
    "award_day_of_year",
    "award_month",
    "fiscal_year",
    "period_start",
    "period_end",
    "awarding_agency",
    "funding_agency",
    "award_type",
    "naics_code",
    "naics_description",
    "source_file",
    "source_line",
]


def surviving_rows(raw: DataFrame, minimum) -> DataFrame:
    """Rows that pass every row-level test, typed, before deduplication."""
    typed = derive_award_calendar(
        normalize_text(coerce_amounts(drop_incomplete(raw.where(F.col(KEY).isNotNull()))))
    )
    return filter_min_value(typed, minimum).select(*CLEAN_COLUMNS)


def clean_awards(raw: DataFrame, minimum: str | float = MIN_CONTRACT_VALUE) -> DataFrame:
    """One clean, typed row per award key: the first row in delivery order that survives.

    The first row is the one that none precedes.  A limit on row numbers would have Spark
    also sort each part of the feed as it is read, which takes memory by the size of the
    part and drops few rows, as awards are mostly repeated in other files.
    """
    earlier = F.lag(F.lit(1)).over(Window.partitionBy(KEY).orderBy(*DELIVERY_ORDER))
    return surviving_rows(raw, minimum).withColumn("_earlier", earlier).where("_earlier is null").drop("_earlier")


def cleaning_rejects(raw: DataFrame, minimum: str | float = MIN_CONTRACT_VALUE) -> DataFrame:
    """Every raw row that `clean_awards` removes, with the first reason that applies."""
    amount = parse_money("total_dollars_obligated")
    row_reason = (
        F.when(F.col(KEY).isNull(), "null_key")
        .when(F.col("recipient_name").isNull() | F.col("total_dollars_obligated").isNull(), "missing_field")
        .when(amount.isNull(), "bad_amount")
        .when(amount < F.lit(minimum).cast("decimal(18,2)"), "below_min_value")
    )
    failed = raw.select(KEY, "source_file", "source_line", row_reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    # Duplicates without a per-key window: copies are counted per delivered
    # position and the first position of each key is found with a map-side
    # combined aggregate, so a key repeated in a third of the feed is not one task.
    surviving = surviving_rows(raw, minimum).select(KEY, "source_file", "source_line")
    copies = surviving.groupBy(KEY, "source_file", "source_line").agg(F.count(F.lit(1)).alias("_copies"))
    firsts = copies.groupBy(KEY).agg(F.min(F.struct("source_file", "source_line")).alias("_first"))
    is_first = (F.col("_first.source_file") == F.col("source_file")) & (F.col("_first.source_line") == F.col("source_line"))
    extra = copies.join(firsts, KEY, "inner").withColumn(
        "_extra", F.col("_copies") - F.when(is_first, 1).otherwise(0))
    dupes = extra.where(F.col("_extra") > 0).select(
        KEY, "source_file", "source_line", F.explode(F.sequence(F.lit(1), F.col("_extra"))).alias("_n")
    ).select(KEY, "source_file", "source_line", F.lit("duplicate_key").alias("reason"))
    return failed.unionByName(dupes)


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rows rejected per reason."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def write_rejects(rejects: DataFrame, path: str) -> DataFrame:
    """Store the quarantined rows (partitioned by reason) and return their counts per reason."""
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)
    return reject_counts(read_rejects(rejects.sparkSession, path))


def read_rejects(spark, path: str) -> DataFrame:
    """The quarantine table; the schema is given so an empty quarantine (no files) reads as no rows."""
    schema = "contract_award_unique_key string, source_file string, source_line bigint, reason string"
    return spark.read.schema(schema).parquet(path)


DROP_INCOMPLETE_SQL = """
SELECT contract_award_unique_key, recipient_name, total_dollars_obligated, source_file, source_line
FROM award_feed WHERE recipient_name IS NOT NULL AND total_dollars_obligated IS NOT NULL
"""

COERCE_AMOUNTS_SQL = f"""
SELECT contract_award_unique_key, source_file, source_line,
       {DUCK_MONEY.format(c='total_dollars_obligated')} AS total_dollars_obligated,
       {DUCK_MONEY.format(c='current_total_value_of_award')} AS current_total_value,
       {DUCK_MONEY.format(c='potential_total_value_of_award')} AS potential_total_value
FROM award_feed
"""

FILTER_MIN_VALUE_SQL = f"""
SELECT contract_award_unique_key, source_file, source_line, total_dollars_obligated
FROM ({COERCE_AMOUNTS_SQL}) WHERE total_dollars_obligated >= 1.00
"""

NORMALIZE_TEXT_SQL = f"""
SELECT source_file, source_line,
       replace(replace(upper({_t('recipient_name')}), 'ẞ', 'SS'), 'ß', 'SS') AS recipient_name,
       {_t('recipient_name_raw')} AS recipient_name_raw,
       substr(upper({_t('recipient_state_code')}), 1, 2) AS recipient_state_code,
       {_t('awarding_agency_name')} AS awarding_agency,
       {_t('funding_agency_name')} AS funding_agency,
       substr({_t('naics_code')}, 1, 6) AS naics_code
FROM award_feed
"""

DERIVE_AWARD_CALENDAR_SQL = f"""
SELECT source_file, source_line,
       {DUCK_DATE.format(c='action_date')} AS action_date,
       CAST(dayofyear({DUCK_DATE.format(c='action_date')}) AS INTEGER) AS award_day_of_year,
       CAST(month({DUCK_DATE.format(c='action_date')}) AS INTEGER) AS award_month,
       COALESCE(CASE WHEN regexp_full_match(action_date_fiscal_year, '[0-9]+')
                     THEN TRY_CAST(action_date_fiscal_year AS INTEGER) END, 2023) AS fiscal_year,
       {DUCK_DATE.format(c='period_of_performance_start_date')} AS period_start,
       {DUCK_DATE.format(c='period_of_performance_current_end_date')} AS period_end
FROM award_feed
"""

CLEAN_REJECT_ROWS_SQL = f"""
SELECT contract_award_unique_key, source_file, source_line, reason FROM ({CLEANING_REJECTS_SQL})
"""
