"""Strict parsers for the text columns of the raw feed.

Spark runs in ANSI mode, so every parse goes through a shape check and a
``try_`` conversion: bad text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

# Optional minus, digits, optionally a point followed by digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_money(col: Column | str) -> Column:
    """Money text to decimal(18,2); anything not plain signed decimal text is NULL."""
    c = _c(col)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(MONEY)).cast(MONEY)


def parse_date(col: Column | str) -> Column:
    """`yyyy-MM-dd` text naming a real calendar day to DATE, else NULL."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_fiscal_year(col: Column | str, default: int = 2023) -> Column:
    """All-digit text to INT; anything else (NULL, `FY23`) gives `default`."""
    c = _c(col)
    return F.coalesce(F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int")), F.lit(default))


def cents_sum(col: Column | str) -> Column:
    """Exact sum of a money column in whole cents (for half-up means without float error)."""
    return F.sum((_c(col) * F.lit(100)).cast("decimal(38,0)"))


def half_up_mean(cents_total: str, count: str) -> Column:
    """Mean of a money column, rounded half-up to cents, from its cent total and count.

    Integer division keeps ties (a mean ending in exactly half a cent) exact,
    where an average in floating point would round either way.
    """
    cents = F.expr(f"CASE WHEN {cents_total} >= 0 THEN (2 * {cents_total} + {count}) div (2 * {count}) "
                   f"ELSE -((-2 * {cents_total} + {count}) div (2 * {count})) END")
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)
