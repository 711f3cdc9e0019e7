"""String normalisation columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the ASCII controls tab to carriage return, the
# information separators 0x1C-0x1F, next line (0x85), and every space,
# line and paragraph separator (Unicode categories Zs, Zl, Zp), which
# include the no-break space U+00A0 and the ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def utrim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Spark's character-set trim runs natively on the UTF-8 bytes, without a
    regular expression.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def norm_name(col: Column | str) -> Column:
    """Vendor name key: trimmed, then upper-cased by full Unicode rules (ß -> SS)."""
    return F.upper(utrim(col))


def cut(col: Column | str, width: int) -> Column:
    """First `width` characters (code points), as a VARCHAR(width) column stores them."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, width)


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    return F.coalesce(utrim(col) == F.lit(""), F.lit(True))
