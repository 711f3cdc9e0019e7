"""Stable surrogate keys.

Keys are derived from data, never from insertion order, so a rerun or a replay
of a batch produces the same ids and a distributed write needs no counter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids built from a row position carry this bit, so they never meet the small
# sequential ids of tables loaded by earlier systems.
_ROW_ID_TAG = 1 << 62


def row_position_id(source_file: Column | str, source_line: Column | str) -> Column:
    """Unique id of a delivered row: 30 bits of a hash of the file name, 32 bits of line.

    (file, line) identifies a raw row, so two awards never share an id unless
    two delivered file names collide in 30 bits; `file_id_collisions` checks that
    on the (small) list of file names.
    """
    f = F.col(source_file) if isinstance(source_file, str) else source_file
    ln = F.col(source_line) if isinstance(source_line, str) else source_line
    file_bits = F.pmod(F.xxhash64(f), F.lit(1 << 30))
    return (F.lit(_ROW_ID_TAG) + file_bits * F.lit(1 << 32) + ln.cast("long")).cast("long")


def file_id_collisions(files_df, file_col: str = "source_file") -> int:
    """Number of distinct file names whose 30-bit hash is shared with another name."""
    bits = F.pmod(F.xxhash64(F.col(file_col)), F.lit(1 << 30))
    return (
        files_df.select(file_col).distinct()
        .groupBy(bits.alias("b")).count().where("count > 1").count()
    )


def hashed_id(*cols: Column | str) -> Column:
    """64-bit hash id of a natural key (used for rows with no delivered position)."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
