"""Comparison of job results with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["award_feed", "loaded_vendors", "prior_flags", "verdicts", "app_events", "vendor_registrations"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the job's rows and the SQL's rows, as a multiset of rows."""
    cols = spark_df.columns
    ours = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    theirs = [tuple(_norm(v) for v in row) for row in res.fetchall()]
    problems = []
    if names != cols:
        problems.append(f"columns differ: {cols} vs {names}")
        return problems
    if len(ours) != len(theirs):
        problems.append(f"row counts differ: {len(ours)} vs {len(theirs)}")
    ours.sort(key=_key)
    theirs.sort(key=_key)
    for a, b in zip(ours, theirs):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) >= max_report:
                break
    return problems
