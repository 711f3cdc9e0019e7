"""Streaming jobs over hand-made arrival files (all rows made up for the tests)."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from spendlens.operators.clean import clean_awards
from spendlens.sources.tables import RAW_AWARD_COLUMNS, award_feed, loaded_vendors
from spendlens.streaming import incremental_load as IL
from pyspark.sql.pandas.types import to_arrow_schema

T0 = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _write(folder, name, rows, schema, tick):
    os.makedirs(folder, exist_ok=True)
    cols = schema.fieldNames()
    table = pa.Table.from_pandas(pd.DataFrame(rows, columns=cols), schema=to_arrow_schema(schema),
                                 preserve_index=False)
    path = os.path.join(folder, name)
    pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)
    os.utime(path, (1_600_000_000 + tick, 1_600_000_000 + tick))


def _flags(spark):
    return spark.createDataFrame(
        [(1, "pending", None, "analyst"), (2, "pending", None, "analyst")],
        "flag_id long, analyst_feedback string, feedback_timestamp timestamp, reviewed_by_role string")


def _award(key, vendor, file, line):
    values = {"contract_award_unique_key": key, "recipient_name": vendor, "recipient_name_raw": vendor, "total_dollars_obligated": "10",
              "naics_code": "541511", "source_file": file, "source_line": line}
    return tuple(values.get(c) for c in IL.RAW_FEED_SCHEMA.fieldNames())


DELIVERIES = {
    "f1.csv": [("K1", "First"), ("K3", "second")],
    "f2.csv": [("K1", "Second"), ("K2", "Second")],
    "f3.csv": [("K1", "Third"), ("K2", "First"), ("K4", "Fourth")],
}


def _tables(spark, tiny, root):
    tables = IL.store_tables(spark, root, loaded_vendors(spark, tiny))
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


def test_incremental_load_does_not_depend_on_arrival_order(spark, tiny, tmp_path):
    results = []
    for i, order in enumerate((["f1.csv", "f2.csv", "f3.csv"], ["f3.csv", "f2.csv", "f1.csv"], ["f2.csv", "f3.csv", "f1.csv"])):
        src, root = str(tmp_path / f"in{i}"), str(tmp_path / f"load{i}")
        for tick, name in enumerate(order):
            rows = [_award(key, vendor, name, line) for line, (key, vendor) in enumerate(DELIVERIES[name], 1)]
            _write(src, f"{name}.parquet", rows, IL.RAW_FEED_SCHEMA, tick)
        IL.start_incremental_load(spark, src, root, files_per_batch=1 + i % 2).awaitTermination()
        results.append(_tables(spark, tiny, root))
        got = {r["contract_award_unique_key"]: r["recipient_name"] for r in IL.loaded_awards(spark, root).collect()}
        assert got == {"K1": "FIRST", "K2": "SECOND", "K3": "SECOND", "K4": "FOURTH"}
    assert results[0] == results[1] == results[2] and set(results[0]) == {"vendors", "contracts", "records", "vendor_frequency", "category_zscores"}


def test_incremental_load_of_csv_files(spark, tiny, tmp_path):
    src, root = tmp_path / "in", str(tmp_path / "load")
    src.mkdir()
    for tick, name in enumerate(("f2.csv", "f1.csv")):
        lines = [",".join(v or "" for v in _award(key, vendor, name, 1)[:-2]) for key, vendor in DELIVERIES[name]]
        (src / name).write_text("\n".join([",".join(RAW_AWARD_COLUMNS), *lines]) + "\n", encoding="utf-8")
        os.utime(src / name, (1_600_000_000 + tick, 1_600_000_000 + tick))
    for _ in range(2):  # the second start finds nothing new
        IL.start_incremental_load(spark, str(src), root, file_format="csv").awaitTermination()
        places = {r["contract_award_unique_key"]: (r["source_file"], r["source_line"]) for r in IL.loaded_awards(spark, root).collect()}
        assert places == {"K1": ("f1.csv", 1), "K2": ("f2.csv", 2), "K3": ("f1.csv", 2)}


def test_a_batch_is_moved_once_to_meet_the_stored_awards(spark, tiny, tmp_path, monkeypatch):
    feed, paths, plans = award_feed(spark, tiny), IL.LoadPaths(str(tmp_path / "load")), []
    write = IL.write_batch

    def planned(df, *args, **kw):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **kw)

    monkeypatch.setattr(IL, "write_batch", planned)
    IL.load_batch(feed.where("source_line % 2 = 0"), 0, paths)
    IL.load_batch(feed, 1, paths)
    assert [p.count("Exchange ") for p in plans] == [1, 1]
    want = clean_awards(feed).select("contract_award_unique_key", "source_file", "source_line")
    got = IL.loaded_awards(spark, paths.root).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_awards_are_stored_once_for_all_tables(spark, tiny, tmp_path):
    root = str(tmp_path / "load")
    IL.load_batch(award_feed(spark, tiny), 0, IL.LoadPaths(root))
    tables = IL.store_tables(spark, root, loaded_vendors(spark, tiny))
    (folder,) = os.listdir(IL.LoadPaths(root).derived)
    awards = spark.read.parquet(os.path.join(IL.LoadPaths(root).derived, folder, "awards"))
    assert awards.count() == tables["records"].count() == tables["contracts"].count()
