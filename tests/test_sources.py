"""The CSV reader, the sample, positions and the stored tables."""

import csv
import io
import os
import random

from pyspark.sql import functions as F

from spendlens.functions.ranking import with_position
from spendlens.sources import award_csv, flag_store, store
from spendlens.sources.csv_records import _fixed_ranges, read_records
from spendlens.sources.tables import RAW_AWARD_COLUMNS

HEADER = ",".join(RAW_AWARD_COLUMNS)


def _line(key, name, amount):
    vals = [key, "P1", name, name, "CA", "", amount] + [""] * (len(RAW_AWARD_COLUMNS) - 7)
    return ",".join(f'"{v}"' if v else "" for v in vals)


def test_csv_read_numbers_lines_and_skips_bad_ones(spark, tmp_path):
    # made-up delivery files; the second holds a line with too few fields
    a = tmp_path / "a.csv"
    b = tmp_path / "b.csv"
    a.write_text(HEADER + "\n" + _line("K1", "  Vendor, Inc ", "10.00") + "\n" + _line("K2", "V2", "") + "\n",
                 encoding="utf-8")
    b.write_text(HEADER + "\n" + _line("K3", "Éø", "5") + "\n" + '"K4","P4"\n' + _line("K5", "V5", "7") + "\n",
                 encoding="utf-8")
    got = award_csv.read_awards_csv(spark, [str(a), str(b), str(tmp_path / "missing.csv")])
    rows = {(r["source_file"], r["source_line"]): r for r in got.rows.collect()}
    assert sorted(rows) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 3)]
    assert rows[("a.csv", 1)]["recipient_name"] == "  Vendor, Inc "
    assert rows[("a.csv", 2)]["total_dollars_obligated"] is None
    assert rows[("b.csv", 1)]["recipient_name"] == "Éø"
    assert [(r["source_file"], r["source_line"]) for r in got.malformed.collect()] == [("b.csv", 2)]
    assert got.missing_files == [str(tmp_path / "missing.csv")]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    # made-up files: 225 columns in another order, a quoted line break, a blank line, a short line
    names = [f"extra_{i}" for i in range(207)] + RAW_AWARD_COLUMNS[::-1]

    def line(**values):
        return ",".join('"' + values[n].replace('"', '""') + '"' if n in values else "" for n in names)

    wide = tmp_path / "wide.csv"
    wide.write_text("\n".join([
        ",".join(names),
        line(contract_award_unique_key="K1", naics_description='two\nlines, "quoted"', extra_3="x"),
        "",
        "K9,too short",
        line(contract_award_unique_key="K2", recipient_name=" B "),
    ]) + "\n", encoding="utf-8")
    plain = tmp_path / "plain.csv"
    plain.write_text(HEADER + "\n" + _line("K3", "C", "1") + "\n", encoding="utf-8")
    poor = tmp_path / "poor.csv"
    poor.write_text("recipient_name\nD\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.csv.parser.columnPruning.enabled")
    got = award_csv.read_awards_csv(spark, [str(wide), str(plain), str(poor)])
    rows = {r["contract_award_unique_key"]: r for r in got.rows.collect()}
    assert {k: (r["source_file"], r["source_line"]) for k, r in rows.items()} == {
        "K1": ("wide.csv", 1), "K2": ("wide.csv", 3), "K3": ("plain.csv", 1)}
    assert rows["K1"]["naics_description"] == 'two\nlines, "quoted"' and rows["K2"]["recipient_name"] == " B "
    assert [r["source_line"] for r in got.malformed.collect()] == [2]
    assert got.rejected_files == [str(poor)]
    assert spark.conf.get("spark.sql.csv.parser.columnPruning.enabled") == before


def test_one_csv_file_is_read_by_several_tasks(spark, tmp_path):
    # made-up rows: quoted line breaks, doubled quotes, blank lines and a value longer than a range
    r = random.Random(3)
    parts = ["a", "b c", ",", "\n", "\n\n", '"', "é", " "]
    values = [["".join(r.choices(parts, k=r.randint(0, 12))) for _ in RAW_AWARD_COLUMNS] for _ in range(400)]
    values[200][3] = "long\n\n" * 500
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL)
    for i, row in enumerate(values):
        writer.writerow(row)
        out.write("\n" * (i % 3))
    file = tmp_path / "a large+file.csv"
    file.write_text(f"{HEADER}\n{out.getvalue()}", encoding="utf-8")
    got = award_csv.read_awards_csv(spark, [str(file)], range_bytes=1500)
    rows = {x["source_line"]: [x[c] for c in RAW_AWARD_COLUMNS] for x in got.rows.collect()}
    assert rows == {i: [v or None for v in row] for i, row in enumerate(values, 1)}
    assert {x["source_file"] for x in got.rows.select("source_file").distinct().collect()} == {file.name}
    assert read_records(spark, [str(file)], 1500).select("number").distinct().count() == 401
    with _fixed_ranges(spark, 1500):
        assert spark.read.text(str(file)).rdd.getNumPartitions() > 20


def test_sample_takes_first_rows_in_delivery_order(spark, tiny):
    from spendlens.sources.tables import award_feed

    feed = award_feed(spark, tiny)
    sample = award_csv.sample_awards(feed, 100).collect()
    first = sorted(((r["source_file"], r["source_line"]) for r in feed.collect()))[:100]
    assert [(r["source_file"], r["source_line"]) for r in sample] == first
    without_raw = award_csv.sample_awards(feed.drop("recipient_name_raw"), 5).collect()
    assert all(r["recipient_name_raw"] == r["recipient_name"] for r in without_raw)


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 37) % 5000).alias("v")).repartition(13)
    got = with_position(df, "v").collect()
    assert sorted((r["position"], r["v"]) for r in got) == [(i + 1, i) for i in range(5000)]


def test_flag_replacement_keeps_other_versions_and_feedback(spark, tiny, tmp_path):
    from spendlens.sources.tables import prior_flags

    folder = str(tmp_path / "store")
    flags = prior_flags(spark, tiny)
    flag_store.create(flags, folder)
    others = "model_version IS NULL OR model_version != 'v1.0'"
    reviewed = flags.where("model_version = 'v1.0' AND analyst_feedback != 'pending'").count()
    assert reviewed > 0
    new = flags.where("model_version = 'v1.0' AND isolation_forest_flagged").withColumn(
        "flag_id", F.col("flag_id") + 1_000_000).withColumn("analyst_feedback", F.lit("pending")).withColumn(
        "feedback_timestamp", F.lit(None).cast("timestamp"))
    out = flag_store.replace_model_flags(new, "v1.0", folder)
    kept = out.where(others).select(*flags.columns)
    assert kept.exceptAll(flags.where(others)).count() == 0 and kept.count() == flags.where(others).count()
    assert out.where("model_version = 'v1.0'").count() == new.count()
    assert out.where("model_version = 'v1.0' AND flag_id < 1000000").count() == 0
    given = flag_store.feedback(spark, folder)
    assert given.where("model_version = 'v1.0'").count() == reviewed
    assert flag_store.with_feedback(new, given).where("analyst_feedback != 'pending'").count() > 0
    empty = flag_store.replace_model_flags(new.limit(0), "v1.0", folder)
    assert empty.where("model_version = 'v1.0'").count() == 0 and empty.count() == flags.where(others).count()
    assert flag_store.feedback(spark, folder).where("model_version = 'v1.0'").count() == reviewed


def test_star_schema_is_stored_with_defaults(spark, tiny):
    from spendlens import jobs
    from spendlens.session import checkpoint_root

    counts = {r["table_name"]: r["row_count"] for r in jobs.write_star_schema(spark, tiny).collect()}
    star = os.path.join(checkpoint_root(spark).removeprefix("file:"), "spendlens", "star")
    newest = max((os.path.join(star, f) for f in os.listdir(star)), key=os.path.getmtime)
    tables = store.read_star_schema(spark, newest)
    assert {k: t.count() for k, t in tables.items()} == counts
    assert tables["vendors"].where("vendor_frequency IS NULL OR is_synthetic IS NULL").count() == 0


def test_sample_boundaries(spark, tiny):
    from spendlens.sources.tables import award_feed

    feed = award_feed(spark, tiny)
    first_file = feed.agg(F.min("source_file")).first()[0]
    n_first = feed.where(F.col("source_file") == first_file).count()
    exact = award_csv.sample_awards(feed, n_first).collect()
    assert len(exact) == n_first and {r["source_file"] for r in exact} == {first_file}
    everything = award_csv.sample_awards(feed, 10**9).count()
    assert everything == feed.count()


def test_csv_texts_are_not_moved_to_number_and_cut_them(spark, tmp_path):
    # a made-up delivery file
    path = tmp_path / "a.csv"
    path.write_text(HEADER + "\n" + _line("K1", "V1", "1") + "\n" + _line("K2", "V2", "2") + "\n", encoding="utf-8")
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n) for n in names}
    try:
        for n in names:
            spark.conf.set(n, "-1")
        rows = award_csv.read_awards_csv(spark, [str(path)]).rows
        assert sorted((r["contract_award_unique_key"], r["source_line"]) for r in rows.collect()) == [("K1", 1), ("K2", 2)]
    finally:
        for n, v in before.items():
            spark.conf.set(n, v)
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
