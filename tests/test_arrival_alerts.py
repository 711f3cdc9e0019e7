"""Price alerts over files that arrive in name order (all awards made up for the tests)."""

import os
import random
import statistics

from rows import RAW_SCHEMA, award, raw_rows
from spendlens.streaming import arrival_alerts as AA

FILES = ["f1.csv", "f2.csv", "f3.csv", "f4.csv"]


def _deliveries():
    """Rows by file: a common category, one without a code, a constant one, repeated keys and amounts far off."""
    rng, files = random.Random(5), {}
    for f, name in enumerate(FILES):
        rows = [award(f"A{f}-{i}", amount=f"{rng.gauss(1000, 50):.2f}") for i in range(12)]
        rows += [award(f"N{f}-{i}", amount=f"{rng.gauss(5e9, 2):.2f}", naics_code=None) for i in range(12)]
        rows += [award(f"C{f}-{i}", amount="70.00", naics_code="111110") for i in range(12)]
        rows += [award(f"A{f}-far", amount="9000"), award(f"N{f}-far", amount="5000000100", naics_code=None),
                 award(f"C{f}-far", amount="9000" if f == 3 else "70", naics_code="111110"), award("A0-1", amount="1")]
        files[name] = [{**r, "source_file": name, "source_line": i} for i, r in enumerate(rows, 1)]
    return files


def _deliver(spark, folder, names, files):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        path = os.path.join(folder, name + ".parquet")
        raw_rows(spark, files[name]).toPandas().to_parquet(path, index=False, schema=_arrow())
        when = 1_600_000_000 + FILES.index(name)
        os.utime(path, (when, when))


def _arrow():
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(RAW_SCHEMA)


def _expected(files, names, min_earlier):
    """Each award against a plain list of all amounts that came in earlier files."""
    seen, earlier, out = set(), {}, {}
    for name in names:
        own = []
        for r in files[name]:
            if r["contract_award_unique_key"] not in seen:
                seen.add(r["contract_award_unique_key"])
                own.append((r["contract_award_unique_key"], r["naics_code"], float(r["total_dollars_obligated"])))
        for key, code, amount in own:
            past = earlier.get(code, [])
            if len(past) >= min_earlier and (std := statistics.stdev(past)) > 0:
                z = (amount - statistics.fmean(past)) / std
                if abs(z) > 3:
                    out[key] = (name, len(past), round(z, 3))
        for _, code, amount in own:
            earlier.setdefault(code, []).append(amount)
    return out


def _alerts(spark, root):
    rows = AA.stored_alerts(spark, root).collect()
    got = {r["contract_award_unique_key"]: (r["source_file"], r["earlier_awards"], round(float(r["zscore"]), 3)) for r in rows}
    assert len(got) == len(rows)
    return got


def _same(got, want):
    assert got.keys() == want.keys()
    for key, (name, n, z) in want.items():
        assert got[key][:2] == (name, n) and abs(got[key][2] - z) <= 0.002


def test_alerts_rest_on_earlier_files_only_whatever_the_batches(spark, tmp_path):
    files = _deliveries()
    want = _expected(files, FILES, 10)
    assert {"A1-far", "N1-far"} <= want.keys() and "C3-far" not in want
    # All files in one batch.
    _deliver(spark, str(tmp_path / "in"), FILES, files)
    AA.start_arrival_alerts(spark, str(tmp_path / "in"), str(tmp_path / "one"), files_per_batch=9, min_earlier=10).awaitTermination()
    _same(_alerts(spark, str(tmp_path / "one")), want)
    # File by file, with a stop between: what was given by then stays.
    src, root = str(tmp_path / "in2"), str(tmp_path / "two")
    _deliver(spark, src, FILES[:2], files)
    AA.start_arrival_alerts(spark, src, root, min_earlier=10).awaitTermination()
    first = _alerts(spark, root)
    _same(first, _expected(files, FILES[:2], 10))
    _deliver(spark, src, FILES[2:], files)
    AA.start_arrival_alerts(spark, src, root, min_earlier=10).awaitTermination()
    last = _alerts(spark, root)
    _same(last, want)
    assert first.items() <= last.items()
    # A replayed batch writes its own alerts again, not more.
    AA.alert_batch(raw_rows(spark, files[FILES[3]]), 3, AA.AlertPaths(root), 10, 3.0)
    assert _alerts(spark, root) == last


def test_no_alerts_before_the_first_award(spark, tmp_path):
    assert AA.stored_alerts(spark, str(tmp_path / "none")).count() == 0
    AA.alert_batch(raw_rows(spark, []), 0, AA.AlertPaths(str(tmp_path / "empty")), 10, 3.0)
    assert AA.stored_alerts(spark, str(tmp_path / "empty")).count() == 0
