"""Versions of awards, split purchases, and scores of later deliveries, on hand-built rows."""

from datetime import date

from rows import award, raw_rows
from spendlens.operators.clean import clean_awards
from spendlens.operators.history import award_history
from spendlens.operators.purchases import split_purchases
from spendlens.sources.tables import loaded_vendors


def test_versions_do_not_depend_on_blocks(spark):
    raw = raw_rows(spark, [award("K1" if i % 3 else "K2", amount=str(10 + i * i % 7), source_file=f"f{i // 12}.csv", source_line=i) for i in range(40)])
    raw = raw.unionByName(raw.limit(5))
    whole = sorted(map(tuple, award_history(raw).collect()))
    assert whole == sorted(map(tuple, award_history(raw, block_lines=3).collect())) and len(whole) == 40
    first = [r for r in whole if r[1] == 1]
    assert sorted(r[0:1] + r[2:6] for r in first) == sorted(
        map(tuple, clean_awards(raw).select("contract_award_unique_key", "source_file", "source_line", "recipient_name", "total_dollars_obligated").collect()))
    assert [r[7] for r in whole if r[0] == "K2"][-1] is None


def test_all_parts_of_a_split_purchase_are_listed(spark):
    days = {"first": "2023-05-01", "second": "2023-05-07", "late": "2023-05-08", "apart": "2023-06-30"}
    rows = [award(k, amount="125000", action_date=d) for k, d in days.items()]
    rows += [award("large", amount="250000", action_date="2023-06-30"), award("other", name="PIER CO", amount="249999.99", action_date="2023-05-02")]
    found = {r[0]: (r["action_date"], float(r["highest_total"])) for r in split_purchases(clean_awards(raw_rows(spark, rows))).collect()}
    assert found == {"first": (date(2023, 5, 1), 250000), "second": (date(2023, 5, 7), 250000), "late": (date(2023, 5, 8), 250000)}
