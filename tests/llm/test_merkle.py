"""The manifest of a table against a direct computation.  All rows here are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spendlens.llm.merkle import build_manifest, verify_copy

SCHEMA = "id long, team string, text string, key string, size int"
COLUMNS = ["id", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))


def levels(nodes):
    out = []
    while len(nodes) > 1:
        out.append(nodes)
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return out, nodes[0]


def siblings(tree, i):
    out = []
    for nodes in tree:
        first = i // 16 * 16
        out += nodes[first:i] + nodes[i + 1 : first + 16]
        i //= 16
    return out


def expected(rows):
    teams = sorted({r[1] for r in rows}, key=lambda t: (t is not None, (t or "").encode()))
    leaves = {t: sorted(((r[0] is not None, r[0] or 0), leaf(r), r[0]) for r in rows if r[1] == t) for t in teams}
    trees = {t: levels([n[1] for n in leaves[t]]) for t in teams}
    over, root = levels([trees[t][1] for t in teams])
    return sorted((str(x[2]), x[1], trees[t][1], root, digest(*siblings(trees[t][0], i), *siblings(over, k))) for k, t in enumerate(teams) for i, x in enumerate(leaves[t]))


@pytest.fixture(scope="module")
def rows():
    # One group of over 256 rows, groups of 1, 16, 17 and 33, and twenty of two.
    sizes = {"large": 300, None: 1, "": 16, "é": 17, "z": 33} | {f"t{k}": 2 for k in range(20)}
    out, n = [], 0
    for team, size in sizes.items():
        for _ in range(size):
            n += 7
            out.append((n * 31 % 100_003, team, [None, "", "Some Text", f"é {n}"][n % 4], "clash", 1))
    return out


def test_proofs_match_a_direct_computation(spark, rows):
    odd = rows + [rows[0], rows[0], (None, "large", "no id", "", 0)]
    table = spark.createDataFrame(odd, SCHEMA)
    got = verify_copy(build_manifest(table, "id", "team", COLUMNS), table).collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(odd)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_missing_rows_are_found(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    changed, gone = {rows[5][0], rows[310][0]}, rows[7][0]
    copy = table.where(F.col("id") != gone).withColumn("text", F.when(F.col("id").isin(*changed), "other").otherwise(F.col("text")))
    got = verify_copy(build_manifest(table, "id", "team", COLUMNS), copy).where("not verified").collect()
    assert {r.id for r in got} == changed | {gone}
    assert all((r.folded_root is None) == (r.id == gone) for r in got)


@pytest.mark.parametrize("number", [0, 1])
def test_smallest_tables(spark, number):
    rows = [(1, None, "only", "", 0)][:number]
    table = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(table, "id", "team", COLUMNS)
    assert manifest.root == (leaf(rows[0]) if rows else None)
    assert [(r.root, r.proof_sha256, r.verified) for r in verify_copy(manifest, table).collect()] == [(manifest.root, digest(), True)][:number]
