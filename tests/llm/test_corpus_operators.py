"""Corpus operators that compare documents with each other.  All texts here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm import brute
from spendlens.llm import line_dedup, similar_documents
from spendlens.llm.components import components


def test_components(spark):
    r = random.Random(1)
    pairs = [(r.randint(0, 300), r.randint(0, 300)) for _ in range(160)] + [(k, k + 1) for k in range(1000, 1100)]
    root = {x: x for p in pairs for x in p if p[0] != p[1]}
    for _ in range(len(root)):
        before = dict(root)
        for a, b in pairs:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    got = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == root and len(got) == len(root)


def test_similar_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "BLOCK_NODES", 20)
    r = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, " ".join(r.choices("ab", k=2)) + " " + " ".join(letters[: r.randint(3, 26)]) + r.choice(["", " x", " y z"])) for i in range(250)]
    base = [r.choice(letters) + str(k) for k in range(200)]
    for i in range(250, 330):
        words = list(base)
        for _ in range(r.randint(0, 9)):
            words[r.randrange(200)] = "new" + str(r.random())
        rows.append((i, " ".join(words)))
    rows += [(400, None), (401, ""), (402, "One"), (403, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("root", F.lit("clash"))
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_documents.similar_groups(docs).collect()}
    assert got == brute.similar(rows)
    assert similar_documents.keep_one_of_each(docs).count() == len({c for _, c in got.values()})


def test_texts_stay_where_they_are_to_drop_few(spark, tmp_path):
    texts = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(4000)]
    rows = [*enumerate(texts), (5000, texts[7]), (None, texts[8]), (9, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        kept = similar_documents.keep_one_of_each(spark.read.parquet(str(tmp_path / "docs")))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The second row with id 9 stays with the first, which is kept.
    assert sorted(x.doc_id for x in kept.where("doc_id is not null").collect()) == sorted([*range(4000), 9])
    assert kept.where("doc_id is null").count() == 1


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_at_the_threshold_share_a_key(percent):
    r = np.random.default_rng(3)
    bounds = similar_documents.classes(1 << 12, percent)
    for size in r.integers(1, 1500, 2000).tolist():
        a = np.unique(r.integers(0, 2**64, size, dtype=np.uint64))
        gone = int(r.integers(0, size * (100 - percent) // 100 + 1))
        more = (100 * (size - gone) - percent * size) // percent
        b = np.unique(np.append(r.permutation(a)[gone:], r.integers(0, 2**64, more, dtype=np.uint64)))
        assert len(np.intersect1d(*(similar_documents.set_keys(x, bounds, percent) for x in (a, b))))


def test_pipeline_drops_near_copies_from_80_percent_of_five_words(spark):
    words = [f"w{i}" for i in range(50)]
    near, far = [*words[:25], "new", *words[26:]], [*words[:20], "new", *words[21:30], "other", *words[31:]]
    # 41 of 51 runs of five words are shared with the near copy, 36 of 56 with the other.
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, near, far))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [0, 2]


def test_similar_groups_of_an_empty_table(spark):
    assert similar_documents.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_passages_go_and_the_first_copy_stays(spark):
    passage = "\n".join(" ".join(f"w{k}{i}" for i in range(15)) for k in range(4))
    rows = [
        (1, f"intro one\n{passage}\nend one"), (2, f"intro two\n{passage}"), (3, passage), (4, "short\nshort"), (5, None), (6, ""),
        (3, passage), (None, f"{passage}\nlast"),
    ]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").withColumn("name", F.lit(1))).collect()
    texts = sorted((str(x.doc_id), x.text, x.lines_removed) for x in got if x.text is not None)
    # A missing doc_id comes before all others, so its copy is the first.
    assert texts == sorted([
        ("1", "intro one\nend one", 4), ("2", "intro two", 4), ("3", "", 4), ("3", "", 4), ("4", "short\nshort", 0), ("6", "", 0), ("None", f"{passage}\nlast", 0),
    ])
    assert len(got) == len(rows)


def test_repeated_passages_go_to_their_last_line(spark):
    passage = "\n".join(" ".join(f"w{k}{i}" for i in range(n)) for k, n in enumerate((40, 30, 5)))
    docs = spark.createDataFrame([(1, f"{passage}\nend one"), (2, f"start\n{passage}\nend two"), (3, passage)], "doc_id long, text string")
    got = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(x.text, x.lines_removed) for x in got] == [(f"{passage}\nend one", 0), ("start\nend two", 3), ("", 3)]


def test_repeated_lines_match_brute_force(spark):
    r = random.Random(4)
    lines = ["a", " " * 60 + "}", "c  c\tc c", "\t\td d d d d d d ", "e e e e e e e e e e e"]
    texts = [r.choices(lines, k=r.randint(1, 14)) for _ in range(40)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), 12)
    assert {x.doc_id: x.text for x in got.collect()} == {i: "\n".join(t) for i, t in enumerate(brute.without_repeated_lines(texts, 12))}


def test_indented_lines_that_many_documents_share_stay(spark):
    rows = [(i, f"only in {i}\n{' ' * 60}}}\n\t \t") for i in range(3)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == rows
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_line_dedup_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = line_dedup.remove_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_pipeline_over_a_small_corpus(spark, tmp_path):
    r = random.Random(9)
    prose = lambda n: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))
    item, good, shared = prose(30), [prose(60) for _ in range(6)], prose(60)
    texts = good + [None, "", "too short", good[0], f"{prose(40)} {item} {prose(10)}", f"{prose(50)}\n{shared}", f"{prose(50)}\n{shared}", "again and " * 200]
    rows = [(i, t, None if i == 1 else "en", "src", None if t is None else len(t)) for i, t in enumerate(texts)] + [(2, good[2], "en", "src", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    # Copies, junk and the benchmark passage are gone; the later copy of a shared line is, too.
    assert set(packed.doc_id) == {0, 1, 2, 3, 4, 5, 11, 12}
    ids, whole = packed.groupby("doc_id")["length"].sum(), packed.groupby("doc_id")["doc_tokens"].first()
    # The document that the table holds twice is packed twice.
    assert (ids == whole * [2 if i == 2 else 1 for i in ids.index]).all() and ids[12] < 0.6 * ids[11]
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], schema).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
