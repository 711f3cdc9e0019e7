"""Nearest labelled examples.  All texts and labels here are made up for the tests; the rude words are nonsense."""

import random

import numpy as np

from spendlens.llm import toxicity

RUDE = ["blorgh", "snarfle", "grumph", "wozzle"]


def corpus(n, seed=1):
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefghij", k=4)) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        text = r.choices(words, k=r.randint(5, 80))
        toxic = int(r.random() < 0.2)
        for _ in range(toxic * r.randint(1, 3)):
            text.insert(r.randrange(len(text)), r.choice(RUDE).title())
        docs.append((i, " ".join(text), "clash"))
        labels.append((i, toxic))
    return docs, labels


def test_blocks_passed_over_hold_no_nearer_example(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_ITEMS", 4)
    r = np.random.default_rng(4)
    idf = r.uniform(1, 6, 40)
    items = [(np.sort(r.choice(40, r.integers(1, 9), replace=False)).tolist(), None) for _ in range(500)]
    items = [(t, r.integers(1, 4, len(t)).tolist()) for t, _ in items]
    index = toxicity.Index(idf, list(items), np.ones(500, int), np.ones(500, int), np.arange(500))
    dense = np.zeros((500, 40))
    for i, (t, n) in enumerate(items):
        dense[i, t] = index.vector(np.array(t), np.array(n))
    for _ in range(200):
        terms = np.sort(r.choice(40, r.integers(1, 6), replace=False))
        q = np.zeros(40)
        q[terms] = index.vector(terms, np.ones(len(terms)))
        cosine = dense @ q
        found, near = index.nearest(terms, np.ones(len(terms), int))
        lowest = np.sort(cosine)[::-1][toxicity.NEIGHBOURS - 1]
        # The index orders items anew; `example` tells which they are.
        assert np.allclose(cosine[index.example[found]], near)
        if lowest > 0:
            assert set(index.example[found].tolist()) == set(np.flatnonzero(cosine >= lowest - 1e-9).tolist())


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus(1500)
    odd = [(5000, None, ""), (5001, "", ""), (5002, "word " * 100_000, ""), docs[0]]
    told = [*labels, (None, 1), (5001, None), (0, labels[0][1])]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, score string")
    rows = toxicity.with_toxicity(frame, spark.createDataFrame(told, "doc_id long, toxic int")).collect()
    assert len(rows) == len(docs) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    truth = dict(labels)
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert 200 < len(held) < 400
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    assert all(r.predicted == 0 for r in rows if r.doc_id >= 5000)
    # Labels of held-out documents have no part in any score.
    turned = [(i, 1 - t) if next(r for r in held[:1]).doc_id == i else (i, t) for i, t in labels]
    again = toxicity.with_toxicity(frame, spark.createDataFrame(turned, "doc_id long, toxic int")).collect()
    assert sorted((r.doc_id, r.score) for r in again) == sorted((r.doc_id, r.score) for r in rows)


def test_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r.score, r.predicted, r.evidence) for r in toxicity.with_toxicity(docs, labels).collect()] == [(0.0, 0, [])]
    assert toxicity.with_toxicity(docs.limit(0), labels).collect() == []
    one_kind = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.with_toxicity(docs, one_kind).collect()] == [0]
