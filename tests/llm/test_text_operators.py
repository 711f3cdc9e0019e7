"""Corpus operators that look at one text at a time.  All texts here are made up for the tests."""

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm import brute
from spendlens.llm import co_training, contamination, licenses, main_text, packing, quality_rules, tokens, url_filter
from spendlens.llm import words as W

ODD_PARTS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "a", "B", "é", "é", "'s", "'", "ll", ".", "!!", "23", "<|endoftext|>", "漢", "🙂", "\r\n", "Σ", "≠"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n, seed=1):
    r = random.Random(seed)
    return ["".join(r.choices(ODD_PARTS, k=r.randint(0, 25))) for _ in range(n)] + [None, "", "word " * 400_000]


def test_words_match_patterns():
    texts = odd_texts(300)
    for block in W.blocks(pa.array(texts), W.ASCII_LOWER, W.ALNUM, max_bytes=50):
        for r in range(block.rows):
            at = block.row == r
            got = [block.data[s:e].tobytes().decode() for s, e in zip(block.starts[at], block.ends[at])]
            assert got == brute.alnum_words(texts[block.first + r])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(name):
    from tokenizers import Tokenizer

    texts = odd_texts(3000)
    model = Tokenizer.from_file(tokenizer_path(name))
    want = [model.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in tokens.token_ids(pa.array(texts), tokens.Encoder(tokenizer_path(name)))] == want
    assert tokens.count_tokens(pa.array(texts), tokens.Encoder(tokenizer_path(name))).tolist() == [len(x) for x in want]


def test_token_ids_stay_right_when_known_pieces_are_dropped(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "KNOWN_PIECES", 5)
    monkeypatch.setattr(W, "BLOCK_BYTES", 60)
    path = tokenizer_path("word_bpe_49k.json")
    texts = [f"the same words and number{k} other{k * k} things" for k in range(40)]
    model = Tokenizer.from_file(path)
    want = [model.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in tokens.token_ids(pa.array(texts), tokens.Encoder(path))] == want


def test_sentencepiece_counts():
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["Some plain text.", "", None, "two  spaces"]
    assert tokens.count_tokens(pa.array(texts), tokens.Encoder(path)).tolist() == [len(model.encode(t or "")) for t in texts]


def test_token_counts_replace_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "héllo", "x"), (1, "héllo", "x"), (None, None, None)], "doc_id long, text string, n_tokens string")
    got = tokens.with_token_counts(docs, tokenizer_path("byte_bpe_50k.json"), 1).collect()
    assert [(r.n_bytes, r.over_limit) for r in got] == [(6, True), (6, True), (0, False)]
    assert tokens.with_token_counts(docs.where("false"), tokenizer_path("byte_bpe_50k.json"), 1).count() == 0


def test_packing_places_every_id_once(spark, odd):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text")
    pieces = packing.pack_documents(docs, path).withColumn("crc", F.crc32("token_ids")).toPandas()
    model = Tokenizer.from_file(path)
    by_document = dict(list(pieces.sort_values("start").groupby("doc_id")))
    for doc_id, text in docs.collect():
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = by_document.pop(doc_id)
        assert b"".join(own.token_ids) == ids.tobytes() and set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == np.append(0, own.length.cumsum())[:-1].tolist()
        assert own.crc.tolist() == [zlib.crc32(x) for x in own.token_ids]
    assert not by_document
    lengths = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.append(0, own.length.cumsum())[:-1].tolist()
        lengths.append(int(own.length.sum()))
    padding = sum(0 if n & (n - 1) == 0 else 4096 - n for n in lengths)
    assert max(lengths) <= 4096 and padding < 0.02 * sum(lengths)


def test_best_cuts_cost_no_more_than_any_others():
    r = random.Random(3)
    for _ in range(50):
        positions = np.array([0, *sorted(r.sample(range(1, 60), 12))])
        if np.diff(positions).max() > 16:
            continue
        penalties = np.array([0.0] + [float(r.choice((0, 4, 9))) for _ in range(12)])
        cuts, end = packing.best_cuts(positions, penalties, 16)
        cost = {0: 0.0}
        for j in range(1, 13):
            cost[j] = penalties[j] + min(cost[i] + 16 - (positions[j] - positions[i]) for i in range(j) if positions[j] - positions[i] <= 16)
        own = sum(penalties[np.searchsorted(positions, c)] for c in cuts) + 16 * len(cuts) - end
        assert own == pytest.approx(cost[int(np.searchsorted(positions, end))])


@pytest.mark.parametrize("block_windows", [2_000_000, 5])
def test_contamination_matches_brute_force(spark, monkeypatch, block_windows):
    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", block_windows)
    r = random.Random(5)
    text = lambda n: " ".join(r.choices(["Ab", "b,", "c", "d-e"], k=n))
    items = [(f"i{k}", text(r.randint(2, 9))) for k in range(8)] + [("none", None), ("marks", "..."), (None, "Ab b c d")]
    docs = [(k, text(r.randint(0, 40))) for k in range(60)] + [(60, None), (None, "x"), (3, "x")]
    got = contamination.contamination_report(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), 4).collect()
    windows = {}
    for item, t in items:
        w = brute.alnum_words(t)
        for i in range(len(w) - min(4, len(w)) + 1 if w and item else 0):
            windows.setdefault(tuple(w[i : i + 4]), set()).add(item)
    want = []
    for doc_id, t in docs:
        w, hit, found = brute.alnum_words(t), set(), set()
        for known, names in windows.items():
            for i in range(len(w) - len(known) + 1):
                if tuple(w[i : i + len(known)]) == known:
                    hit |= set(range(i, i + len(known)))
                    found |= names
        want.append((doc_id, len(w), len(hit), len(found), bool(hit)))
    key = lambda x: str(x)
    assert sorted([(x.doc_id, x.n_words, x.n_hit, x.n_items, x.contaminated) for x in got], key=key) == sorted(want, key=key)


def test_quality_counts_match_brute_force():
    r = random.Random(2)
    parts = ["a ", "b ", "a\n", "é ", "# ", "\n", "a b c d e f g h i j ", "\r\n"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(300)] + [None, "", "x\nx"]
    got = np.column_stack([np.concatenate(c) for c in zip(*quality_rules.count_batch(pa.array(texts)))]).tolist()
    for text, row in zip(texts, got, strict=True):
        words, seen, again = brute.spaced_words(text), set(), 0
        for line in (text or "").split("\n"):
            if brute.spaced_words(line):
                again += line in seen
                seen.add(line)
        assert row == [len(words), sum(map(len, words)), (text or "").count("#"), again, *brute.repeats(text)]


def test_licenses(spark):
    docs = [(1, "Released under the MIT License."), (2, "licensd under teh apache license, version 2.0"), (3, None), (4, "CC BY-NC cc by nc"), (5, "nothing")]
    got = {r.doc_id: r for r in licenses.license_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].labels, got[1].score) == (1, 1, "mit", 1.0)
    assert (got[2].n_base, got[2].base_labels) == (1, "apache-2")
    assert (got[3].n_words, got[3].first_word, got[3].labels, got[3].score) == (0, None, "", 0.0)
    assert (got[4].n_base, got[4].last_word) == (2, 3) and got[5].score == 0.0


def test_wrapped_and_indented_licenses(spark):
    notice = "GNU General Public License,\n        version 3"
    texts = [f"é  \n\n {notice}  or later", "Mozilla   Public\r\n\t  License,   version    2.0", "  ", "漢 GNU Lesser General Public License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.licenses.matches for r in licenses.with_licenses(docs).orderBy("doc_id").collect()]
    assert [[(m.label, m.edits) for m in row] for row in got] == [[("gpl-3", 0)], [("mpl-2", 0)], [], [("lgpl", 0)]]
    assert [texts[i][got[i][0].start : got[i][0].end] for i in (0, 1, 3)] == [notice, texts[1], texts[3][2:]]


def notices(text):
    return [(m["label"], m["edits"]) for m in licenses.notices_in(licenses._FOLD[np.frombuffer(text.encode(), np.uint8)])]


@pytest.mark.parametrize("text", [
    "Licensed under CC BY-ND 4.0", "Licensed under CC BY-NC-SA 4.0", "Licensed under the Apache License, Version 1.1", "GNU General Public License, version 1",
    "GNU General Public License, version 2.1", "Mozilla Public License, version 1.1", "released under the MPL license", "Creative Commons Attribution-NoDerivatives", "GPL",
])
def test_other_versions_and_variants_get_no_label(text):
    assert notices(text) == notices(f"{text}.") == []


def test_misspelt_and_neighbouring_licenses():
    assert notices("Licensd under the Apach License, Version 2.0") == [("apache-2", 2)]
    assert notices("GNU Genral Public License verson 3.0.") == [("gpl-3", 2)]
    assert notices("licensed under cc by-sa 4.0, licensed under cc by-nc 4.0") == [("cc-by-sa", 0), ("cc-by-nc", 0)]
    assert notices("Mozila Public License, version 2.0 Mozilla Public License, version 2.0 " * 3) == [("mpl-2", 1), ("mpl-2", 0)] * 3


def test_pieces_find_what_a_search_of_the_whole_text_finds():
    r = random.Random(7)
    for _ in range(300):
        notice, _, label = r.choice(licenses.NOTICES)
        tail = {"mit": " mit license", "apache-2": ", version 2.0", "gpl-2": ", version 2", "gpl-3": " v3", "mpl-2": " 2.0"}.get(label, "")
        tail = tail if "permission" not in notice else ""
        if "licensed under" == notice:
            tail = f" {label.replace('-', ' ', 1)}"
        if "creative" in notice:
            tail = "-noncommercial" if label == "cc-by-nc" else "-sharealike"
        chars = list(notice)
        for _ in range(r.randint(0, len(notice) // licenses.CHARS_PER_EDIT)):
            chars[r.randrange(len(chars))] = r.choice(["", "x", "zz"[:1], "é"])
        text = "some words, " * r.randint(0, 3) + "".join(chars) + tail + r.choice(["", ".", " and more"])
        _, patterns = licenses._searcher()
        k = next(k for k, n in enumerate(licenses.NOTICES) if n[0] == notice and n[2] == label)
        assert patterns[k].search(text) and label in [found for found, _ in notices(text)]


def test_license_table_odd_rows(spark):
    rows = [(1, "licensed under cc by-sa " * 20_000, "x"), (2, "", "x"), (2, "", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    got = {r.doc_id: r for r in licenses.license_report(docs).collect()}
    assert licenses.license_report(docs).count() == 4 and licenses.license_report(docs.limit(0)).count() == 0
    assert (got[1].labels, got[2].labels, got[None].n_words) == ("cc-by-sa", "", 0)


def test_url_rules(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]
    urls = ["http://A.Example.org/en/12?x", "x://b.org/q#r", "http://example.org", "h://com/de/", "h://xcom/de/", "h://spam-farm.net/", "no", None, "h:///x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [
        ("a.example.org", "example.org/en/1", "block"), ("b.org", "org/", "allow"), ("example.org", None, "allow"), ("com", "com/de/", "block"),
        ("xcom", None, "allow"), ("spam-farm.net", None, "block"), ("", None, "allow"), ("", None, "allow"), ("", None, "allow"),
    ]


def test_cascade_is_exact_for_its_universe():
    keys = np.random.default_rng(1).integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    listed, others = keys[:500], keys[500:]
    first = url_filter.Bloom(listed, 0.1)
    cascade = url_filter.Cascade(first, listed, others[first.has(others)])
    assert cascade.has(listed).all() and not cascade.has(others).any()


def test_main_text_of_unseen_layouts():
    trees, right = main_text.trained_trees(), 0
    pages = main_text.layouts(200, seed=99)
    for html, text in zip(pages, main_text.extract(pages, trees), strict=True):
        page = main_text.Page(html)
        everything = "".join(t or " " for _, t in page.runs).split()
        right += text.split() == [w for w in everything if "m" in w]
    assert right >= 170
    assert main_text.extract(["", "only text &amp; no markup"], trees) == ["", "only text & no markup"]


def test_co_training_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = co_training.with_quality(docs, labels.where("doc_id % 3 != 0"))
    right = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").select(F.avg((F.col("good") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right >= 0.93
    assert co_training.with_quality(docs.limit(3), labels.where("false")).where("good").count() == 3


PARAGRAPH = "<p>" + "A plain sentence about harbours, ships and the weather at sea. " * 5 + "</p>"


@pytest.mark.parametrize("page", [
    f"<body>{PARAGRAPH * 8}</body>",
    f"<body><div>{PARAGRAPH * 5}</div></body>",
    f"<table><tr><td><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></td><td>{PARAGRAPH * 8}</td></tr></table>",
])
def test_text_of_pages_without_an_article_element(page):
    (text,) = main_text.extract([page], main_text.trained_trees())
    assert text.count("A plain sentence") == page.count("A plain sentence") and text.endswith("at sea.")


@pytest.mark.parametrize("part", ["<a ", '<a "', "<noscript>", "<head>", "</ul><div>", "<!", "<p x='"])
def test_broken_markup_is_read_in_time_in_proportion_to_its_length(part):
    started = time.process_time()
    main_text.Page(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 10


def test_main_text_keeps_every_row(spark):
    long = f"<article>{PARAGRAPH * 3000}</article>"
    rows = [(1, None, "old"), (1, None, "old"), (2, "", None), (3, "no markup <here", "x"), (4, long, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted((r["page_id"], r["text"][:15], r["n_chars"]) for r in main_text.with_main_text(pages).select("page_id", "text", "n_chars").collect())
    assert found[:4] == [(1, "", 0), (1, "", 0), (2, "", 0), (3, "no markup <here", 15)] and found[4][2] > 900_000
    assert main_text.with_main_text(pages.where("false")).collect() == []


def test_quality_with_odd_rows(spark):
    good, bad = "The harbour was calm, and the ships lay at anchor until noon. " * 4, "$$$ ### &&& ||| " * 9
    rows = [(i, bad if i % 3 == 0 else good, "web", "en", 100, "x") for i in range(90)]
    rows += [(90, None, None, None, None, None), (91, "", "web", "en", 0, "x"), (None, good, "web", "en", 1, "x"), (5, good, "web", "en", 100, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, good string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(60)] + [(1, None), (1, 1), (999, 0)], "doc_id long, quality int")
    scored = co_training.with_quality(docs, labels)
    found = {r["doc_id"]: r["good"] for r in scored.collect()}
    assert scored.count() == len(rows) and all(found[i] == (i % 3 != 0) for i in range(60, 90))
    assert scored.where("quality_score between 0 and 1").count() == len(rows)
    assert co_training.with_quality(docs.where("false"), labels).collect() == []


def test_sums_of_documents_equal_sums_over_rows_at_once():
    r = np.random.default_rng(3)
    x, y, w = r.normal(size=(50, 4)), r.random(50) > 0.5, r.normal(size=5)
    parts = co_training.loss_sums(x[:20], y[:20], w) + co_training.loss_sums(x[20:], y[20:], w)
    assert np.allclose(parts, co_training.loss_sums(x, y, w))
    loss = lambda v: np.logaddexp(0, -(2 * y - 1) * co_training.margin(x, v)).sum() + 0.5 * (v[:-1] ** 2).sum()
    fitted = co_training.fit(x, y, 1.0)
    assert all(loss(fitted) <= loss(fitted + d) for d in 0.01 * r.normal(size=(20, 5)))
