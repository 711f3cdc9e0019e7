"""Licence notices in documents: exact phrases, and short notices with a few edits.

A notice that occurs with at most k edits contains one of k + 1 pieces of it
unchanged.  One automaton finds every piece of every notice; only around a piece
does the regex library look for the whole notice with bounded errors.  Versions and
variants, which tell one licence from another, must be exact.  Runs of white
space count as one space there, so wrapped and indented notices need no edits.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from spendlens.llm import words as W

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _version(number: int) -> str:
    """Pattern of `, version 2.0` and the like for this number and no other."""
    return rf"[ ,(]*(?:(?:version){{e<=1}}|v\.?)? ?(?<![\d.]){number}(?:\.0)?(?!\.?\d)"


# Short notices in lower case with single spaces: a part that may hold edits, the
# pattern that must follow it, and the label.  What tells licences apart is in the pattern.
NOTICES = [
    ("released under the", " mit licen[cs]e", "mit"),
    ("permission is hereby granted, free of charge, to any person obtaining a copy", "", "mit"),
    ("licensed under the apache license", _version(2), "apache-2"),
    ("licensed under", r" cc by-nc(?![-\w])", "cc-by-nc"),
    ("licensed under", r" cc by-sa(?![-\w])", "cc-by-sa"),
    ("creative commons attribution", r"[- ](?:noncommercial){e<=1}(?![-\w])", "cc-by-nc"),
    ("creative commons attribution", r"[- ](?:sharealike){e<=1}(?![-\w])", "cc-by-sa"),
    ("gnu general public license", _version(2), "gpl-2"),
    ("gnu general public license", _version(3), "gpl-3"),
    ("gnu lesser general public license", "", "lgpl"),
    ("gnu affero general public license", "", "agpl"),
    ("mozilla public license", _version(2), "mpl-2"),
    ("redistribution and use in source and binary forms, with or without modification", "", "bsd"),
]
CHARS_PER_EDIT = 12  # one edit is allowed for so many characters of a notice
PATTERN_CHARS = 24  # room for what follows the part with edits

_FOLD = np.where(W.ASCII_LOWER < 33, 32, W.ASCII_LOWER).astype(np.uint8)
_MATCH = StructType([StructField("label", StringType()), *(StructField(n, LongType()) for n in ("start", "end", "edits", "length"))])
FOUND = StructType([
    StructField("n_words", LongType()), StructField("starts", ArrayType(LongType())),
    StructField("base_labels", ArrayType(StringType())), StructField("matches", ArrayType(_MATCH)),
])


def pieces(notice: str, edits: int) -> list[tuple[int, str]]:
    """edits + 1 adjoining pieces of a notice, with their positions in it."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@cache
def _searcher():
    """The automaton of all pieces, and each notice's pattern."""
    import ahocorasick
    import regex

    seeds: dict[str, list[tuple[int, int, int]]] = {}
    patterns = []
    for k, (notice, follows, _) in enumerate(NOTICES):
        edits = len(notice) // CHARS_PER_EDIT
        patterns.append(regex.compile(f"(?:{regex.escape(notice, special_only=True)}){{e<={edits}}}{follows}", regex.BESTMATCH))
        for at, piece in pieces(notice, edits):
            seeds.setdefault(piece, []).append((k, at, edits))
    automaton = ahocorasick.Automaton()
    for piece, uses in seeds.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()
    return automaton, patterns


def best_apart(found: list[dict]) -> list[dict]:
    """The matches that overlap no better one: fewer edits first, then longer and earlier ones."""
    starts: list[int] = []
    kept: list[dict] = []
    for m in sorted(found, key=lambda m: (m["edits"], -m["length"], m["start"], m["label"])):
        i = bisect_left(starts, m["end"])
        if not i or kept[i - 1]["end"] <= m["start"]:
            starts.insert(i, m["start"])
            kept.insert(i, m)
    return kept


def notices_in(folded: np.ndarray) -> list[dict]:
    """The notices in the bytes of a folded text, in order, with their spans in characters and numbers of edits.

    Where several match the same place, the one with the fewest edits counts.
    """
    automaton, patterns = _searcher()
    kept_bytes = np.append(True, (folded[1:] != 32) | (folded[:-1] != 32))[: len(folded)]
    text = folded[kept_bytes].tobytes().decode("utf-8", "replace")
    found = []
    searched = [0] * len(NOTICES)  # the end of each notice's last match
    for end, (length, uses) in automaton.iter(text):
        for k, at, edits in uses:
            start = end + 1 - length - at
            if end < searched[k]:
                continue
            notice, _, label = NOTICES[k]
            m = patterns[k].search(text, max(0, start - edits), start + len(notice) + edits + PATTERN_CHARS)
            if m:
                searched[k] = m.end()
                found.append({"label": label, "start": m.start(), "end": m.end(), "edits": sum(m.fuzzy_counts), "length": len(notice)})
    kept = best_apart(found)
    if kept and len(text) < len(folded):
        # Where the characters of `text` are among all; each has one byte that doesn't continue another.
        places = np.flatnonzero(kept_bytes[(folded & 0xC0) != 0x80])
        for m in kept:
            m["start"], m["end"] = int(places[m["start"]]), int(places[m["end"] - 1]) + 1
    return kept


@cache
def _phrase_hashes() -> list[tuple[int, int, str]]:
    out = []
    for phrase, label in PHRASES.items():
        block = next(W.blocks(pa.array([phrase]), W.ASCII_LOWER, W.ALNUM))
        out.append((len(block.starts), int(W.windows(block.hashes, len(block.starts))[0]), label))
    return out


@F.arrow_udf(FOUND)
def find_licenses(texts: pa.Array) -> pa.Array:
    rows = []
    for block in W.blocks(texts, _FOLD, W.ALNUM):
        first_word = block.word_offsets
        counts = np.diff(first_word)
        own = [{"n_words": int(n), "starts": [], "base_labels": set(), "matches": []} for n in counts]
        for size, known, label in _phrase_hashes():
            hashes = W.windows(block.hashes, size)
            for i in np.flatnonzero((hashes == np.uint64(known)) & W.window_rows(block.row, size)).tolist():
                r = int(block.row[i])
                own[r]["starts"].append(i - int(first_word[r]))
                own[r]["base_labels"].add(label)
        for r, row in enumerate(own):
            row["base_labels"] = sorted(row["base_labels"])
            row["matches"] = notices_in(block.data[block.offsets[r] : block.offsets[r + 1]])
        rows += own
    return pa.array(rows, _FOUND)


_FOUND = pa.struct([
    ("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("base_labels", pa.list_(pa.string())),
    ("matches", pa.list_(pa.struct([("label", pa.string()), *((n, pa.int64()) for n in ("start", "end", "edits", "length"))]))),
])


def with_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with a `licenses` column: n_words, phrase starts and labels, and the notices with spans and edits.

    Null and empty texts have no words and no notices.  Every row is kept; an
    existing `licenses` column is replaced.
    """
    return docs.withColumn("licenses", find_licenses(F.col(text_col)))


def score(found: Column) -> Column:
    """1 for an exact phrase, else the best notice's share of unedited characters, else 0."""
    best = F.array_max(F.transform(found["matches"], lambda m: 1 - m["edits"] / m["length"]))
    return F.when(F.size(found["starts"]) > 0, 1.0).otherwise(F.coalesce(F.greatest(best, F.lit(0.0)), F.lit(0.0)))


def license_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """For each document: exact phrase places and labels, all labels, and how sure the best one is."""
    found = F.col("licenses")
    labels = F.array_union(found["base_labels"], F.transform(found["matches"], lambda m: m["label"]))
    return with_licenses(docs.select("doc_id", text_col), text_col).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        F.size(found["starts"]).cast("long").alias("n_base"),
        F.array_min(found["starts"]).alias("first_word"),
        F.array_max(found["starts"]).alias("last_word"),
        F.concat_ws(",", found["base_labels"]).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_distinct(labels))).alias("labels"),
        score(found).alias("score"),
    )
