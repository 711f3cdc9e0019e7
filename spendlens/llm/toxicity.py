"""Toxicity by the nearest labelled examples.

A text is the TF-IDF vector of the words that tell toxic from harmless examples.
Examples with the same vector are one item with counts of both labels.  The items
lie in an inverted index whose lists are cut into blocks with the highest weight of
each: blocks that can't beat the neighbours found so far are passed over, so the
nearest items by cosine are exact.  Their votes, weighted by nearness, are turned into
probabilities with examples that were kept out of the index.

Labels are learnt from a sample of bounded size, and each executor holds the index of
it.  Word frequencies are those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import words as W
from spendlens.llm.components import stored

EXAMPLES = 20_000  # labelled documents to learn from; a larger set is sampled by hash
WORDS = (16, 64, 256, 1024)  # vocabulary sizes tried
NEIGHBOURS = 8  # different vectors that vote
BLOCK_ITEMS = 64
REMEMBERED = 100_000  # vectors whose result a task keeps, since most texts share one
EVIDENCE = "array<struct<doc_id: long, similarity: double, toxic_share: double>>"


def text_words(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts as (number of texts, then for each distinct known word of a text: text, place in `terms`, occurrences).

    `terms` are sorted word hashes; with none given, every word is known and its hash takes the place's part.
    """
    for block in W.blocks(texts, W.ASCII_LOWER, W.ALNUM):
        row, word = block.row.astype(np.int64), block.hashes
        if terms is not None:
            place = np.minimum(np.searchsorted(terms, word), max(0, len(terms) - 1))
            known = terms[place] == word if len(terms) else np.zeros(len(word), bool)
            row, word = row[known], place[known]
        order = np.lexsort((word, row))
        row, word = row[order], word[order]
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1]))) if len(row) else np.zeros(0, np.int64)
        yield block.rows, row[first], word[first], np.diff(np.append(first, len(row)))


@dataclass
class Index:
    """Items by falling similarity of their main words, so that a block's maxima are close to its weights."""

    idf: np.ndarray
    items: list[tuple[list[int], list[int]]]  # words and occurrences of each
    toxic: np.ndarray  # examples of either label per item
    harmless: np.ndarray
    example: np.ndarray  # one document of each item
    slope: float = 1.0  # from votes to probabilities
    shift: float = 0.0
    _cache: dict[bytes, tuple[float, list]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        vectors = [self.vector(np.array(t, np.int64), np.array(n, np.int64)) for t, n in self.items]
        main = [tuple(t[np.argsort(-v, kind="stable")].tolist()) for (t, v) in ((np.array(i[0], np.int64), v) for i, v in zip(self.items, vectors, strict=True))]
        order = sorted(range(len(main)), key=main.__getitem__)
        self.toxic, self.harmless, self.example = self.toxic[order], self.harmless[order], self.example[order]
        sizes = [len(vectors[i]) for i in order]
        term = np.concatenate([np.zeros(0, np.int64), *(np.array(self.items[i][0], np.int64) for i in order)])
        weight = np.concatenate([np.zeros(0), *(vectors[i] for i in order)])
        item = np.repeat(np.arange(len(order)), sizes)
        by_term = np.lexsort((item, term))
        self.item, self.weight, term = item[by_term], weight[by_term], term[by_term]
        block = self.item // BLOCK_ITEMS
        start = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1]))) if len(term) else np.zeros(0, np.int64)
        self.start, self.end = start, np.append(start[1:], len(term))
        self.block, self.highest = block[start], np.maximum.reduceat(self.weight, start) if len(start) else np.zeros(0)
        self.list_at = np.searchsorted(term[start], np.arange(len(self.idf) + 1))
        # Texts without any known word are compared with examples without any.
        self.wordless = next((k for k, i in enumerate(order) if not sizes[k]), None)
        self.items = []

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        v = self.idf[terms] * (1 + np.log(counts))
        return v / max(np.sqrt((v * v).sum()), 1e-300)

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most similar items and their cosines, best first; all tied with the last one are included."""
        if not len(terms):
            return (np.array([self.wordless]), np.ones(1)) if self.wordless is not None else (np.zeros(0, np.int64), np.zeros(0))
        q = self.vector(terms, counts)
        lists = np.concatenate([np.arange(self.list_at[t], self.list_at[t + 1]) for t in terms])
        weights = np.repeat(q, self.list_at[terms + 1] - self.list_at[terms])
        blocks, at = np.unique(self.block[lists], return_inverse=True)
        bound = np.bincount(at, weights * self.highest[lists], len(blocks))
        best = np.argsort(-bound, kind="stable")
        rank = np.empty(len(best), np.int64)
        rank[best] = np.arange(len(best))
        turn = rank[at]
        found, near = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 4
        while done < len(best):
            if len(near) >= NEIGHBOURS and near[NEIGHBOURS - 1] > bound[best[done]] + 1e-9:
                break
            now = np.flatnonzero((turn >= done) & (turn < done + step))
            length = self.end[lists[now]] - self.start[lists[now]]
            posting = np.repeat(self.start[lists[now]] - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
            items, place = np.unique(self.item[posting], return_inverse=True)
            cosine = np.bincount(place, np.repeat(weights[now], length) * self.weight[posting], len(items))
            found, near = np.append(found, items), np.append(near, cosine)
            order = np.lexsort((found, -near))
            found, near = found[order], near[order]
            if len(near) > NEIGHBOURS:
                tied = np.searchsorted(-near, -near[NEIGHBOURS - 1] + 1e-9, side="right")
                found, near = found[:tied], near[:tied]
            done, step = done + step, step * 2
        return found, near

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """The log odds that the neighbours speak for, and the three nearest as evidence."""
        toxic, harmless = self.toxic.sum(), self.harmless.sum()
        share = (toxic + 0.5) / (toxic + harmless + 1)
        found, near = self.nearest(terms, counts)
        # One for an equal example, nothing for one at a right angle.
        weight = 0.05 * near**2 / (1.05 - np.minimum(near, 1))
        for_it, against = (weight * self.toxic[found]).sum() + share, (weight * self.harmless[found]).sum() + 1 - share
        evidence = [
            {"doc_id": int(self.example[i]), "similarity": float(min(s, 1)), "toxic_share": float(self.toxic[i] / (self.toxic[i] + self.harmless[i]))}
            for i, s in zip(found[:3], near[:3], strict=True)
        ]
        return float(np.log(for_it / against)), evidence

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """The probability of being toxic, with evidence."""
        key = np.append(terms, counts).tobytes()
        known = self._cache.get(key)
        if known is None:
            if len(self._cache) >= REMEMBERED:
                self._cache.clear()
            vote, evidence = self.vote(terms, counts)
            known = self._cache[key] = (float(1 / (1 + np.exp(-np.clip(self.slope * vote + self.shift, -30, 30)))), evidence)
        return known

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray, harmless: np.ndarray) -> float:
        """Fits slope and shift by logistic regression, and gives the loss per example."""
        x = np.column_stack([votes, np.ones(len(votes))])
        n, total = toxic + harmless, max(1.0, (toxic + harmless).sum())
        fit = np.array([1.0, 0.0])
        # A weak pull towards taking votes as they are keeps the fit finite when votes separate the labels.
        pull = np.array([0.5, 0.5])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            slope = x.T @ (toxic - n * p) - pull * (fit - [1.0, 0.0])
            curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(pull)
            step = np.linalg.solve(curve, slope)
            fit = fit + np.clip(step, -1, 1)
            if np.abs(step).max() < 1e-9:
                break
        self.slope, self.shift = max(float(fit[0]), 1e-3), float(fit[1])
        p = np.clip(1 / (1 + np.exp(-np.clip(self.slope * votes + self.shift, -30, 30))), 1e-6, 1 - 1e-6)
        return float(-(toxic * np.log(p) + harmless * np.log(1 - p)).sum() / total)


def fold(doc_id: Column) -> Column:
    """One of five parts of the documents, by their id."""
    return F.crc32(doc_id.cast("string")) % 5


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and toxic of at most about EXAMPLES labelled documents outside the first part."""
    told = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != 0))
    told = told.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, EXAMPLES / max(1, told.count()))
    chosen = told.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # Bounded by EXAMPLES: a few hundred KB.
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity")


def _telling_words(examples: DataFrame, most: int) -> np.ndarray:
    """Hashes of the words whose presence depends most on the label (chi-squared), the most telling first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, at = batch.column(1).to_numpy(zero_copy_only=False), 0
            for rows, row, word, _ in text_words(batch.column(0), None):
                words, place = np.unique(word, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(np.bincount(place, minlength=len(words))), pa.array(np.bincount(place, toxic[at + row], len(words)).astype(np.int64))],
                    ["word", "n", "toxic"],
                )
                at += rows

    total = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total["toxic"] or total["toxic"] == total["n"]:
        return np.zeros(0, np.uint64)
    share = total["toxic"] / total["n"]
    n, toxic = F.col("n"), F.col("toxic")
    by_word = examples.select("text", F.col("toxic").cast("long")).mapInArrow(count, "word long, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    apart = F.pow(toxic - n * share, 2) / (n * share * (1 - share) * (1 - n / (total["n"] + 1)))
    best = by_word.where("n >= 3").orderBy(apart.desc(), "word").limit(most).toPandas()
    return best["word"].to_numpy().astype(np.int64).view(np.uint64)


def _document_frequency(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word occurs, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for rows, _, word, _ in text_words(batch.column(0), terms):
                found[:-1] += np.bincount(word, minlength=len(terms))
                found[-1] += rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "n"])

    sums = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas().sort_values("place")["n"].to_numpy()
    return (sums[:-1], int(sums[-1])) if len(sums) else (np.zeros(len(terms), np.int64), 0)


def _vectors(examples: DataFrame, terms: np.ndarray) -> DataFrame:
    """Different word vectors among the examples: terms, counts, examples of either label and one document, for calibration or the index."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows, row, word, n in text_words(batch.column(0), terms):
                offsets = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (word, n)]
                yield pa.RecordBatch.from_arrays([*lists, *(batch.column(k).slice(at, rows) for k in (1, 2, 3))], ["terms", "counts", "toxic", "doc_id", "held"])
                at += rows

    rows = examples.select("text", F.col("toxic").cast("long"), F.col("doc_id").cast("long"), (fold(F.col("doc_id")) == 1).alias("held"))
    found = rows.mapInArrow(find, "terms array<long>, counts array<long>, toxic long, doc_id long, held boolean")
    return found.groupBy("held", "terms", "counts").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("harmless"), F.min("doc_id").alias("doc_id"))


def fit_index(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Index] | None:
    """Sorted word hashes and the index over them; None without labelled documents.

    Tries several vocabulary sizes and keeps the one whose probabilities fit the held-out examples best.
    """
    examples = _examples(docs, labels)
    telling = _telling_words(examples, max(WORDS))
    terms = np.sort(telling)
    rank = np.empty(len(terms), np.int64)
    rank[np.searchsorted(terms, telling)] = np.arange(len(terms))
    frequency, total = _document_frequency(docs, terms)
    idf = np.log((total + 1) / (frequency + 1)) + 1
    vectors = _vectors(examples, terms).toPandas()
    if not len(vectors):
        return None
    best = None
    for size in WORDS:
        kept = rank < size
        place = np.cumsum(kept) - 1
        merged: dict[tuple, list[int]] = {}
        for v in vectors.sort_values("doc_id").itertuples():
            t, n = np.asarray(v.terms, np.int64), np.asarray(v.counts, np.int64)
            group = merged.setdefault((v.held, tuple(place[t[kept[t]]].tolist()), tuple(n[kept[t]].tolist())), [0, 0, v.doc_id])
            group[0] += v.toxic
            group[1] += v.harmless
        sides = [[(k[1:], g) for k, g in merged.items() if k[0] == held] for held in (False, True)]
        shown, held = (s or sides[1 - i] for i, s in enumerate(sides))
        index = Index(idf[kept], [(list(t), list(n)) for (t, n), _ in shown], *(np.array([g[k] for _, g in shown]) for k in range(3)))
        votes = np.array([index.vote(np.array(t, np.int64), np.array(n, np.int64))[0] for (t, n), _ in held])
        loss = index.calibrate(votes, *(np.array([g[k] for _, g in held], float) for k in range(2)))
        if best is None or loss < best[0] - 1e-4:
            best = loss, terms[kept], index
        if size >= len(terms):
            break
    return best[1:]


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with score (0 to 1), predicted (1 from 0.5), held_out and evidence.

    `labels` has doc_id and toxic (0, 1 or null; if a document has several, 1 wins).
    Documents with held_out true are those whose labels are never used.  `evidence`
    lists the three nearest kinds of examples: one document of each, its similarity and
    how many of the kind are toxic.  Null and empty texts are compared with examples
    that lack telling words, like all texts without any.  Without labelled documents
    every score is 0.  Rows are kept as they are; existing columns of these names are
    replaced.
    """
    fitted = fit_index(docs, labels)
    kept = docs.drop("score", "evidence", "predicted", "held_out")
    if fitted is None:
        scored = kept.withColumns({"score": F.lit(0.0), "evidence": F.array().cast(EVIDENCE)})
    else:
        shared = docs.sparkSession.sparkContext.broadcast(fitted)

        @F.arrow_udf(f"struct<score: double, evidence: {EVIDENCE}>")
        def judge(texts: pa.Array) -> pa.Array:
            terms, index = shared.value
            out = []
            for rows, row, word, n in text_words(texts, terms):
                bounds = np.searchsorted(row, np.arange(rows + 1)).tolist()
                out += [index.score(word[a:b], n[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic_share", pa.float64())]))
            return pa.StructArray.from_arrays([pa.array([s for s, _ in out], pa.float64()), pa.array([e for _, e in out], evidence)], ["score", "evidence"])

        scored = kept.withColumn("__judged", judge("text")).select(*kept.columns, "__judged.*")
    return scored.withColumns({"predicted": (F.col("score") >= 0.5).cast("int"), "held_out": fold(F.col("doc_id")) == 0})
