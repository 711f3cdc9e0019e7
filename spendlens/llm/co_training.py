"""Document quality by co-training two views: what a text says, and what is known about it.

Each view has its own classifier.  In every round each labels all documents without
a label, and those it is sure of teach the other: executors add up what they say about
its weights, so only sums of a fixed size leave them.  The views are then calibrated on
labelled rows that neither saw and combined into one score for every document.

At most `labelled` rows with known quality, chosen by a hash of doc_id, are brought
together for the first fit and the calibration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from spendlens.llm import words as W
from spendlens.llm.components import stored

LABELLED_ROWS = 12_000
ROUNDS = 4
SURE = 0.97
RIDGE = 1.0
LONGEST_STEP = 2.0
_ROWS_AT_ONCE = 4096

_WORD_BUCKETS = 256
# Classes of bytes: control, space, line feed, digit, upper, lower, non-ASCII, and some marks of their own.
_CLASS = np.zeros(256, np.int64)
_CLASS[32], _CLASS[10], _CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 1, 2, 3, 4, 5, 6
for _i, _marks in enumerate((b".,;:", b"!?", b"|", b"*#$%&", b"'\"()-", b"<>[]{}=/\\_+~^`@")):
    _CLASS[list(_marks)] = 7 + _i
_CLASSES = 13
SOURCE_BUCKETS, LANGUAGE_BUCKETS, LENGTH_BUCKETS = 64, 16, 24


def content_features(texts: pa.Array) -> np.ndarray:
    """One row a text: shares of hashed words, shares of byte classes, length and variety."""
    out = []
    for block in W.blocks(texts, W.AS_IS, W.NON_SPACE):
        rows = block.rows
        bucket = (block.hashes >> np.uint64(56)).astype(np.int64)
        words = np.bincount(block.row * _WORD_BUCKETS + bucket, minlength=rows * _WORD_BUCKETS).reshape(rows, -1)
        row_of_byte = np.repeat(np.arange(rows) * _CLASSES, np.diff(block.offsets))
        kinds = np.bincount(row_of_byte + _CLASS[block.data], minlength=rows * _CLASSES).reshape(rows, -1)
        n_words, n_bytes = words.sum(axis=1), kinds.sum(axis=1)
        distinct = np.count_nonzero(words, axis=1) / np.maximum(1, np.minimum(n_words, _WORD_BUCKETS))
        shape = np.column_stack([
            np.sqrt(kinds / np.maximum(1, n_bytes)[:, None]), np.log1p(n_words) / 8, n_bytes / np.maximum(1, n_words) / 16, distinct, n_words < 20,
        ])
        out.append(np.column_stack([np.sqrt(words / np.maximum(1, n_words)[:, None]), 2 * shape]).astype(np.float32))
    return np.concatenate(out) if out else np.zeros((0, _WORD_BUCKETS + _CLASSES + 4), np.float32)


def metadata_buckets() -> Column:
    """Source, language and stated length of a document as three bucket numbers."""
    return F.array(
        F.pmod(F.xxhash64("source"), F.lit(SOURCE_BUCKETS)),
        F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_BUCKETS)) + SOURCE_BUCKETS,
        F.least(F.floor(F.log2(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)) + 1)), F.lit(LENGTH_BUCKETS - 1)) + SOURCE_BUCKETS + LANGUAGE_BUCKETS,
    )


def metadata_features(buckets: np.ndarray) -> np.ndarray:
    out = np.zeros((len(buckets), SOURCE_BUCKETS + LANGUAGE_BUCKETS + LENGTH_BUCKETS), np.float32)
    np.put_along_axis(out, buckets, 1, axis=1)
    return out


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def loss_sums(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of rows, then slope and upper half of the curvature of their log loss at `weights`; these add up over rows."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    p = probability(x @ weights)
    curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x
    return np.concatenate([[len(x)], x.T @ (p - labels), curvature[np.triu_indices(len(weights))]])


def newton_step(sums: np.ndarray, weights: np.ndarray, ridge: float) -> np.ndarray:
    """What to take from `weights` to lower the loss; the last weight is the constant, which the ridge spares."""
    d = len(weights)
    penalty = np.full(d, ridge)
    penalty[-1] = 1e-6
    curvature = np.zeros((d, d))
    curvature[np.triu_indices(d)] = sums[d + 1 :]
    return np.linalg.solve(curvature + np.triu(curvature, 1).T + np.diag(penalty), sums[1 : d + 1] + penalty * weights)


def fit(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(features.shape[1] + 1)
    for _ in range(12):
        step = newton_step(loss_sums(features, labels, weights), weights, ridge)
        weights -= step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def margin(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


@dataclass
class Model:
    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray  # weights of the two margins, and a constant

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: probability by content, by metadata, and by both."""
        margins = np.column_stack([margin(content, self.content), margin(metadata, self.metadata)])
        return np.column_stack([probability(margins), probability(margin(margins, self.combined))])


def co_train(views: list[np.ndarray], labels: np.ndarray, teach: Callable[[list[np.ndarray], float], list[np.ndarray]], rounds: int = ROUNDS) -> Model:
    """Both views' classifiers after exchanging labels they are sure of; every fifth labelled row calibrates them.

    `teach` takes both views' weights and the least probability of a sure label, and
    returns for each view the loss sums of all documents that the other is sure of.
    """
    held = np.arange(len(labels)) % 5 == 4
    seen, n = labels[~held], int((~held).sum())
    weights = [fit(v[~held], seen, RIDGE) for v in views]
    # A sure label must be far likelier than the commoner label is anyway.
    sure = max(SURE, 1 - min(seen.mean(), 1 - seen.mean()) / 4)
    for _ in range(rounds):
        for i, taught in enumerate(teach(weights, sure)):
            # However many documents teach, they weigh no more than the labelled rows.
            sums = loss_sums(views[i][~held], seen, weights[i]) + taught * (n / max(n, taught[0]))
            step = newton_step(sums, weights[i], RIDGE)
            weights[i] = weights[i] - step * min(1, LONGEST_STEP / max(1e-9, np.abs(step).max()))
    margins = np.column_stack([margin(v[held], w) for v, w in zip(views, weights, strict=True)])
    combined = fit(margins, labels[held], 0.1) if held.any() else np.array([1.0, 0.0, 0.0])
    return Model(*weights, combined)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def taught_by_documents(pool: DataFrame, weights: list[np.ndarray], sure: float) -> list[np.ndarray]:
    """For each view the loss sums over all rows of `pool` (features of both views) that the other view is sure of."""
    sizes = [1 + len(w) + len(w) * (len(w) + 1) // 2 for w in weights]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            for i in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(i, _ROWS_AT_ONCE)
                views = [_matrix(part.column(0), np.float32), metadata_features(_matrix(part.column(1), np.int64))]
                found = [probability(margin(v, w)) for v, w in zip(views, weights, strict=True)][::-1]
                known = [np.maximum(p, 1 - p) >= sure for p in found]
                total += np.concatenate([loss_sums(v[k], p[k] > 0.5, w) for v, k, p, w in zip(views, known, found, weights, strict=True)])
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "value"])

    sums = pool.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(sum(sizes))
    total[sums["place"].to_numpy(np.int64)] = sums["value"].to_numpy(float)
    return np.split(total, sizes[:1])


@F.arrow_udf(ArrayType(FloatType()))
def _content(texts: pa.Array) -> pa.Array:
    features = content_features(texts)
    offsets = pa.array(np.arange(len(features) + 1, dtype=np.int32) * features.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(features.ravel()))


def labelled_sample(docs: DataFrame, labels: DataFrame, labelled: int) -> DataFrame:
    """doc_id and quality of at most so many documents with known quality, by a hash of doc_id."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(labelled)


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_ROWS) -> Model | None:
    """A model of the labels' quality, or None if the labels don't hold both kinds."""
    sample = F.broadcast(stored(labelled_sample(docs, labels, labelled), "co_training"))
    features = [_content(F.col("text")).alias("c"), metadata_buckets().alias("m")]
    rows = docs.join(sample, "doc_id").select("doc_id", "quality", *features).toArrow().combine_chunks()
    if not rows.num_rows:
        return None
    rows = rows.sort_by("doc_id").combine_chunks()
    quality = rows["quality"].to_numpy().astype(float)
    if len(np.unique(quality)) < 2:
        return None
    views = [_matrix(rows["c"].combine_chunks(), np.float32), metadata_features(_matrix(rows["m"].combine_chunks(), np.int64))]
    pool = stored(docs.join(sample, "doc_id", "left_anti").select(*features), "co_training")
    return co_train(views, quality, lambda weights, sure: taught_by_documents(pool, weights, sure))


SCORES = ("content_score", "metadata_score", "quality_score")


def with_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_ROWS) -> DataFrame:
    """`docs` with the scores of both views and of the two together, from 0 to 1, and `good` (0.5 or more).

    Needs doc_id, text, source, lang and n_chars, any of them null; a null text
    counts as empty.  Every row is kept; existing columns of these names are
    replaced.  Without labels of both kinds every score is null and good is true.
    """
    model = train(docs, labels, labelled)
    if model is None:
        return docs.withColumns({**{s: F.lit(None).cast("double") for s in SCORES}, "good": F.lit(True)})
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StructType([StructField(s, DoubleType()) for s in SCORES]))
    def score(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        known = metadata_features(buckets.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 3))
        found = sent.value.scores(content_features(texts), known)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], list(SCORES))

    scored = docs.withColumn("__scores", score(F.col("text"), metadata_buckets()))
    return scored.withColumns({s: F.col(f"__scores.{s}") for s in SCORES}).drop("__scores").withColumn("good", F.col("quality_score") >= 0.5)
