"""Whitening of embeddings: their leading components, scaled to variance one and without correlation.

Entries are rounded down to steps of 1/256 and handled as integers, so sums are exact
whatever the order of rows.  Mean and covariance are those of the distinct vectors:
copies don't weigh more.  Spark sums them over all rows; only one number for each
pair of dimensions reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import stored
from spendlens.llm.eigen import leading_eigenvectors

STEPS = 256
BATCH_VALUES = 1 << 20  # entries held as floating-point numbers at a time
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    n: int  # distinct vectors
    sums: np.ndarray  # per dimension
    directions: np.ndarray  # dimensions x components, divided by the square root of their variance
    explained: np.ndarray  # each component's share of the whole variance
    identity_error: float = 0.0

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions


def with_steps(rows: DataFrame, vector_col: str) -> DataFrame:
    """`rows` with `steps`, the vector in integers; rows without a complete, finite vector go.

    Where lengths differ, only vectors of the most frequent length stay (the longer one if two are equally frequent).
    """
    vector = F.col(vector_col)
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    valid = rows.where(whole)
    usual = valid.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    kept = valid.where(F.size(vector) == (usual["length"] if usual else 0))
    return kept.withColumn("steps", F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what `measure` gives for a matrix of some; each task sends one array."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch.column(0)) if len(batch) else np.zeros((0, 0), np.int64)
            size = max(1, BATCH_VALUES // max(1, x.shape[1]))
            for i in range(0, len(x), size):
                part = measure(x[i : i + size]).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.select("steps").mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Mean, components and scales of distinct vectors in `steps`; None without any."""
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    d = len(sums)
    covariance = _summed(vectors, lambda x: (x - mean).T @ (x - mean), "double").reshape(d, d) / n
    variances, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    fitted = Whitening(n, sums, directions / np.sqrt(variances), variances / max(np.trace(covariance), np.finfo(float).tiny))
    k = len(variances)
    if k:
        white = _summed(vectors, lambda x: fitted(x).T @ fitted(x), "double").reshape(k, k) / n
        fitted.identity_error = float(np.abs(white - np.eye(k)).max())
    return fitted


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Squared distance of n times each vector from the sums; null where a 64-bit integer can't hold it."""
    apart = np.abs(n * x.astype(float) - sums)
    too_long = (apart**2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
    exact = ((n * x - sums) ** 2).sum(axis=1)
    return pa.array(exact, mask=too_long)


def whiten(rows: DataFrame, id_col: str, vector_col: str, components: int = 4) -> DataFrame:
    """For each row one line per component: its whitened coordinate and what the fit is like.

    Gives `id_col`, component (from 1, by falling variance), n (distinct vectors),
    deviation (squared distance from the mean, times n squared, in steps; null if too
    long for a 64-bit integer), whitened, explained (share of the whole variance) and
    identity_error (largest error of the whitened vectors' covariance).  Rows whose
    vector is null, empty or has null or non-finite entries are left out, as are
    components without variance.  Repeated rows are listed each time.
    """
    valid = with_steps(rows, vector_col).select(id_col, "steps")
    fitted = fit_whitening(stored(valid.select("steps").distinct(), "whitening"), components)
    schema = f"`{id_col}` {valid.schema[id_col].dataType.simpleString()}, {RESULT}"
    k = len(fitted.explained) if fitted else 0
    if not k:
        return rows.sparkSession.createDataFrame([], schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            lines = len(x) * k
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(lines, fitted.n)),
                _deviations(x, fitted.n, fitted.sums).take(pa.array(each)),
                pa.array(fitted(x).ravel()),
                pa.array(np.tile(fitted.explained, len(x))),
                pa.array(np.full(lines, fitted.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, *(c.split()[0] for c in RESULT.split(", "))])

    return valid.mapInArrow(apply, schema)
