"""Whitening against numpy's eigenvectors.  All vectors here are made up for the tests."""

import numpy as np
import pytest

from spendlens.llm.eigen import count_above, leading_eigenvectors
from spendlens.llm.whitening import whiten

SCHEMA = "id long, v array<float>, n string"


def matrices():
    r = np.random.default_rng(1)
    yield from (np.eye(10), np.diag([5, 5, 5, 1, 1, 1.0]), np.zeros((5, 5)), np.array([[2.0]]), np.diag([1e6, 1, 1e-3, 1e-6, 1e-9]))
    yield np.cov(r.standard_normal((3, 64)).T)
    # Few large eigenvalues above many close ones.
    turned = np.linalg.qr(r.standard_normal((64, 64)))[0]
    yield (turned * np.append([6475, 2138], np.linspace(1100, 760, 62))) @ turned.T
    for _ in range(40):
        x = r.standard_normal((r.integers(1, 60), n := r.integers(1, 30))) * 10 ** r.uniform(-3, 3, n)
        yield x.T @ x


def test_eigenvectors_of_many_matrices():
    for a in matrices():
        values, vectors = leading_eigenvectors(a, 4)
        true = np.linalg.eigvalsh(a)[::-1]
        size = max(true[0], 1e-300)
        assert len(values) == min(4, np.count_nonzero(true > 1e-13 * size))
        assert np.abs(values - true[: len(values)]).max(initial=0) <= 1e-13 * size
        assert np.abs(a @ vectors - vectors * values).max(initial=0) <= 1e-13 * size
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) <= 1e-13


def test_eigenvalues_are_counted_by_inertia():
    r = np.random.default_rng(2)
    for _ in range(50):
        a = r.standard_normal((12, 12))
        a += a.T
        shift = r.normal()
        assert count_above(a, shift) == np.count_nonzero(np.linalg.eigvalsh(a) > shift)


def test_whitened_rows_match_numpy(spark):
    r = np.random.default_rng(3)
    x = (r.standard_normal((120, 7)) * [5, 4, 3, 2, 1, 1, 1]).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    copies = [(1000 + i, v, "") for i, v, _ in rows[:50]] + [rows[0]]
    bad = [(2000, None, ""), (2001, [1.0, None, *[1.0] * 5], ""), (2002, [float("nan")] * 7, ""), (2003, [float("-inf")] * 7, ""), (2004, [], ""), (2005, [1.0], "")]
    got = whiten(spark.createDataFrame(rows + copies + bad, SCHEMA), "id", "v").toPandas()
    steps = np.floor(x.astype(float) * 256).astype(int)
    n, sums = len(steps), steps.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    white = (steps - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * (len(rows) + len(copies)) and set(got["n"]) == {n}
    own = got[got.id < 1000].drop_duplicates(["id", "component"]).sort_values(["id", "component"])
    mine = own.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(mine * np.sign((mine * white).sum(axis=0)), white, atol=1e-9)
    assert own.deviation.to_numpy()[::4].tolist() == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(own.explained[:4], values[::-1][:4] / values.sum()) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA), "id", "v").collect() == []


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [1e9, 0.0], ""), (2, [0.0, 1.0], ""), (3, [0.0, 0.0], "")]
    assert {r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA), "id", "v").collect()} == {None}
