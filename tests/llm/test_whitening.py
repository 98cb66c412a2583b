"""Whitening against numpy's own decomposition; all vectors here are made up for the tests."""

import numpy as np
import pytest

from hindcast.llm.eigen import leading_eigen
from hindcast.llm.whitening import RESULT, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def matrices(n: int) -> dict:
    a = np.random.default_rng(n).standard_normal((n, n))
    return {
        "usual": a @ a.T,
        "equal values": np.eye(n),
        "pairs of values": np.diag(np.repeat(np.arange(1.0, n + 1), 2)[:n]),
        "zero": np.zeros((n, n)),
        "rank one": np.outer(a[0], a[0]),
        "indefinite": a + a.T,
    }


@pytest.mark.parametrize("n", [1, 2, 3, 16, 90])
@pytest.mark.parametrize("kind", list(matrices(1)))
def test_leading_eigen(n, kind):
    m = matrices(n)[kind]
    values, vectors = leading_eigen(m, 16)
    size = max(np.abs(m).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(m)[::-1][:16], rtol=0, atol=1e-12 * size * n)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-12)
    assert np.allclose(m @ vectors, vectors * values, rtol=0, atol=1e-12 * size * n)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((60, 20)) * np.linspace(0.2, 2, 20)).astype(np.float32)
    good = np.concatenate([good, np.repeat(good[:2], 30, axis=0)])
    rows = [(i % 100, v.tolist(), "clash", "clash") for i, v in enumerate(good)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 3, [1e30] * 20]
    table = spark.createDataFrame(rows + [(500 + i, v, None, None) for i, v in enumerate(odd)] + [(None, rows[0][1], None, None)], SCHEMA)
    got = whiten(whole_vectors(table)).toPandas()

    x = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - sums / n) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert len(got) == 16 * (len(good) + 1) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert got["vec_id"].isna().sum() == 16
    got = got[got["vec_id"].notna()]
    for component, part in got.groupby("component"):
        pairs = sorted(zip(part["vec_id"], part["deviation"], part["whitened"]))
        want = sorted(zip([r[0] for r in rows], ((n * x - sums) ** 2).sum(axis=1), white[:, component - 1]))
        assert [p[:2] for p in pairs] == [w[:2] for w in want]
        # A component may point either way.
        a, b = np.array([p[2] for p in pairs]), np.array([w[2] for w in want])
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-8
        assert np.isclose(part["explained"].iloc[0], values[::-1][component - 1] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0], None, None)] * 3])
def test_nothing_to_whiten(spark, rows):
    got = whiten(whole_vectors(spark.createDataFrame(rows, SCHEMA)))
    assert got.collect() == [] and got.columns == [c.split()[0] for c in RESULT.split(", ")]
