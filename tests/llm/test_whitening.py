"""Whitening against a plain eigendecomposition of the collected vectors."""

import numpy as np
import pytest

from starmart.llm.whitening import components, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, key string"


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 1, 0, 0], [1] * 8, [0] * 8, [9, 3, 1, 1e-3, 1e-5, 1e-9, 0, 0], [4, 4, 4, 4, -1, -1, -1, -1]])
def test_components_of_tied_and_missing_eigenvalues(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(8, 8)))[0]
    matrix = q @ np.diag(values) @ q.T
    found, axes = components((matrix + matrix.T) / 2, 5)
    assert np.allclose(found, values[:5], atol=1e-13)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13) and np.allclose(axes.T @ axes, np.eye(5), atol=1e-13)


def test_equals_plain_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) * [3, 1, .5, .3, .2, .1] @ rng.normal(size=(6, 6)) + 5).astype(np.float32)
    rows = [(i, v.tolist(), 1, "k") for i, v in enumerate(data)]
    rows += [(1000 + i, rows[0][1], 1, "k") for i in range(400)]    # one vector holds more than half of all rows
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows += [(2000 + i, v, 1, "k") for i, v in enumerate(bad)] + [(None, rows[1][1], 1, "k")]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(found) == 701 * 4 and {r.component for r in found} == {1, 2, 3, 4}

    x = np.floor(data.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    mean, n = fit.mean(axis=0), len(fit)
    assert found[0].n == n and found[0].identity_error < 1e-10
    sums = fit.sum(axis=0)
    for component in range(1, 5):
        rank = -component
        mine = {r.vec_id: r for r in found if r.component == component}
        plain = (x - mean) @ axes[:, rank] / np.sqrt(values[rank])
        got = np.array([mine[i].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got[0] * plain[0]), plain, atol=1e-9)
        assert mine[0].explained == pytest.approx(values[rank] / values.sum())
        assert [mine[i].deviation for i in range(300)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert mine[1200].whitened == mine[0].whitened


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "k") for i in range(5)], SCHEMA)
    found = whiten(same).collect()
    assert len(found) == 10 and {(r.n, r.deviation, r.whitened, r.explained) for r in found} == {(1, 0, None, 0.0)}
    assert whiten(same.where("false")).count() == 0
    assert whiten(spark.createDataFrame([(1, [float("nan")], 1, "k"), (2, None, 1, "k")], SCHEMA)).count() == 0
