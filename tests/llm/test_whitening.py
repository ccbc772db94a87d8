import numpy as np
import pytest

from indimart.llm import whitening


def frame(spark, rows):
    return spark.createDataFrame([(i, x.tolist(), "clash") for i, x in enumerate(rows)], "vec_id long, x array<long>, whitened string")


def whiten(spark, rows, components):
    vectors = frame(spark, rows).drop("whitened")
    found, error = whitening.fit(vectors, components)
    out = whitening.whitened(vectors, found).orderBy("vec_id").collect()
    return found, error, [r.deviation for r in out], np.array([r.whitened for r in out])


@pytest.mark.parametrize("spread", [1, 1e4])
def test_whitened_vectors_match_the_eigenvectors(spark, spread):
    # Directions whose deviations differ up to 10,000-fold, far from zero, with repeated rows.
    rng = np.random.default_rng(3)
    turned = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    x = (rng.normal(size=(400, 6)) * np.geomspace(1e6, 1e6 / spread, 6) @ turned).astype(np.int64) + 1_000_000
    rows = np.concatenate([x, np.repeat(x[:3], 50, axis=0)])
    found, error, deviation, white = whiten(spark, rows, 5)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    _, scales, axes = np.linalg.svd(centred, full_matrices=False)
    expected = (n * rows - sums) / n @ axes[:5].T / (scales[:5] / np.sqrt(n))
    assert found.n == n and error < 1e-9
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-6)
    assert np.allclose(found.explained, (scales**2 / (scales**2).sum())[:5], rtol=1e-9)
    assert deviation == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) if
                         sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) < 2**63 else None for row in rows]


def test_directions_without_variance_are_no_components(spark):
    rng = np.random.default_rng(4)
    a = rng.integers(0, 100, (50, 2))
    x = np.column_stack([a, a[:, 0] + a[:, 1], np.full(50, 9)])
    found, error, _, white = whiten(spark, x, 16)
    assert white.shape == (50, 2) and error < 1e-9 and np.isclose(found.explained.sum(), 1)


def test_equal_vectors_and_empty_tables(spark):
    found, error, deviation, white = whiten(spark, np.full((3, 4), 5), 16)
    assert (found.n, error, deviation, white.shape) == (1, 0.0, [0, 0, 0], (3, 0))
    empty = frame(spark, np.zeros((1, 1), int)).limit(0).drop("whitened")
    found, error = whitening.fit(empty)
    assert (found.n, error, whitening.whitened(empty, found).count()) == (0, 0.0, 0)
