"""Whitened vectors against numpy's own covariance, on made-up rows with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import jobs
from marquee.llm.whitening import fit_whitening, on_grid, shared_ones

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<double>, deviation string, n int"


@pytest.fixture(scope="module")
def plain() -> np.ndarray:
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 40)) @ rng.normal(size=(40, 40)) * 0.2 + rng.normal(size=40)
    vectors[:, 7] = 0.5  # no variance
    vectors[:, 9] = vectors[:, 8] + 2  # nothing of its own
    vectors[3] *= 1e3
    return np.concatenate([vectors, vectors[:5]])


def rows_of(plain: np.ndarray) -> list[tuple]:
    odd = [None, [], [NAN] * 40, [0.1] * 39 + [INF], [0.1] * 39 + [None], [1.0, 2.0], [1e300] * 40]
    return [(i % 701, vector, "clash", 1) for i, vector in enumerate([*plain.tolist(), *odd])]


def test_sums_of_products_are_exact():
    rng = np.random.default_rng(1)
    for top, rows in ((2, 1), (200, 130), (1 << 40, 1000), (1, 64)):
        columns = rng.integers(0, top, (rows, 5))
        exact = columns.astype(object).T @ columns.astype(object)
        upper = np.triu_indices(5)
        assert shared_ones(columns)[upper].tolist() == exact[upper].tolist()


def test_query_whitens_all_usable_vectors(spark, plain, tmp_path):
    spark.createDataFrame(rows_of(plain), SCHEMA).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(64 * plain).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    sizes = np.linalg.eigvalsh(np.cov((x - x[0]).T.astype(float), bias=True))[::-1]
    assert len(found) == 32 * n and {row.n for row in found} == {n}
    far = ((n * x - sums).astype(object) ** 2).sum(1)
    assert sorted(row.deviation for row in found if row.component == 1) == sorted(far.tolist())
    assert all(abs(row.explained * sizes.sum() / sizes[row.component - 1] - 1) < 1e-6 for row in found)
    table = np.array([row.whitened for row in sorted(found, key=lambda row: (row.vec_id, row.deviation, row.component))]).reshape(n, 32)
    assert np.abs(table.T @ table / n - np.eye(32)).max() < 1e-6
    assert all(row.identity_error < 1e-6 for row in found)


def test_few_or_no_vectors(spark, plain, tmp_path):
    vectors = spark.createDataFrame(rows_of(plain), SCHEMA)
    # Six rows with four different vectors, which lie in three directions from their mean.
    assert len(fit_whitening(on_grid(vectors.filter("vec_id < 3"))).explained) == 3
    assert len(fit_whitening(on_grid(vectors.filter("vec_id = 100"))).explained) == 0
    vectors.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == 0
