"""Vector operators against brute force, on small made-up rows with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import inner_product, near_vectors

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(900, 16))
    close = plain[:1] + 0.05 * rng.normal(size=(200, 16))
    vectors = [*plain.tolist(), *close.tolist(), *[plain[5].tolist()] * 4, (3 * plain[6]).tolist()]
    odd = [None, [], [0.0] * 16, [NAN] * 16, [INF] * 16, [None] * 16, [1.0, 2.0], [1.0, 2.1]]
    return [(i, vector, "clash") for i, vector in enumerate(vectors + odd)]


def sound(rows: list[tuple]) -> dict[int, np.ndarray]:
    kept = {i: np.array(vector, float) for i, vector, _ in rows if vector and None not in vector}
    return {i: vector for i, vector in kept.items() if np.isfinite(vector).all()}


def test_top_products_match_brute_force(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").repartition(4, "vec_id")
    whole, want = {i: np.floor(1024 * vector) for i, vector in sound(rows).items()}, set()
    for query in (i for i in whole if i % 50 == 0):
        others = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query and len(v) == len(whole[query]))
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(others[:10], 1)}
    assert set(map(tuple, inner_product.top_products(vectors, vectors.filter("vec_id % 50 = 0")).collect())) == want
    assert inner_product.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_near_vector_groups_match_brute_force(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    units = {i: vector / np.linalg.norm(vector) for i, vector in sound(rows).items() if vector.any()}
    links = {i: [j for j, v in units.items() if j != i and len(v) == len(u) and u @ v >= 0.9] for i, u in units.items()}
    group = {i: i for i, _, _ in rows}
    for _ in rows:
        new = group | {i: min([group[i], *(group[j] for j in own)]) for i, own in links.items()}
        if new == group:
            break
        group = new
    want = {(i, len(links.get(i, [])), group[i], group[i] == i) for i in group}
    assert set(map(tuple, near_vectors.near_vectors(vectors).collect())) == want
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0
