"""Linked vectors against all pairs, and lattice points against a search."""

from itertools import product

import numpy as np
import pytest

from thetaforge.llm.embeddings import link_vectors, nearest_e8


def vectors_with_copies(seed, dims=32):
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(60):
        base = rng.standard_normal(dims)
        out += [base, base, 3 * base]
        out += [base + spread * rng.standard_normal(dims) for spread in (0.05, 0.2, 0.3, 0.4, 0.5, 0.7)]
    return [v.tolist() for v in out]


def links_by_all_pairs(vectors, cosine):
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while True:
        least = np.array([min(group[i], group[near[i]].min(initial=len(x))) for i in range(len(x))])
        if (least == group).all():
            return near, group
        group = least


def test_links_found_are_right_and_nearly_all(spark):
    vectors = vectors_with_copies(2)
    near, group = links_by_all_pairs(vectors, 0.9)
    found = link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    found = {r.vec_id: r for r in found}
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.99 * near.sum()
    assert np.mean([found[i].component_id == group[i] for i in found]) >= 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_odd_vectors_link_with_nothing(spark):
    good = [1.0, 2.0, 3.0]
    rows = [(0, good), (1, good), (1, good), (2, None), (3, []), (4, [0.0] * 3), (5, [1.0, None, 3.0]), (6, [1.0, float("nan"), 3.0])]
    rows += [(7, [float("inf"), 1.0, 1.0]), (8, [1.0, 2.0]), (9, [1e-200, 2e-200, 3e-200]), (10, [-1.0, -2.0, -3.0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, n_links string")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in link_vectors(docs).collect())
    assert found == [(0, 3, 0), (1, 3, 0), (1, 3, 0), *[(i, 0, i) for i in range(2, 9)], (9, 3, 0), (10, 0, 10)]


def test_group_larger_than_a_tile_keeps_every_link(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal(16)
    rows = [(i, (base + 0.02 * rng.standard_normal(16)).tolist()) for i in range(1100)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(1099, 0)}


@pytest.mark.parametrize("kind", ["float", "double"])
def test_empty_table(spark, kind):
    assert link_vectors(spark.createDataFrame([], f"vec_id long, embedding array<{kind}>")).collect() == []


def test_nearest_lattice_point():
    x = np.random.default_rng(1).uniform(-1, 1, (60, 8))
    whole = np.array([p for p in product((-1, 0, 1), repeat=8) if sum(p) % 2 == 0], dtype=float)
    half = np.array([p for p in product((-0.5, 0.5, 1.5, -1.5), repeat=8) if sum(p) % 2 == 0], dtype=float)
    points = np.concatenate([whole, half])
    for row, found in zip(x, nearest_e8(x) / 2):
        assert np.isclose(((points - row) ** 2).sum(axis=1).min(), ((found - row) ** 2).sum())
