from itertools import product

import numpy as np
import pytest

from vitrina.llm import near_vectors
from vitrina.llm.near_vectors import lattice_shape, linked_vectors, nearest_lattice_point

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def brute_force(vectors, least=0.9):
    ids = sorted(i for i, v in vectors.items() if v is not None)
    units = np.array([np.float32(vectors[i]) for i in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    alike = units @ units.T >= least
    np.fill_diagonal(alike, False)
    root = {i: i for i in vectors}
    for a, b in product(range(len(ids)), repeat=2):
        if alike[a, b]:
            low, high = sorted((root[ids[a]], root[ids[b]]))
            root = {i: low if r == high else r for i, r in root.items()} if low != high else root
    return {i: (int(n), root[i]) for i, n in zip(ids, alike.sum(1))}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    rows = {}
    for group in range(150):
        centre = rng.normal(size=24)
        for _ in range(rng.choice([1, 2, 4]) if group else 120):
            rows[len(rows) * 3] = (centre + rng.normal(size=24) * 0.2).tolist()
    rows |= {10_000 + k: list(rows[0]) for k in range(50)}
    return rows


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(300, 8)) * 3
    found = nearest_lattice_point(x)
    assert ((2 * found).sum(1) % 4 == 0).all()
    distance = ((x - found) ** 2).sum(1)
    assert all((((x - found - v) ** 2).sum(1) >= distance - 1e-9).all() for v in near_vectors._NEIGHBOURS)


def test_shape_grows_slowly():
    assert lattice_shape(0) == lattice_shape(900_000) == (2, 6)
    assert lattice_shape(10**7)[0] == 3 and lattice_shape(10**9)[0] == 4


@pytest.mark.parametrize("block_rows", [30, 1000])
def test_links_equal_brute_force(spark, vectors, monkeypatch, block_rows):
    monkeypatch.setattr(near_vectors, "_BLOCK_ROWS", block_rows)
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    rows = {r.vec_id: r for r in linked_vectors(frame).collect()}
    expected = brute_force(vectors)
    assert set(rows) == set(vectors)
    assert all(rows[i].n_links <= n for i, (n, _) in expected.items())
    assert sum(r.n_links for r in rows.values()) >= 0.97 * sum(n for n, _ in expected.values())
    assert np.mean([rows[i].component_id == c for i, (_, c) in expected.items()]) > 0.95
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows.values())


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [3.0, 0.1]), (2, [3.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
        (7, [None, 1.0]), (8, []), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (10, [-1.0, 0.0]), (11, [1e30, 0.0]), (12, [1e-40, 0.0]),
    ]
    found = linked_vectors(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    linked = {1: 4, 2: 4, 11: 4, 12: 4}
    expected = [(i, linked.get(i, 0), 1 if i in linked else i, i == 1 or i is not None and i not in linked) for i, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
