import numpy as np
import pytest

from vitrina.llm import top_products as module
from vitrina.llm.top_products import quantized, top_products


def brute_force(vectors, k, step):
    out = []
    for q, a in vectors.items():
        if q % step == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("group_queries", [7, 2048])
@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_equals_comparing_all(spark, monkeypatch, group_queries, spread):
    monkeypatch.setattr(module, "_GROUP_QUERIES", group_queries)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6)) * 20
    vectors = {i: (centres[i % 12] * rng.lognormal(0, spread) + rng.normal(size=6)).round().astype(int).tolist() for i in range(700)}
    vectors |= {i: vectors[5] for i in range(700, 1000)} | {1000: [0] * 6, 1001: [3], 1002: []}
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, vector array<long>, score string")
    found = top_products(frame, "vec_id % 10 = 0", 10)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, 10, 10)


def test_odd_rows(spark):
    rows = [(0, [2**40, 1]), (0, [2**40, 2]), (1, [2**20, -1]), (2, None), (3, [None, 1]), (None, [1, 1]), (4, [5, 5])]
    found = top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id = 0").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2**60 - 1), (0, 2, 4, 5 * 2**40 + 5)]
    assert top_products(spark.createDataFrame([], "vec_id long, vector array<long>"), "true").count() == 0


def test_quantizing(spark):
    rows = [(1, [0.5, -0.0001]), (2, [float("nan")]), (3, [float("-inf")]), (4, None), (5, [None]), (6, [])]
    found = {r.vec_id: r.vector for r in quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert found == {1: [512, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
