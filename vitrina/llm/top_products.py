"""Exact search for the largest inner products by a Voronoi join.

Pivots part the data into cells.  A cell's summary says how many vectors lie
within which distance of its pivot, and with the Cauchy-Schwarz inequality that
gives every query a score that its k best surely reach, and for every cell the
distance from the pivot beyond which a vector may still reach that score.
Queries of neighbouring cells form groups.  Only vectors that some query of a
group may need go to it, and each group is solved in slices of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.batches import add_columns
from vitrina.llm.lineage import saved

_PIVOTS = 64
_GROUP_QUERIES = 2_048
_SLICE_ROWS = 50_000
_RINGS = 16  # per doubling of the distance
_SLACK = 1e-6
_AT_ONCE = 4_000_000


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows of doubles, filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _chained(pivots: np.ndarray) -> np.ndarray:
    """The pivots in an order in which neighbours are close."""
    left, order = list(range(1, len(pivots))), [0] if len(pivots) else []
    while left:
        distance = ((pivots[left] - pivots[order[-1]]) ** 2).sum(1)
        order.append(left.pop(int(distance.argmin())))
    return pivots[order]


def _nearest_pivot(pivots: np.ndarray):
    def run(vectors) -> Iterator[tuple[int, float]]:
        points = _matrix(vectors, pivots.shape[1])
        distance = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
        cell = distance.argmin(1)
        return zip(cell.tolist(), np.sqrt(((points - pivots[cell]) ** 2).sum(1)).tolist())

    return run


def _bounds(pivots: np.ndarray, rings: pd.DataFrame, k: int):
    """For each query the score that its k best surely reach, and how near to each pivot a vector can't reach it."""
    cell, edge, count = (rings[c].to_numpy() for c in ("cell", "edge", "n"))

    def run(vectors) -> Iterator[tuple[float, list[float]]]:
        for query in _matrix(vectors, pivots.shape[1]):
            length, at_pivot = np.linalg.norm(query), pivots @ query
            surely = at_pivot[cell] - length * edge
            order = np.argsort(-surely, kind="stable")
            at = np.searchsorted(np.cumsum(count[order]), k)
            floor = surely[order[at]] if at < len(order) else -np.inf
            floor -= _SLACK * (abs(floor) + 1) if np.isfinite(floor) else 0
            reach = (floor - at_pivot) / length if length else np.full(len(pivots), -np.inf)
            yield float(floor), (reach - _SLACK * (np.abs(reach) + 1)).tolist()

    return run


def _solve(k: int, width: int):
    def products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
        # Doubles are exact as long as no sum can pass 2**53.
        if np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * width < 2**53:
            return (queries @ data.T).astype(np.int64)
        return queries.astype(np.int64) @ data.astype(np.int64).T

    def run(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values("vec_id", ignore_index=True)
        ids, vectors = data["vec_id"].to_numpy(), _matrix(data["vector"], width)
        found = []
        step = max(1, _AT_ONCE // max(1, len(ids)))
        for start in range(0, len(queries) if len(ids) else 0, step):
            some = queries.iloc[start : start + step]
            scores = products(_matrix(some["vector"], width), vectors)
            for query, floor, score in zip(some["vec_id"], some["floor"], scores):
                at = np.flatnonzero((score >= floor) & (ids != query))
                if len(at) > k:
                    least = np.partition(score[at], -k)[-k]
                    above, equal = at[score[at] > least], at[score[at] == least]
                    at = np.r_[above, equal[: k - len(above)]]  # ids rise, so the smallest win ties
                found.append((np.full(len(at), query), ids[at], score[at]))
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def top_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows.

    ``vectors`` needs ``vec_id`` and ``vector``, an array of whole numbers
    (longs); ``is_query`` is a condition on ``vec_id``.  Columns: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``.  Ties go to the smaller id, and a
    query with fewer partners has fewer rows.

    Rows without id, without vector or with a null in it take no part.  Shorter
    vectors count as filled up with zeros.  Of rows that repeat an id, the one
    with the smallest vector counts.  Scores are exact below 2**63."""
    spark = vectors.sparkSession
    whole = vectors.where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    data = whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    data = saved(data.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    n, width = data.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sample = data.orderBy(F.xxhash64("vec_id")).limit(_PIVOTS).collect()
    pivots = _chained(np.unique(_matrix([r.vector for r in sample], width), axis=0)) if sample else np.zeros((1, width))

    data = saved(add_columns(data, ["vector"], _nearest_pivot(pivots), {"cell": "int", "distance": "double"}))
    ring = F.when(F.col("distance") > 0, F.ceil(F.log2("distance") * _RINGS))
    rings = data.groupBy("cell", ring.alias("ring")).agg(F.count("*").alias("n"), F.max("distance").alias("edge")).toPandas()
    queries = data.where(is_query).drop("distance")
    # One more than k, as a query may be among its own best.
    bounded = saved(add_columns(queries, ["vector"], _bounds(pivots, rings, k + 1), {"floor": "double", "reach": "array<double>"}))

    # Cells lie in a row, which is cut into groups of queries; a crowded cell is dealt to several groups.
    sizes = {r.cell: r["count"] for r in bounded.groupBy("cell").count().collect()}
    before, total = [], 0
    for cell in range(len(pivots)):
        before.append((total, max(1, sizes.get(cell, 0))))
        total += sizes.get(cell, 0)
    first, own = (F.element_at(F.array(*(F.lit(b[i]) for b in before)), F.col("cell") + 1) for i in (0, 1))
    bounded = bounded.withColumn("group", F.floor((first + F.pmod(F.xxhash64("vec_id"), own)) / _GROUP_QUERIES))
    reach = bounded.select("group", F.posexplode("reach").alias("cell", "reach")).groupBy("group", "cell").agg(F.min("reach").alias("reach"))
    needed = data.join(reach, "cell").where("distance >= reach")

    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // _SLICE_ROWS + 1)
    needed = needed.select("group", F.pmod(F.hash("vec_id"), F.lit(slices)).alias("slice"), "vec_id", "vector")
    asked = bounded.select(F.col("group").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("of"), "vec_id", "vector", "floor")
    best = (
        needed.groupBy("group", "slice")
        .cogroup(asked.groupBy("asked", "of"))
        .applyInPandas(_solve(k, width), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, each component x of ``embedding`` as floor(scale * x); null if one isn't finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.select("vec_id", F.when(finite, whole).alias("vector"))
