"""Near-duplicate embeddings by lattice hashing.

Random projections take a vector to a few blocks of eight dimensions, and each
block is decoded to the nearest point of the E8 lattice; the points together
name the vector's cell.  A vector also enters the neighbouring cells that it
comes closest to.  Vectors that share a cell in any of several tables are
compared by cosine.

A pair that shares several cells is counted in the first one only, which both
vectors' own lists of cells tell.  So links are counted where they are found
and pairs are never written.  Equal vectors are one vector with a weight.
Crowded cells are cut into blocks, and each pair of blocks is a piece of work
of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.batches import add_columns
from vitrina.llm.components import components, join_hot
from vitrina.llm.lineage import saved
from vitrina.llm.words import mix

COSINE = 0.9
_PROBES = 2
_SCALE = 0.4
_BLOCK_ROWS = 1_000
_PART_ROWS = 20_000
#: The 240 shortest lattice vectors, which lead to the neighbouring cells.
_NEIGHBOURS = np.array(
    [v for v in product((-1.0, 0.0, 1.0), repeat=8) if sum(map(abs, v)) == 2]
    + [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
)


def lattice_shape(n: int) -> tuple[int, int]:
    """Blocks and tables for ``n`` vectors.

    Each further block makes cells about a hundred times rarer to share by
    chance.  Two vectors with a cosine of 0.9 share a cell of two blocks in half
    of the tables, and less than half as often for each further block; the
    tables are as many as find 98% of such pairs."""
    blocks = max(2, math.ceil(math.log(max(n, 1), 100)) - 1)
    found = 0.5 * 0.42 ** (blocks - 2)
    return blocks, math.ceil(math.log(0.02) / math.log(1 - found))


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole numbers with an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(-1) % 2)
    worst = np.abs(off[odd]).argmax(-1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice for each row of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1)
    return np.where(closer[:, None], whole, half)


def _cells(units: np.ndarray, blocks: int, tables: int) -> np.ndarray:
    """The cells of each vector as hashes: a row, tables, then the home cell and its neighbours."""
    n, width = units.shape
    rng = np.random.default_rng(width)
    weights = mix(np.arange(1, 8 * blocks + 1, dtype=np.uint64)).view(np.int64)
    out = np.empty((n, tables, 1 + _PROBES), np.int64)
    for table in range(tables):
        points = (units @ rng.normal(size=(width, 8 * blocks))).reshape(-1, 8) * _SCALE
        home = nearest_lattice_point(points)
        nearness = ((points - home) @ _NEIGHBOURS.T).reshape(n, -1)
        best = np.argpartition(-nearness, _PROBES - 1, axis=1)[:, :_PROBES]
        twice = (2 * home).astype(np.int64).reshape(n, -1)
        out[:, table, 0] = twice @ weights
        block, step = np.divmod(best, len(_NEIGHBOURS))
        moves = (2 * _NEIGHBOURS).astype(np.int64) @ weights.reshape(blocks, 8).T
        out[:, table, 1:] = out[:, table, :1] + moves[step, block]
        out[:, table] = mix(out[:, table].view(np.uint64), 1000 * width + table).view(np.int64)
    return out


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _enter_cells(blocks: int, tables: int):
    def run(vectors: list[list[float]]) -> Iterator[tuple[list[int], bytes]]:
        by_width: dict[int, list[int]] = {}
        for k, vector in enumerate(vectors):
            by_width.setdefault(len(vector), []).append(k)
        out: list = [None] * len(vectors)
        for rows in by_width.values():
            values = np.array([vectors[k] for k in rows], float)
            cells = _cells(_units(values), blocks, tables).reshape(len(rows), -1).tolist()
            narrow = values.astype(np.float32)
            for k, own, value, short in zip(rows, cells, values, narrow):
                out[k] = own, (short if (short == value).all() else value).tobytes()
        return iter(out)

    return run


def _roots(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that the pairs (a, b) of rows lead to."""
    root = ids.copy()
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == root).all():
            return root
        root = new


def _count_links(least: float, tables: int):
    per_table = 1 + _PROBES

    def links(rows: pd.DataFrame, width: int) -> tuple | None:
        vectors = _units(np.stack([np.frombuffer(v, np.float32 if len(v) == 4 * width else float) for v in rows["vector"]]).astype(float))
        alike = vectors @ vectors.T >= least
        own = rows["own_block"].to_numpy()
        if own[0] != own[-1]:
            alike &= own[:, None] < own[None]
        a, b = np.nonzero(np.triu(alike, 1))
        if not len(a):
            return None
        cells = np.stack(rows["cells"]).reshape(len(rows), tables, per_table)
        here, table = rows["cell"].iloc[0], rows["table"].iloc[0]
        counted = np.zeros(len(a), bool)
        for t in range(table + 1):
            for i, j in product(range(per_table), repeat=2):
                cell = cells[a, t, i]
                counted |= (cell == cells[b, t, j]) & ((t < table) | (cell < here))
        ids, weight = rows["id"].to_numpy(), rows["copies"].to_numpy()
        new_a, new_b = a[~counted], b[~counted]
        n = np.bincount(new_a, weight[new_b], len(rows)) + np.bincount(new_b, weight[new_a], len(rows))
        return ids, n.astype(np.int64), _roots(a, b, ids)

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["work", "own_block"], kind="stable", ignore_index=True)
        edges = np.flatnonzero(np.r_[True, part["work"].to_numpy()[1:] != part["work"].to_numpy()[:-1], True])
        found = []
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                rows = part.iloc[start:end]
                found.append(links(rows, rows["width"].iloc[0]))
        found = [x for x in found if x]
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        frame = pd.DataFrame(dict(zip(("id", "n_links", "root"), columns)))
        return frame[(frame["n_links"] > 0) | (frame["root"] != frame["id"])]

    return run


def linked_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Two vectors are linked when
    their cosine in double precision is at least ``least``; none below it is.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row that has it.

    Vectors that are null, empty or zero, or hold null or non-finite values,
    have no links, and vectors of different length aren't linked.  Repeated rows
    are copies of each other and link; a row without id is returned without
    component and links with nothing."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = saved(rows.select("vec_id", usable.alias("usable"), F.xxhash64("embedding", F.hash("embedding")).alias("copy"), "embedding"))
    usable = rows.where("usable")
    first = usable.groupBy("copy").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    first = saved(first)
    blocks, tables = lattice_shape(first.count())

    entered = add_columns(first, ["embedding"], _enter_cells(blocks, tables), {"cells": "array<long>", "vector": "binary"})
    entered = saved(entered.select("id", "copies", F.size("embedding").alias("width"), "cells", "vector"))
    keys = entered.select("id", F.posexplode("cells").alias("at", "cell"))
    crowds = keys.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    work = join_hot(keys, "cell", crowds).withColumn("blocks", F.ceil(F.col("n") / _BLOCK_ROWS).cast("int"))
    work = work.withColumn("own_block", F.pmod(F.hash("id"), F.col("blocks")))
    work = work.withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.least("own_block", "other_block"), F.greatest("own_block", "other_block")
    work = work.select("id", "cell", "own_block", F.floor(F.col("at") / (1 + _PROBES)).cast("int").alias("table"), F.xxhash64("cell", *pair).alias("work"))
    work = saved(work)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), work.count() // _PART_ROWS + 1)
    found = (
        work.join(entered, "id")
        .groupBy(F.pmod("work", F.lit(parts)).alias("part"))
        .applyInPandas(_count_links(least, tables), "id long, n_links long, root long")
    )
    found = saved(found)
    linked = components(found.select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    classes = first.select("id", "copy", "copies").join(counts, "id", "left").join(linked, "id", "left")
    classes = classes.select(
        "copy",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = join_hot(usable.select("vec_id", "copy"), "copy", classes).select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
