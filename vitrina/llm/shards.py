"""Shards of near equal bytes by a k-d tree over document metadata.

A node that stands for several shards is split in two at a weighted median
along the dimension in which its documents spread widest, until each leaf is
one shard.  Medians come from distributed histograms: each pass counts bytes in
1,024 ranges of every node's interval and goes on within the range that holds
the median.  The driver sees one row per node and never a document.

Equal texts stay together.  Only a group of copies that is large against a
shard is dealt out in pieces, so that one text that a third of the documents
hold can't swell a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.lineage import saved
from vitrina.llm.numbering import numbered

LAW = "bytes"
_ROW_BYTES = 16
_RANGES = 1024
_VALUE_BITS = 31
_LARGEST_PIECE = 0.02
_TOLERANCE = 0.002


@dataclass
class _Node:
    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    below: _Node | None = None
    above: _Node | None = None


def _leaf(node: _Node, keys: list[Column]) -> Column:
    """The first shard of the leaf, or of the node not split yet, where a row belongs."""
    if node.below is None:
        return F.lit(node.first)
    return F.when(keys[node.dimension] < node.cut, _leaf(node.below, keys)).otherwise(_leaf(node.above, keys))


def _spread_keys(units: DataFrame, dimensions: list[str]) -> DataFrame:
    """Each dimension as a long: its value on a scale from the least to the largest, then a number that tells ties apart."""
    ends = units.agg(*(f(d).alias(f"{name}_{d}") for d in dimensions for name, f in (("least", F.min), ("most", F.max)))).first()
    scale = 2**_VALUE_BITS - 1
    ties = F.shiftrightunsigned("unit", 64 - _VALUE_BITS)
    keys = []
    for k, d in enumerate(dimensions):
        least, most = ends[f"least_{d}"], ends[f"most_{d}"]
        width = (most - least) if most is not None and most > least else 1.0
        value = F.coalesce((F.col(d) - F.lit(least or 0.0)) / F.lit(width), F.lit(0.0)) * scale
        keys.append((value.cast("long") * 2**_VALUE_BITS + ties).alias(f"key{k}"))
    return units.select("unit", "bytes", *keys)


def _split_level(units: DataFrame, root: _Node, nodes: list[_Node], n_keys: int, tolerance: float) -> None:
    """Find dimension and cut of every node of one level, and give each its two halves."""
    keys = [F.col(f"key{k}") for k in range(n_keys)]
    placed = units.withColumn("node", _leaf(root, keys)).where(F.col("node").isin([n.first for n in nodes]))
    ends = [f(k).alias(f"{name}{i}") for i, k in enumerate(keys) for name, f in (("least", F.min), ("most", F.max))]
    stats = {r.node: r for r in placed.groupBy("node").agg(F.sum("bytes").alias("bytes"), *ends).collect()}
    open_nodes = {}
    for node in nodes:
        half = node.shards // 2
        node.below, node.above = _Node(node.first, half), _Node(node.first + half, node.shards - half)
        if row := stats.get(node.first):
            node.dimension = max(range(n_keys), key=lambda i: row[f"most{i}"] - row[f"least{i}"])
            low, high = row[f"least{node.dimension}"], row[f"most{node.dimension}"] + 1
            open_nodes[node.first] = [node, low, high, row.bytes * half / node.shards]
    while open_nodes:
        pick = lambda values: F.element_at(F.create_map(*(F.lit(x) for pair in values for x in pair)), F.col("node"))
        key = pick([(n.first, n.dimension) for n, *_ in open_nodes.values()])
        key = F.element_at(F.array(*keys), key + 1)
        low = pick([(first, low) for first, (_, low, _, _) in open_nodes.items()])
        step = pick([(first, max(1, -(-(high - low) // _RANGES))) for first, (_, low, high, _) in open_nodes.items()])
        inside = placed.where(F.col("node").isin(list(open_nodes))).select("node", "bytes", F.floor((key - low) / step).alias("range"))
        inside = inside.where(F.col("range").between(0, _RANGES - 1)).groupBy("node", "range").agg(F.sum("bytes").alias("bytes"))
        wanted = pick([(first, float(wanted)) for first, (*_, wanted) in open_nodes.items()])
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("range"))
        found = inside.withColumn("upto", upto).where((F.col("upto") >= wanted) & (F.col("upto") - F.col("bytes") < wanted))
        found = {r.node: r for r in found.collect()}
        for first, (node, low, high, wanted) in list(open_nodes.items()):
            step = max(1, -(-(high - low) // _RANGES))
            row = found.get(first)
            if row is None:  # all bytes lie below, by rounding
                node.cut = high
                del open_nodes[first]
                continue
            start = low + row.range * step
            before, after = wanted - (row.upto - row.bytes), row.upto - wanted
            if step == 1 or min(before, after) <= tolerance:
                node.cut = start if before <= after else start + step
                del open_nodes[first]
            else:
                open_nodes[first] = [node, start, min(high, start + step), before]


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """A shard and a place in it for every document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; a document's
    size is the UTF-8 bytes of its text plus 16.  Columns: ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` from 0, and ``slot``, which counts from
    0 without gaps in each shard.

    Dimensions are the text's length on a log scale, the least id among equal
    texts, and its source and language (strings by their hash).  A null text is
    an empty one; other nulls lie at the start of their dimension.  Repeated
    rows each get a slot.  With fewer groups of texts than shards, some shards
    stay empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.length(text) + _ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("copies"),
            F.xxhash64("source").cast("double").alias("source"),
            F.xxhash64("lang").cast("double").alias("lang"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    largest = max(1.0, total / shards * _LARGEST_PIECE)
    same = ["copies", "text_crc32"]
    # At most shards / _LARGEST_PIECE groups are larger than a piece, so this side is small at any size.
    large = rows.groupBy(*same).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > largest)
    large = large.select(*same, F.ceil(F.col("bytes") / largest).alias("pieces"))
    # Copies beyond a piece's size are dealt by id; repeated rows of one id stay together.
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0))
    rows = rows.join(F.broadcast(large), same, "left").withColumn("unit", F.xxhash64(*same, piece))
    units = rows.groupBy("unit").agg(
        F.sum("size").alias("bytes"),
        F.log2(F.max("size")).alias("length"),
        F.min(F.struct(F.col("doc_id").cast("double").alias("age"), "source", "lang")).alias("first"),
    )
    units = saved(units.select("unit", "bytes", "length", "first.*"))
    dimensions = ["length", "age", "source", "lang"]
    units = saved(_spread_keys(units, dimensions))
    root = _Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        _split_level(units, root, level, len(dimensions), total / shards * _TOLERANCE)
        level = [half for node in level for half in (node.below, node.above) if half.shards > 1]
    keys = [F.col(f"key{k}") for k in range(len(dimensions))]
    placed = rows.join(units.select("unit", _leaf(root, keys).alias("shard")), "unit")
    placed = saved(placed.select("doc_id", "size", "text_crc32", "shard"))
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")
    )
