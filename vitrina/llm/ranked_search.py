"""Ranked lexical search for many items at once, exact over all documents.

Items share terms, and often whole sets of terms.  Those sets are mined first:
neighbours that several items have in common become one node, and nodes join
again, which gives a graph that leads from terms to items.  A document's score
for a node is computed once and used by every item above it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.streaming.work import new_run_folder

#: Items that are planned and searched together.
ITEMS_AT_ONCE = 1_000
_WORKING_BYTES = 32 << 20

# In UTF-8 all bytes from 0x80 on belong to characters that terms may hold.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with only A to Z in lower case."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split() if text else []


@dataclass(frozen=True)
class SharedTerms:
    """How the scores of terms add up to those of items.

    Nodes are numbered: first the ``leaves``, each a term and how often an item
    holds it, then those of each level of ``joins``, each the sum of two nodes
    before it.  An item is the sum of its nodes, from its place in ``starts``."""

    leaves: np.ndarray
    joins: list[np.ndarray]
    nodes: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.leaves) + sum(map(len, self.joins))

    def item_scores(self, of_terms: np.ndarray) -> np.ndarray:
        """Items by documents, from terms by documents."""
        held = np.empty((self.size, of_terms.shape[1]), np.int64)
        at = len(self.leaves)
        held[:at] = of_terms[self.leaves[:, 0]] * self.leaves[:, 1:]
        for join in self.joins:
            np.add(held[join[:, 0]], held[join[:, 1]], out=held[at : at + len(join)])
            at += len(join)
        return np.add.reduceat(held[self.nodes], self.starts, axis=0)


def share_terms(items: list[Counter]) -> SharedTerms:
    """Find sets of terms that several of ``items`` hold; each item counts its terms, and has at least one.

    An item's terms stand in the order of how many items hold them, so shared
    ones are neighbours.  Each pass joins the neighbours that most items have in
    common, until no two items share any."""
    held_by = Counter(leaf for item in items for leaf in item.items())
    place = {leaf: k for k, (leaf, _) in enumerate(sorted(held_by.items(), key=lambda x: (-x[1], x[0])))}
    rows = [sorted(place[leaf] for leaf in item.items()) for item in items]
    joins, size = [], len(place)
    while shared := {pair: n for pair, n in Counter(p for row in rows for p in pairwise(row)).items() if n > 1}:
        made: dict[tuple[int, int], int] = {}
        for k, row in enumerate(rows):
            left, joined = 0, []
            while left < len(row):
                pair, after = tuple(row[left : left + 2]), tuple(row[left + 1 : left + 3])
                if shared.get(pair, 0) > 1 and shared[pair] >= shared.get(after, 0):
                    joined.append(made.setdefault(pair, size + len(made)))
                    left += 2
                else:
                    joined.append(row[left])
                    left += 1
            rows[k] = joined
        joins.append(np.array(list(made), np.int64))
        size += len(made)
    starts = np.cumsum([0, *map(len, rows)])[:-1]
    return SharedTerms(np.array(list(place), np.int64), joins, np.concatenate([np.array(r, np.int64) for r in rows]), starts)


def _count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document its ``length`` in terms, and which of the ``known`` terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                ids = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                ids, n = np.unique(ids[ids >= 0], return_counts=True)
                lengths.append(len(words))
                found.append(ids)
                counts.append(n.astype(np.int32))
            kind = pa.list_(pa.int32())
            arrays = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, kind), pa.array(counts, kind)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "length", "terms", "counts"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(count, "doc_id bigint, length bigint, terms array<int>, counts array<int>")


class _Best:
    """The best documents seen so far of each item."""

    def __init__(self, items: int, most: int):
        self.most, self.lowest = most, np.ones(items, np.int64)  # the lowest score that can still enter
        self.found = np.empty((0, 3), np.int64)  # item, document, score

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.lowest[:, None])
        found = np.concatenate([self.found, np.column_stack([item, docs[at], scores[item, at]])])
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        rank = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        last = found[rank == self.most - 1]
        self.lowest[last[:, 0]] = last[:, 2]
        self.found = found[rank < self.most]


def _search(counted: DataFrame, ids: list, shared: SharedTerms, weights: np.ndarray, n: int, total: int, most: int) -> DataFrame:
    """The ``most`` best documents of each item within each partition of ``counted``."""
    step = max(1, _WORKING_BYTES // 8 // shared.size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), most)
        for part in (b.slice(k, step) for b in batches for k in range(0, b.num_rows, step)):
            doc = part.column("terms").value_parent_indices().to_numpy()
            term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            m = 25 + 75 * part.column("length").to_numpy() * n // total
            of_terms = np.zeros((len(weights), part.num_rows), np.int64)
            of_terms[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
            best.add(part.column("doc_id").to_numpy(), shared.item_scores(of_terms))
        item, docs, scores = best.found.T
        arrays = [pa.array(ids, pa.int64()).take(pa.array(item)), pa.array(docs), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(arrays, names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _blocks(items: DataFrame) -> Iterable[dict[int | None, Counter]]:
    """Items that have terms, with their terms counted, a block at a time."""
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    texts = texts.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    for rows in batched(texts.orderBy("item_id").toLocalIterator(), ITEMS_AT_ONCE):
        if block := {row.item_id: counts for row in rows if (counts := Counter(terms(row.text)))}:
            yield block


def ranked_search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each of ``items``: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    The score is BM25 in whole numbers, summed over the item's terms with repeats;
    only documents above 0 count, and the smaller ``doc_id`` wins a tie.  Texts
    under one ``item_id`` form one item, in which equal texts count once.  Items
    and documents without terms have no results.  Documents without id count in
    the statistics only; repeated rows rank each.

    Items are searched in blocks.  Each block reads all texts once for the terms
    that it asks for; scores are then computed from these counts."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "ranked-search")
    found = [spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")]
    for k, block in enumerate(_blocks(items)):
        names = sorted(set().union(*block.values()))
        known = {term: i for i, term in enumerate(names)}
        counted = _count_terms(docs, known)
        counted.write.parquet(f"{folder}/{k}")
        counted = spark.read.schema(counted.schema).parquet(f"{folder}/{k}").where("length > 0")
        n, total = counted.agg(F.count("*"), F.sum("length")).first()
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(names))]
        shared = share_terms([Counter({known[t]: c for t, c in item.items()}) for item in block.values()])
        asked = counted.where("doc_id is not null and size(terms) > 0")
        found.append(_search(asked, list(block), shared, np.array(weights, np.int64), n, total, most))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
