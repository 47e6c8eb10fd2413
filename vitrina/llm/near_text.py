"""Near-duplicate texts by Order MinHash.

A text is its runs of five words, each labelled with its occurrence.  A sketch
holds, for each of 16 seeded orders, the two smallest labelled runs in the
order in which the text has them, so that texts match by how few edits lie
between them and not only by the runs they share.  Texts that share sketch
entries become candidates, and a banded alignment of their runs confirms them.

Copies cost little: equal texts are one text from the start, and within a group
that shares an entry each text is compared with the group's shortest one only.
Groups are also formed by several entries at once, where shortest and other texts
are closer, so a chain of similar texts holds together however large it grows.

Texts made from one template may all fail against the shortest, though some of
them are alike.  What tells them apart is the runs that none of the texts they
were compared with has, so groups with a failed text form again by those runs,
until no text that failed shares such a run's group with another.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.batches import add_columns
from vitrina.llm.components import components, join_hot
from vitrina.llm.lineage import saved
from vitrina.llm.words import hash_words, mix, rolling_hashes, split_words

RUN = 5
SIMILARITY = 0.8
_ORDERS = 16
_KEPT = 2
#: Texts of the least similarity share about ten entries; fewer than this many happens once in 2,000 pairs.
_LEAST_SHARED = 4
#: How many neighbouring entries make up a group's key.
_KEY_ENTRIES = (1, 3, 5)
#: Of texts that are alike, a fifth or more of the runs left over by a common template are the same.
_REST_SEEDS = mix(np.arange(101, 133, dtype=np.uint64))[:, None]
_CACHED_TEXTS = 32


def labelled_runs(text: str | None) -> np.ndarray:
    """A hash for each run of five words and its occurrence in the text; a shorter text is one run."""
    words = hash_words(split_words(text))
    runs = rolling_hashes(words, min(RUN, len(words))) if len(words) else words
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(runs) else np.empty(0, int)
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = np.arange(len(runs)) - np.repeat(starts, np.diff(np.r_[starts, len(runs)]))
    return mix(runs + occurrence * np.uint64(0xA0761D6478BD642F))


_SEEDS = mix(np.arange(1, _ORDERS + 1, dtype=np.uint64))[:, None]


def sketch(text: str | None) -> list[int]:
    """One signed 64-bit entry for each order; none for a text without words."""
    runs = labelled_runs(text)
    if not len(runs):
        return []
    # Multiplying after the exclusive or gives each seed an order of its own.
    ranks = ((runs ^ _SEEDS) * np.uint64(0x9FB21C651E98DF25)) ^ (runs >> np.uint64(29))
    kept = min(_KEPT, len(runs))
    at = np.sort(np.argpartition(ranks, kept - 1, axis=1)[:, :kept], axis=1)
    entry = np.zeros(_ORDERS, np.uint64)
    for k in range(kept):
        entry = mix(entry * np.uint64(3) + runs[at[:, k]])
    return entry.view(np.int64).tolist()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Runs in a common order as a share of all runs of both texts.

    The alignment looks only at a band of positions around the diagonal: a run
    further off can't be part of an alignment that reaches ``least``."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) / (1 + least) * (len(a) + len(b)) + 1
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    common = len(at_b)
    if common < least * (len(a) + len(b) - common):
        return 0.0
    if common > 1 and (at_b[1:] < at_b[:-1]).any():
        ends: list[int] = []  # the longest rising sequence is the longest common order
        for x in at_b.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        common = len(ends)
    return common / (len(a) + len(b) - common)


def _compare(least: float):
    """Similarity of two texts, and what the other one leaves of the first one's ``rest``, at first all its runs."""

    def run(texts, others, rests):
        known: dict[str, np.ndarray] = {}
        for text, other, rest in zip(texts, others, rests):
            if other not in known:
                if len(known) >= _CACHED_TEXTS:
                    known.clear()
                known[other] = labelled_runs(other)
            runs = labelled_runs(text)
            rest = runs if rest is None else np.array(rest, np.int64).view(np.uint64)
            left = np.setdiff1d(rest, known[other], assume_unique=True)
            yield aligned_similarity(runs, known[other], least), left.view(np.int64).tolist()

    return run


def _rest_keys(rests):
    """The smallest run in each of 32 seeded orders."""
    for rest in rests:
        runs = np.array(rest, np.int64).view(np.uint64)
        yield (mix(runs ^ _REST_SEEDS).min(axis=1).view(np.int64).tolist() if len(runs) else [],)


def _compared(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """For each ``text`` in ``pairs``: the others that it is ``like``, whether it ``failed`` against any, and its ``rest``."""
    others = texts.select(F.col("id").alias("other_id"), F.col("copy").alias("other_copy"), F.col("words").alias("other_words"))
    pairs = pairs.select("text", "rest", "text.id", "text.copy", F.col("other.id").alias("other_id"), F.col("other.copy").alias("other_copy"))
    read = pairs.join(texts, ["id", "copy"]).join(others, ["other_id", "other_copy"])
    read = read.select("text", "other_copy", "words", "other_words", "rest")
    read = add_columns(read, ["words", "other_words", "rest"], _compare(similarity), {"alike": "double", "left": "array<long>"})
    return saved(
        read.groupBy("text").agg(
            F.collect_list(F.when(F.col("alike") >= similarity, F.col("other_copy"))).alias("like"),
            F.max(F.col("alike") < similarity).alias("failed"),
            F.reduce(F.collect_list("left"), F.lit(None).cast("array<long>"), lambda a, b: F.coalesce(F.array_intersect(a, b), b)).alias("rest"),
        )
    )


def _regrouped(compared: DataFrame) -> DataFrame:
    """Pairs of texts with the shortest one that shares a run left over, where any text of the group failed before."""
    keyed = add_columns(compared.select("text", "failed", "rest"), ["rest"], _rest_keys, {"keys": "array<long>"})
    keyed = keyed.select("text", "failed", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.min("text").alias("other"), F.count("*").alias("n"), F.max("failed").alias("any"))
    pairs = join_hot(keyed.select("text", "key"), "key", groups.where("n > 1 and any").select("key", "other"))
    pairs = pairs.where("text <> other").select("text", "other").distinct()
    return saved(pairs.join(compared.select("text", "rest"), "text"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id in the class, for every row.

    ``docs`` needs ``doc_id`` and ``text``.  Equal texts are in one class, and
    so are texts whose aligned runs of five words reach ``similarity``, directly
    or through others.  Empty texts are copies of each other; a null text is in
    a class of its own.  Rows that repeat an id are returned as often; a row
    without id has no class and joins none."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("size", F.length("text"))
    sketched = add_columns(docs, ["text"], lambda texts: ((sketch(t),) for t in texts), {"entries": "array<long>"})
    # A text is known by its hash, a null text by its id.
    text_hash = F.xxhash64("text", F.crc32(F.col("text").cast("binary")))
    same = F.when(F.col("text").isNull(), F.xxhash64("doc_id")).otherwise(text_hash).alias("copy")
    rows = saved(sketched.select("doc_id", same, "size", "entries"))
    known = rows.where("doc_id is not null")
    first = saved(known.groupBy("copy").agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("size", "entries"))))

    # A text with a partner shares at least so many entries, which leaves few texts to form all groups.
    single = first.select("copy", F.explode(F.transform("entries", lambda e, k: F.xxhash64(e, k))).alias("key"))
    common = single.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    sharing = join_hot(single, "key", common).groupBy("copy").agg(F.count("*").alias("n")).where(F.col("n") >= _LEAST_SHARED)
    sharing = saved(first.join(sharing.drop("n"), "copy"))
    sharing = sharing.select(F.struct("size", "id", "copy").alias("text"), "entries")
    keyed = sharing.select("text", F.explode(_group_keys()).alias("key"))
    groups = keyed.groupBy("key").agg(F.min("text").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = join_hot(keyed, "key", groups).where("text <> other").select("text", "other").distinct()
    other = sharing.toDF("other", "other_entries")
    shared = F.size(F.filter(F.zip_with("entries", "other_entries", lambda a, b: a == b), lambda equal: equal))
    pairs = pairs.join(sharing, "text").join(other, "other").where(shared >= _LEAST_SHARED).select("text", "other")
    pairs = saved(pairs.withColumn("rest", F.lit(None).cast("array<long>")))

    # Later pairs are of the same texts, so only these are read again.
    read = pairs.select(F.explode(F.array("text", "other")).alias("text")).select("text.id", "text.copy").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), same, F.col("text").alias("words"))
    texts = saved(texts.join(read, ["id", "copy"], "left_semi"))
    links = []
    while not links or not pairs.isEmpty():
        compared = _compared(pairs, texts, similarity)
        links.append(compared.select("text.copy", F.explode("like").alias("other_copy")))
        pairs = _regrouped(compared)
    linked = components(reduce(DataFrame.unionByName, links))

    classes = first.select("copy", "id").join(linked.withColumnRenamed("id", "copy"), "copy", "left")
    classes = saved(classes.select("copy", "id", F.coalesce("component", "copy").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = join_hot(classes.select("copy", "component"), "component", smallest).select("copy", "class_id")
    found = join_hot(known.select("doc_id", "copy"), "copy", classes).select("doc_id", "class_id")
    return found.unionByName(rows.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("class_id")))


def _group_keys():
    """Hashes of single entries and of runs of neighbouring entries of a sketch."""

    def key(width: int):
        entry = lambda k: F.element_at("entries", (k % _ORDERS + 1).cast("int"))
        return lambda k: F.xxhash64(k, F.lit(width), *(entry(k + i) for i in range(width)))

    orders = F.array(*(F.lit(k) for k in range(_ORDERS)))
    return F.concat(*(F.transform(orders, key(width)) for width in _KEY_ENTRIES))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the document of the smallest id of each class, in their own columns.

    Of equal rows one stays.  Rows without id all stay, as they have no class."""
    classes = near_duplicates(docs, similarity)
    kept = classes.where("doc_id = class_id").select(F.col("doc_id").alias("kept_id")).distinct()
    first = docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return first.unionByName(docs.where("doc_id is null"))
