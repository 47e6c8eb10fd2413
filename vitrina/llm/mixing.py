"""Mixing sources to target weights by capped water-filling.

Each source gets its weight's share of the words wanted.  A source that would
be repeated more often than allowed stays at that limit, and what it can't
take goes to the others by weight until none is above its limit.  Documents
are then taken whole: all of a source as often as its target holds it entirely,
and for the fraction left those with the smallest seeded hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vitrina.llm.lineage import saved

WORD = r"[^\x20\x09-\x0D]+"
_SLICE_BITS = 12


def water_fill(sizes: list[int], weights: list[float], total: float, most_times: float) -> list[float]:
    """Targets by weight, none above ``most_times`` its size; they add up to ``total`` where the limits allow it."""
    targets = [0.0] * len(sizes)
    active = set(range(len(sizes)))
    left = total
    while active:
        level = left / (sum(weights[i] for i in active) or 1)
        full = {i for i in active if weights[i] * level >= most_times * sizes[i]}
        if not full:
            for i in active:
                targets[i] = weights[i] * level
            break
        for i in full:
            targets[i] = float(most_times * sizes[i])
            left -= targets[i]
        active -= full
        left = max(left, 0.0)
    return targets


def repeating_weights(weights: tuple[float, ...]) -> Callable[[list[str | None]], list[float]]:
    """Weights dealt in turn to the sources by code point, null last."""

    def deal(sources: list[str | None]) -> list[float]:
        order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
        dealt = {i: weights[k % len(weights)] for k, i in enumerate(order)}
        return [dealt[i] for i in range(len(sources))]

    return deal


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]],
    share: float = 1.5,
    most_times: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Each document with the number of times that the mix takes it.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  ``weigh`` gives a
    weight for each source, and ``share`` is the wanted size of the mix as a
    part of all words.  The result has one row per document: ``row`` (the input
    row as a struct, so that no name can clash), ``size`` in words,
    ``source_size``, ``target`` and ``times``.

    Null and empty texts have size 0; they go with their source.  A null source
    is a source.  Rows that repeat an id are taken or left together.  What a
    source gives differs from its target by at most half a document, and reruns
    with one seed agree.  The sources' totals, one row each, go through the
    driver; documents never do.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"),
    )
    # The order of the draws in slices: a source's sum is known to a slice before any row is sorted.
    slim = saved(sized.select("source", "size", "draw", F.shiftright("draw", 64 - _SLICE_BITS).alias("slice")))
    slices = saved(slim.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    totals = slices.groupBy("source").agg(F.sum("words").alias("words")).collect()
    sizes = [r.words for r in totals]
    targets = water_fill(sizes, weigh([r.source for r in totals]), share * sum(sizes), most_times)
    plan = []
    for row, target in zip(totals, targets):
        times = target / row.words if row.words else 0.0
        whole = int(times + 1e-9)
        plan.append((row.source, row.words, target, whole, max(0.0, target - whole * row.words)))
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, whole long, wanted double")

    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("before", F.coalesce(F.sum("words").over(by_slice), F.lit(0)))
    joined = before.alias("s").join(F.broadcast(plan).alias("p"), F.expr("s.source <=> p.source"))
    last = joined.where("before < wanted and before + words >= wanted").select("p.source", "slice", "before", "wanted")
    by_draw = Window.partitionBy("d.source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        slim.alias("d")
        .join(last.alias("l"), F.expr("d.source <=> l.source and d.slice = l.slice"))
        .select("d.source", "draw", "before", "wanted", "l.slice", (F.sum("size").over(by_draw) + F.col("before")).alias("reached"))
        .select("source", "slice", "wanted", "draw", "reached", F.abs(F.col("reached") - F.col("wanted")).alias("off"), "before")
        .groupBy("source", "slice", "wanted", "before")
        .agg(F.min(F.struct("off", "draw")).alias("best"))
    )
    # Taken are draws up to ``upto``; when nothing of the last slice comes nearer, draws before that slice.
    nothing = F.col("wanted") - F.col("before") <= F.col("best.off")
    edge = F.shiftleft(F.col("slice").cast("long"), 64 - _SLICE_BITS) - 1
    cut = cut.select(F.col("source").alias("cut_source"), F.when(nothing, edge).otherwise(F.col("best.draw")).alias("upto"))
    plan = plan.join(cut, F.expr("source <=> cut_source"), "left").drop("cut_source").withColumnRenamed("source", "plan_source")
    taken = F.col("whole") + F.coalesce((F.col("draw") <= F.col("upto")).cast(LongType()), F.lit(0))
    return sized.join(F.broadcast(plan), F.expr("source <=> plan_source")).select(
        "row", "size", "source_size", "target", taken.alias("times")
    )


def mixed_documents(docs: DataFrame, *args, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, in its own columns."""
    mixed = mix_sources(docs, *args, **options).where("times > 0")
    mixed = mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))))
    return mixed.select(*(F.col("row")[c].alias(c) for c in docs.columns))
