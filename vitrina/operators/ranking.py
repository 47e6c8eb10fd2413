"""Catalogue search that ranks products by the words they share with a request.

Products are scored with BM25 over the words of their name and description.  The
words come from two tables, so that a stored index can be searched: ``entries``,
one row per catalogue line that counted as a product's latest when it was read,
and ``postings``, how often each such line has each of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.search import clean_queries

ENTRIES = "product_id string, line struct<file: string, line_no: bigint>, length bigint"
POSTINGS = "word string, product_id string, line struct<file: string, line_no: bigint>, times bigint"
# Requests of up to so many known words are answered from combinations of them, at most 15 for each request.
_COMBINED = 4


def words(text: Column) -> Column:
    """The longest runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def latest(rows: DataFrame) -> DataFrame:
    """Those rows of ``entries`` or ``postings`` that come from their product's last catalogue line among them."""
    return (
        rows.withColumn("_last", F.max("line").over(Window.partitionBy("product_id")))
        .where("line = _last")
        .drop("_last")
        .select(*rows.columns)
    )


def latest_words(catalog: DataFrame) -> DataFrame:
    """The ``words`` of each product's last line in ``catalog``."""
    text = F.concat_ws(" ", "name", "description")
    line = F.struct("file", F.col("line_no").cast("bigint").alias("line_no")).alias("line")
    return catalog.groupBy("product_id").agg(F.max(line).alias("line"), F.max_by(words(text), line).alias("words"))


def index_products(last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``entries`` and ``postings`` of the products in ``last`` (see ``latest_words``)."""
    entries = last.select("product_id", "line", F.size("words").cast("bigint").alias("length"))
    held = last.select(F.explode("words").alias("word"), "product_id", "line")
    return entries, held.groupBy("word", "product_id", "line").agg(F.count("*").alias("times"))


def _combinations(terms: Column) -> Column:
    """Every non-empty choice of ``terms``, which keep their order."""
    none = F.array(F.array().cast("array<string>"))
    return F.filter(
        F.aggregate(terms, none, lambda chosen, term: F.concat(chosen, F.transform(chosen, lambda c: F.array_append(c, term)))),
        lambda chosen: F.size(chosen) > 0,
    )


def _best(scores: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` best products per ``key`` with their ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc(F.round("score", 6)), "product_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _holding_all(chosen: DataFrame, weighed: DataFrame) -> DataFrame:
    """The products that hold all words of a combination, with the sum of their weights.

    Combinations meet products on their first word, which is their rarest.  The
    products of a word are dealt out to ``parts``, as some words are in most products."""
    parts = chosen.sparkSession.sparkContext.defaultParallelism
    once = weighed.groupBy("product_id", "word").agg(F.sum("weight").alias("weight"))
    held = once.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "weight"))).alias("weights"))
    held = held.select("product_id", "weights", F.explode(F.map_keys("weights")).alias("word"))
    held = held.withColumn("part", F.pmod(F.hash("product_id"), F.lit(parts)))
    chosen = chosen.select("chosen", F.col("chosen")[0].alias("word"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    # Null as soon as a word is missing.
    score = F.aggregate("chosen", F.lit(0.0), lambda total, word: total + F.col("weights")[word])
    return held.join(chosen, ["word", "part"]).select("chosen", "product_id", score.alias("score")).where("score is not null")


def rank_products(requests: DataFrame, entries: DataFrame, postings: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best products per request: ``query_id``, ``rank`` from 1, ``product_id`` and ``score``.

    Scores that agree to six decimals count as equal, and the smaller id comes first.

    Requests that share the words known to the index are answered once.  A product
    scores by those words of a request that it holds.  Among the products that hold
    all of these it is one of the best too, as more words only add to a score.  So the
    best products are found for each combination of words, which many requests
    share, and a request picks from those of its combinations.  Requests of more than
    ``_COMBINED`` known words have too many; each scores all products with any of its words."""
    asked = clean_queries(requests).select("query_id", F.array_sort(F.array_distinct(words(F.col("text")))).alias("asked"))
    wanted = asked.select("asked").distinct().select("asked", F.explode("asked").alias("word"))
    entries = latest(entries)
    totals = entries.agg(F.count("*").alias("products"), F.avg("length").alias("mean_length"))
    current = postings.join(wanted.select("word").distinct(), "word", "left_semi").join(entries, ["product_id", "line"])
    held = current.groupBy("word").agg(F.count("*").alias("n"))
    n, length = F.col("n"), 0.25 + 0.75 * F.col("length") / F.col("mean_length")
    weight = F.log(1 + (F.col("products") - n + 0.5) / (n + 0.5)) * 2.2 * F.col("times") / (F.col("times") + 1.2 * length)
    # ``totals`` is one row.
    weighed = current.join(held, "word").join(F.broadcast(totals)).select("word", "product_id", weight.alias("weight"))

    known = wanted.join(held, "word").groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("known"))
    sets = known.select("known").distinct()
    few = F.size("known") <= _COMBINED
    chosen = sets.where(few).select("known", F.explode(_combinations(F.col("known"))).alias("chosen"))
    found = _best(_holding_all(chosen.select("chosen").distinct(), weighed), "chosen", most).drop("rank")
    # A combination that leaves out a word the product holds scores less than the one with all of them.
    scores = chosen.join(found, "chosen").groupBy("known", "product_id").agg(F.max("score").alias("score"))
    each = sets.where(~few).select("known", F.explode("known").alias("word")).join(weighed, "word")
    scores = scores.unionByName(each.groupBy("known", "product_id").agg(F.sum("weight").alias("score")))
    best = known.join(_best(scores, "known", most), "known")
    return asked.join(best, "asked").select("query_id", "rank", "product_id", "score")
