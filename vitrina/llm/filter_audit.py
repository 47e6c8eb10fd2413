"""How quality filters overlap: what each one removes, at each place in each order.

A filter that comes late removes little, because the ones before it have taken
the same documents already.  The audit applies the filters in every order and
reports what each step keeps and removes, what was redundant, and how many good
and toxic documents the step costs.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.term_matrix import row_totals
from vitrina.streaming.work import new_run_folder

#: Each filter removes the documents that its condition is true for.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbols",
    "E": "doc_id > first_id",
}


def measured_documents(docs: DataFrame) -> DataFrame:
    """One row per document with all that ``FILTERS`` ask about, computed once.

    Word counts are the row sums and nonzero counts of the term matrix.
    ``part`` is the language.  ``first_id`` is the smallest ``doc_id`` with the
    same text.  A null text counts as empty, a null language as ''."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
        F.length(text).alias("n_chars"),
        text.rlike("[#$%&*|]").alias("has_symbols"),
        F.sha2(text, 256).alias("digest"),
    )
    totals = row_totals(docs.select(row.alias("row"), text.alias("text"))).select("row.*", "n_words", "n_distinct")
    table = f"{new_run_folder(docs.sparkSession, 'filter-audit')}/documents"
    totals.write.parquet(table)
    rows = docs.sparkSession.read.schema(totals.schema).parquet(table)
    # Joined on the reversed digest: else the aggregate's partitioning is kept, and Spark can't split a hot text.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = firsts.select(F.reverse("digest").alias("_text"), "first_id")
    return rows.withColumn("_text", F.reverse("digest")).join(firsts, "_text").drop("_text", "digest")


def failing(filters: dict[str, str]) -> F.Column:
    """The letters of the filters that would remove a row.  A condition that is null removes nothing."""
    return F.concat(*(F.when(F.expr(condition), letter).otherwise("") for letter, condition in filters.items()))


def audit_orders(rows: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, a string of their letters.

    ``rows`` has ``part``, the letters of all filters that a document fails in
    ``failing``, and the booleans ``good`` and ``toxic``.  Per part, order and step:
    ``kept`` and ``removed`` documents, ``redundant`` ones that fail this filter but
    went before, ``unique_fails`` that fail no other, ``good_lost`` and ``toxic_lost``
    of those removed, and ``shapley``, what the filter removes summed over all orders.

    Documents are first counted per part and set of failed filters, so the work on
    orders doesn't grow with them."""
    marked = lambda name: F.count_if(F.col(name)).alias(name)
    counts = rows.groupBy("part", "failing").agg(F.count("*").alias("n"), marked("good"), marked("toxic"))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.lit(list(range(1, len(filters) + 1))))
    )
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)")).withColumn(
        "went_before", F.expr("translate(failing, left(filter_order, step - 1), '') <> failing")
    )
    fails = F.contains("failing", "filter")
    here = fails & ~F.col("went_before")
    total = lambda which, n, name: F.sum(F.when(which, F.col(n)).otherwise(0)).alias(name)
    audit = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~F.col("went_before"), "n", "kept"),
        total(here, "n", "removed"),
        total(fails & F.col("went_before"), "n", "redundant"),
        total(F.col("failing") == F.col("filter"), "n", "unique_fails"),
        total(here, "good", "good_lost"),
        total(here, "toxic", "toxic_lost"),
    )
    return audit.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """Audit ``filters`` on all of ``docs``, with one-letter names and conditions on ``measured_documents``.

    A document is good or toxic if any row of ``labels`` with its ``doc_id`` says so;
    without a label it is neither.  Repeated rows count each."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    rows = measured_documents(docs).select("doc_id", "part", failing(filters).alias("failing"))
    return audit_orders(rows.join(marks, "doc_id", "left"), "".join(filters))
