"""Tables that follow their input: a word index of the catalogue, and the report's growth per day.

Both streams read each new file once and add what it says to stored sums, so a
run costs what has arrived since the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.functions.time import utc_day
from vitrina.operators import dump, ranking
from vitrina.operators.lake import lake_records, with_members
from vitrina.sources.tables import spread
from vitrina.streaming import levels
from vitrina.streaming.jobs import start_batches

_ADDED = "day date, brand string, category string, added bigint"
_FIRST = "brand string, category string, product_id string, day date"


def run_catalog_index(lines_stream: DataFrame, index_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the word index of the catalogue dump up to date as lines are added.

    Later lines replace a product's earlier ones, in whichever order they arrive."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        last = ranking.latest_words(dump.import_catalog(spread(lines))).persist()
        entries, postings = ranking.index_products(last)
        levels.write_run(postings, f"{index_dir}/postings", batch_id, ranking.latest)
        levels.write_run(entries, f"{index_dir}/entries", batch_id, ranking.latest)
        last.unpersist()

    return start_batches(lines_stream, checkpoint, handle, trigger or {"availableNow": True}, "catalog_index")


def read_catalog_index(spark: SparkSession, index_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ``entries`` and ``postings`` of all complete batches."""
    batches = levels.count_batches(spark, f"{index_dir}/entries")
    read = lambda name, schema: levels.read_runs(spark, f"{index_dir}/{name}", schema, batches)
    return read("entries", ranking.ENTRIES), read("postings", ranking.POSTINGS)


def _sum_added(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "brand", "category").agg(F.sum("added").alias("added"))


def _first_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("brand", "category", "product_id").agg(F.min("day").alias("day"))


def run_report_history(
    lines_stream: DataFrame, read_index: Callable[[], DataFrame], table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add new lake files to the brand and category report per day.

    ``read_index()`` returns the message times of the lake's lines.  Kept are the
    records per day and group, and the first day of each product in its group."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        records = with_members(lake_records(lines), ["brand", "category", "product_id"]).where("product_id is not null")
        times = read_index().select("path", "line_no", utc_day("timestamp").alias("day"))
        timed = records.drop("value").join(times, ["path", "line_no"]).persist()
        first = _first_days(timed).select("brand", "category", "product_id", "day")
        levels.write_run(first, f"{table}/first", batch_id, _first_days)
        added = timed.groupBy("day", "brand", "category").agg(F.count("*").alias("added"))
        levels.write_run(added, f"{table}/added", batch_id, _sum_added)
        timed.unpersist()

    return start_batches(lines_stream, checkpoint, handle, trigger or {"availableNow": True}, "report_history")


def read_report_history(spark: SparkSession, table: str) -> DataFrame:
    """Per day, brand and category: records ``added``, their total so far as ``product_count``, and ``new_products``."""
    batches = levels.count_batches(spark, f"{table}/added")
    added = _sum_added(levels.read_runs(spark, f"{table}/added", _ADDED, batches))
    first = _first_days(levels.read_runs(spark, f"{table}/first", _FIRST, batches))
    new = first.groupBy("day", "brand", "category").agg(F.count("*").alias("new_products"))
    # A union, as null brands and categories are groups of their own.
    both = added.withColumn("new_products", F.lit(0)).unionByName(new.withColumn("added", F.lit(0)))
    days = both.groupBy("day", "brand", "category").agg(F.sum("added").alias("added"), F.sum("new_products").alias("new_products"))
    total = F.sum("added").over(Window.partitionBy("brand", "category").orderBy("day")).alias("product_count")
    return days.select("day", "brand", "category", "added", total, "new_products")
