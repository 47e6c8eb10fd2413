"""Comparisons of the lake, the dump and the current catalogue over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import lag, reconcile
from vitrina.plans import catalog, feed, lake
from vitrina.sources.tables import read_table
from vitrina.streaming.work import new_run_folder


def stock_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.stock_value(feed.current_catalog_snapshot(spark, tables_dir))


def merge_days(allowed: DataFrame, table: str) -> DataFrame:
    """Merge each day's records into the snapshot table, and return the table.

    The table keeps a product's state of every day it was published on, in one
    partition per day; the newest state is the current one.  Records may arrive in
    any order and again: a day is rewritten when a record is later than the one
    that the table has for its product and day, and all other days are left alone.
    A merge that is stopped and run again counts no record twice."""
    spark = allowed.sparkSession
    states = reconcile.daily_states(allowed)
    states.where(F.lit(False)).write.mode("append").partitionBy("batch_date").parquet(table)
    stored = spark.read.schema(states.schema).parquet(table)
    old = stored.select("product_id", "batch_date", F.col("record").alias("old_record"))
    late = states.join(old, ["product_id", "batch_date"], "left").where("old_record is null or record > old_record")
    # Written aside first, as a table can't be read and overwritten at once.
    aside = f"{new_run_folder(spark, 'snapshot-merge')}/states"
    late.drop("old_record").write.parquet(aside)
    late = spark.read.schema(states.schema).parquet(aside)
    kept = stored.join(late.select("batch_date").distinct(), "batch_date", "left_semi").join(late, ["product_id", "batch_date"], "left_anti")
    kept.unionByName(late).write.parquet(f"{aside}-merged")
    (
        spark.read.schema(states.schema)
        .parquet(f"{aside}-merged")
        .hint("rebalance", F.col("batch_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(table)
    )
    return spark.read.schema(states.schema).parquet(table)


def snapshot_merge_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the allowed records into the snapshot table day by day and report what each day changed.

    ``table`` is the path of a snapshot table to go on with; without it a new one is made."""
    table = table or f"{new_run_folder(spark, 'snapshot')}/states"
    return reconcile.snapshot_changes(merge_days(feed.allowed_records(spark, tables_dir), table))


def blocked_products_reaching_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, index = (read_table(spark, tables_dir, name) for name in ("lake_lines", "lake_index"))
    return reconcile.blocked_in_lake(lines, index, feed.blocked(spark, tables_dir))


def sink_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.compare_sinks(lake.lake_product_table(spark, tables_dir), catalog.catalog(spark, tables_dir))


def lake_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.inferred_schema(read_table(spark, tables_dir, "lake_lines"))


def connector_lag_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag.rising_lag_alerts(read_table(spark, tables_dir, "lag_readings"))
