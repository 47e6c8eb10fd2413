"""Catalogue dump jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import dump
from vitrina.plans.feed import blocked
from vitrina.sources.tables import read_table, spread
from vitrina.streaming.work import new_run_folder


def _lines(spark, d):
    return spread(read_table(spark, d, "dump_lines"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.import_catalog(_lines(spark, tables_dir))


def catalog_dump_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.catalog_dump_parse(_lines(spark, tables_dir))


def catalog_dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.catalog_rejects(_lines(spark, tables_dir))


def latest_dump_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.latest_products(catalog(spark, tables_dir))


def blocked_ids_in_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.blocked_in_catalogue(catalog(spark, tables_dir), blocked(spark, tables_dir))


def write_catalog_table(catalog_rows: DataFrame, path: str) -> None:
    """Write the typed catalogue as a Parquet table whose order is its
    (file, line_no) columns; each part is sorted on them.

    No range partitioning: sampling the input for range bounds would run
    the whole parse twice, and a hash on the dump file would put a large
    dump file in one task.  Readers that need the order sort on the key,
    which the sorted parts make cheap."""
    catalog_rows.sortWithinPartitions("file", "line_no").write.mode("overwrite").parquet(path)


def catalog_dump_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dump into the typed catalogue table and return the table as
    written; rejected lines are in ``catalog_dump_rejects``."""
    path = f"{new_run_folder(spark, 'catalog')}/catalog"
    write_catalog_table(catalog(spark, tables_dir), path)
    return spark.read.parquet(path)
