"""Rewriting a lake of many small text files as few large ones.

A compacted lake is a folder of versions.  A version's files are written first,
then the list of what the lake now consists of: the version, and the first
landing batch that it doesn't hold.  Readers follow the newest complete list, so a
compaction that stops half-way changes nothing for them.

Files of older versions and compacted batches are left in place, as readers may
still use them; they can be deleted once nobody does.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.lake import sort_out_blocked
from vitrina.streaming.jobs import read_text_lake

FILE_BYTES = 128 << 20
_LINES = "value string, partition int, form string"
_LIST = "version int, next_batch bigint"


def _current(spark: SparkSession, lake_dir: str) -> tuple[int, int]:
    """The newest version and the first landing batch after it; (0, 0) before any compaction."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(lake_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(hadoop.Path(f"{lake_dir}/lists/*/_SUCCESS")) or []
    newest = max((int(f.getPath().getParent().getName()) for f in done), default=0)
    return tuple(spark.read.schema(_LIST).parquet(f"{lake_dir}/lists/{newest}").first()) if newest else (0, 0)


def _with_files(lines: DataFrame, file_bytes: int) -> tuple[DataFrame, int]:
    """``lines`` with the number of the new ``file`` for each, and how many files there are.

    Each source partition gets as many files as its bytes need.  Its lines are
    dealt to them in stretches of old files, which keeps neighbours together."""
    size = F.sum(F.octet_length("value") + 1).alias("size")
    needed = {p: max(1, ceil(size / file_bytes)) for p, size in lines.groupBy("partition").agg(size).collect()}
    first = {p: sum(list(needed.values())[:k]) for k, p in enumerate(needed)}
    spark = lines.sparkSession
    plan = spark.createDataFrame([(p, first[p], n) for p, n in needed.items()], "partition int, first int, files int")
    stretch = F.xxhash64("path", F.expr("line_no DIV 1000"))
    dealt = lines.join(F.broadcast(plan), lines["partition"].eqNullSafe(plan["partition"])).drop(plan["partition"])
    file = (F.col("first") + F.pmod(stretch, F.col("files"))).cast("int")
    return dealt.withColumn("file", file).drop("first", "files"), sum(needed.values())


def compact_lines(lines: DataFrame, blocked: DataFrame, lake_dir: str, next_batch: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Make ``lines`` the lake in ``lake_dir``, but for blank ones and those of blocked products.

    ``lines`` has ``partition, path, line_no, value``: the source partition and
    where the line stood.  The new files lie in a folder per source partition.  Lines
    of blocked products go to the table ``removed`` with ``first_blocked_at``."""
    spark = lines.sparkSession
    version = _current(spark, lake_dir)[0] + 1
    dealt, files = _with_files(lines, file_bytes)
    sorted_out = f"{lake_dir}/sorted-out/{version}"
    rows = sort_out_blocked(dealt, blocked)
    rows.write.mode("overwrite").partitionBy("fate").parquet(sorted_out)
    rows = spark.read.schema(rows.schema).parquet(sorted_out)
    removed = rows.where("fate = 'blocked'").select("partition", "path", "line_no", "value", "product_id", "first_blocked_at")
    removed.write.mode("overwrite").parquet(f"{lake_dir}/removed/version={version}")
    # A value that holds a line break can't be a line, and is written as JSON.
    form = F.when(F.contains("value", F.lit("\n")), F.lit("json")).otherwise(F.lit("line"))
    value = F.when(F.col("form") == "json", F.to_json(F.struct("value"))).otherwise(F.col("value"))
    (
        rows.where("fate = 'kept'")
        .withColumn("form", form)
        .withColumn("value", value)
        .repartitionById(max(files, 1), "file")
        .sortWithinPartitions("partition", "form", "path", "line_no")
        .select("value", "partition", "form")
        .write.mode("overwrite")
        .partitionBy("partition", "form")
        .option("lineSep", "\n")
        .text(f"{lake_dir}/files/{version}")
    )
    current = spark.createDataFrame([(version, next_batch)], _LIST)
    current.coalesce(1).write.mode("overwrite").parquet(f"{lake_dir}/lists/{version}")


def read_compacted(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The lines of the newest version: ``partition``, ``value`` and the new ``path``."""
    version, _ = _current(spark, lake_dir)
    if not version:
        return spark.createDataFrame([], "partition int, value string, path string")
    files = spark.read.schema(_LINES).option("lineSep", "\n").text(f"{lake_dir}/files/{version}")
    value = F.when(F.col("form") == "json", F.from_json("value", "value string")["value"]).otherwise(F.col("value"))
    return files.select("partition", value.alias("value"), F.col("_metadata.file_path").alias("path"))


def read_lake_lines(spark: SparkSession, landing_dir: str, lake_dir: str) -> DataFrame:
    """All lines of a lake that ``run_lake_text_landing`` fills: the compacted ones and those that landed since."""
    landed = read_text_lake(spark, landing_dir, _current(spark, lake_dir)[1])
    return read_compacted(spark, lake_dir).select("partition", "value").unionByName(landed.select("partition", "value"))


def compact_landed(spark: SparkSession, landing_dir: str, lake_dir: str, blocked: DataFrame, file_bytes: int = FILE_BYTES) -> None:
    """Compact the whole lake of ``read_lake_lines``; batches that land meanwhile stay where they are."""
    _, next_batch = _current(spark, lake_dir)
    landed = read_text_lake(spark, landing_dir, next_batch)
    newest = landed.agg(F.max("batch_id")).first()[0]
    landed = landed.where(F.col("batch_id") <= F.lit(newest))
    stood = landed.select("partition", F.col("batch_id").cast("string").alias("path"), F.col("offset").alias("line_no"), "value")
    old = read_compacted(spark, lake_dir).withColumn("line_no", F.monotonically_increasing_id())
    next_batch = next_batch if newest is None else newest + 1
    compact_lines(old.select(*stood.columns).unionByName(stood), blocked, lake_dir, next_batch, file_bytes)
