"""Batch and stream readers.

Topic records share one schema whether they come from a message bus or
from a table that stands for a topic.  Text inputs (blocklist files, lake
files, dump files) are read as one row per line with the file and the
1-based line number, which the operators need for ordering and reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(rows: DataFrame) -> DataFrame:
    """Rows for costly parsing: in a partition per core at least.

    A small file is one partition and would keep one core busy; larger inputs
    have enough partitions and aren't shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream, each new file a new arrival.

    A table may be one Parquet file or a folder of them; a file stream
    watches a folder, so a single-file table is watched through its
    folder with a file-name filter."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def read_topic(spark: SparkSession, topic: str, options: dict[str, str], starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic as a stream of string records.

    With the option ``includeHeaders``, ``source`` tells what a record was made
    from (see ``write_topic``); a batch of such records goes through ``without_repeats``.

    Security and client options are passed through with their ``kafka.``
    prefix.  The result has the record schema, so the operators do not care
    whether records came from a broker or from files."""
    raw = (
        spark.readStream.format("kafka")
        .options(**options)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    columns = ["topic", "partition", "offset", "timestamp", *(F.col(c).cast("string").alias(c) for c in ("key", "value"))]
    if "headers" in raw.columns:
        source = F.filter("headers", lambda header: header["key"] == "source")
        columns.append(F.try_element_at(source, F.lit(1))["value"].cast("string").alias("source"))
    return raw.select(*columns)


def write_topic(records: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Publish key/value records to a Kafka topic, every record acknowledged.

    Kafka keeps what a failed write has sent already, so the retry repeats it.
    Where records have a ``source`` that names what each was made from, it goes
    along as a header, and ``read_topic`` users drop the repeats by it."""
    columns = [F.col("key").cast("string"), F.col("value").cast("string")]
    if "source" in records.columns:
        header = F.struct(F.lit("source").alias("key"), F.col("source").cast("binary").alias("value"))
        columns.append(F.array(header).alias("headers"))
    (
        records.select(*columns)
        .write.format("kafka")
        .options(**options)
        .option("kafka.acks", "all")
        .option("kafka.retries", "3")
        .option("topic", topic)
        .save()
    )


def write_topic_files(records: DataFrame, topic: str, folder: str) -> None:
    """Publish key/value records to a folder that stands for a message bus, one subfolder per topic.

    ``source`` names what a record was made from, as in ``write_topic``."""
    source = F.col("source") if "source" in records.columns else F.lit(None)
    keyed = records.select(F.col("key").cast("string"), F.col("value").cast("string"), source.cast("string").alias("source"))
    keyed.write.mode("append").parquet(f"{folder}/topic={topic}")


def read_topic_files(spark: SparkSession, topic: str, folder: str) -> DataFrame:
    """The key and value of all records published to a topic's folder; those of one source count once."""
    records = spark.read.schema("key string, value string, source string").parquet(f"{folder}/topic={topic}")
    return without_repeats(records).select("key", "value")


def without_repeats(records: DataFrame) -> DataFrame:
    """Records without those that were published again under the same ``source``; a null source names nothing."""
    named = F.col("source").isNotNull()
    return records.where(named).dropDuplicates(["source"]).unionByName(records.where(~named))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: file, line_no (from 1), line.

    Large files are read in splits by several tasks.  A split numbers its own lines;
    the lines of the splits before it, counted in a pass of their own, are added.  A
    line break is a line feed, with or without a carriage return before it."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
        # Rises by one per line within a task, whose lines come in the order of its files and splits.
        F.monotonically_increasing_id().alias("nth"),
    )
    splits = lines.groupBy("file", "split").agg(F.count("*").alias("lines"), F.min("nth").alias("first"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines")
    line_no = (F.col("before") + F.col("nth") - F.col("first") + 1).cast("bigint")
    return lines.join(splits, ["file", "split"]).select("file", line_no.alias("line_no"), "line")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per feed file: path, modified_at, content (the whole file)."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )
