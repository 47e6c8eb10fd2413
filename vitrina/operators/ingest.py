"""Feed and blocklist ingestion: validation, block events, feed files, blocklist files.

A message is named by (topic, partition, offset); redelivered copies are
identical rows, so deduplication keys on those three columns only and never
merges the same product republished at another offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions import json as J
from vitrina.functions.text import trim_control

MESSAGE_KEY = ["topic", "partition", "offset"]


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per message; redelivered copies collapse, nothing else merges."""
    return records.dropDuplicates(MESSAGE_KEY)


def classify_records(records: DataFrame) -> DataFrame:
    """Adds ``status`` (valid, null_value, malformed, missing_id) and ``product_id``.

    A value is valid when it is one strict JSON object whose last
    ``product_id`` member is not JSON null; the id is a string's content or
    else the member's compact JSON text.  The key plays no part."""
    value = F.col("value")
    is_obj = J.is_json_object(value)
    pid = J.members_as_text(value, ["product_id"])["product_id"]
    status = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~is_obj, F.lit("malformed"))
        .when(pid.isNull(), F.lit("missing_id"))
        .otherwise(F.lit("valid"))
    )
    return records.withColumn("status", status).withColumn(
        "product_id", F.when(F.col("status") == "valid", pid)
    )


def product_record_validation(feed: DataFrame) -> DataFrame:
    """Every distinct feed record with its status and extracted id."""
    return classify_records(dedup_records(feed)).select("partition", "offset", "status", "product_id")


def valid_records(feed: DataFrame) -> DataFrame:
    """Distinct valid feed records with all record columns and ``product_id``."""
    return classify_records(dedup_records(feed)).where(F.col("status") == "valid").drop("status")


def rejected_records(feed: DataFrame) -> DataFrame:
    """Quarantine rows: the original record and its reject reason."""
    return (
        classify_records(dedup_records(feed))
        .where(F.col("status") != "valid")
        .select(*MESSAGE_KEY, "timestamp", "key", "value", F.col("status").alias("reason"))
    )


def block_event_ids(blocks: DataFrame) -> DataFrame:
    """Blocked id of every usable blocklist record; tombstones and bad values are skipped."""
    return (
        classify_records(dedup_records(blocks))
        .where(F.col("status") == "valid")
        .select("partition", "offset", "timestamp", "product_id")
    )


def blocked_id_set(events: DataFrame) -> DataFrame:
    """Set of blocked ids with the first block time and the number of events."""
    return events.groupBy("product_id").agg(
        F.min("timestamp").alias("first_blocked_at"), F.count(F.lit(1)).alias("events")
    )


def feed_key_payload_mismatch(feed: DataFrame) -> DataFrame:
    """Valid records whose key is null or differs from the payload id."""
    v = valid_records(feed)
    kind = F.when(F.col("key").isNull(), F.lit("null_key")).when(F.col("key") != F.col("product_id"), F.lit("different"))
    return v.select("partition", "offset", "key", "product_id", kind.alias("kind")).where(F.col("kind").isNotNull())


def feed_record_lateness(feed: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Per partition: records, late records and the largest lateness in seconds.

    A record is late when a record of lower offset in its partition carries
    a later timestamp.  The running maximum over offsets is computed in
    offset chunks so no task holds a whole topic partition: each chunk
    scans its own rows, and a small table of chunk maxima supplies the
    maximum of everything before the chunk."""
    recs = dedup_records(feed).select("partition", "offset", "timestamp").withColumn(
        "chunk", F.floor(F.col("offset") / F.lit(chunk_offsets))
    )
    within = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("prev_in_chunk", F.max("timestamp").over(within))
    chunk_max = recs.groupBy("partition", "chunk").agg(F.max("timestamp").alias("chunk_max"))
    before = Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.withColumn("prev_chunks", F.max("chunk_max").over(before)).drop("chunk_max")
    prev = F.greatest(F.col("prev_in_chunk"), F.col("prev_chunks"))
    lateness = F.when(prev > F.col("timestamp"), F.unix_micros(prev) - F.unix_micros(F.col("timestamp")))
    scored = recs.join(prefix, ["partition", "chunk"], "left").withColumn("lateness_us", lateness)
    return scored.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lateness_us").alias("late"),
        F.coalesce(F.max("lateness_us") / F.lit(1e6), F.lit(0.0)).cast("double").alias("max_lateness_s"),
    )


# ---------------------------------------------------------------- feed files


def _file_elements(files: DataFrame) -> DataFrame:
    content = F.col("content")
    status = (
        F.when(J.is_json_array(content), F.lit("array"))
        .when(J.is_json(content), F.lit("not_array"))
        .otherwise(F.lit("broken"))
    )
    return files.withColumn("status", status).withColumn(
        "elements_", F.when(F.col("status") == "array", J.array_elements(content))
    )


def feed_array_rows(files: DataFrame) -> DataFrame:
    """One row per element of each file whose content is one JSON array."""
    return (
        _file_elements(files)
        .select("path", F.posexplode("elements_").alias("pos", "element"))
        .select("path", F.col("pos").cast("int"), F.coalesce("element", F.lit("null")).alias("element"))
    )


def _element_id(element):
    is_obj = F.coalesce(F.regexp_like(element, F.lit(r"^\{")), F.lit(False))
    return F.when(is_obj, J.members_as_text(element, ["product_id"])["product_id"])


def feed_file_validation(files: DataFrame) -> DataFrame:
    """Per file: array / not_array / broken, the element count and elements without an id."""
    e = _file_elements(files)
    without = F.size(F.filter("elements_", lambda x: _element_id(x).isNull()))
    return e.select(
        "path",
        "status",
        F.coalesce(F.size("elements_"), F.lit(0)).cast("bigint").alias("elements"),
        F.coalesce(without, F.lit(0)).cast("bigint").alias("without_id"),
    )


def feed_file_records(files: DataFrame) -> DataFrame:
    """Keyed feed records, one per array element: the product id as key and the
    element as compact one-line JSON as value.  Elements without an id keep a
    null key, so validation rejects them downstream instead of failing the run."""
    rows = feed_array_rows(files)
    return rows.select(
        "path",
        F.col("pos").alias("position"),
        _element_id(F.col("element")).alias("key"),
        F.col("element").alias("value"),
    )


# ---------------------------------------------------------------- blocklist files


def normalize_blocklist(lines: DataFrame) -> DataFrame:
    """Block events from blocklist text lines: trim U+0000..U+0020, delete every
    comma and space, drop empty results, wrap as ``{"product_id": id}``."""
    pid = F.translate(trim_control(F.col("line")), ", ", "")
    out = lines.select("file", "line_no", pid.alias("product_id")).where(F.col("product_id") != "")
    return out.withColumn(
        "value", F.to_json(F.struct(F.col("product_id")), {"ignoreNullFields": "false"})
    )


def blocklist_sync_gaps(file_events: DataFrame, blocked: DataFrame) -> DataFrame:
    """Ids present only in the blocklist files or only on the blocklist topic."""
    f = file_events.select("product_id").distinct().withColumn("in_file", F.lit(True))
    t = blocked.select("product_id").distinct().withColumn("in_topic", F.lit(True))
    both = f.join(t, "product_id", "full_outer")
    side = F.when(F.col("in_topic").isNull(), F.lit("file_only")).when(F.col("in_file").isNull(), F.lit("topic_only"))
    return both.select("product_id", side.alias("side")).where(F.col("side").isNotNull())
