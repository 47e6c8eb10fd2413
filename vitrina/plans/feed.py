"""Feed, blocklist and gate jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import contracts, gate, ingest, search
from vitrina.sources.tables import read_table


def _feed(spark, d):
    return read_table(spark, d, "feed_records")


def _blocks(spark, d):
    return read_table(spark, d, "block_records")


def blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.blocked_id_set(ingest.block_event_ids(_blocks(spark, tables_dir)))


def feed_array_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_array_rows(read_table(spark, tables_dir, "feed_files"))


def feed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_file_validation(read_table(spark, tables_dir, "feed_files"))


def feed_file_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_file_records(read_table(spark, tables_dir, "feed_files"))


def blocklist_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_blocklist(read_table(spark, tables_dir, "blocklist_lines"))


def product_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.product_record_validation(_feed(spark, tables_dir))


def feed_record_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dedup_records(_feed(spark, tables_dir))


def feed_record_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_record_lateness(_feed(spark, tables_dir))


def feed_key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_key_payload_mismatch(_feed(spark, tables_dir))


def block_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.block_event_ids(_blocks(spark, tables_dir))


def blocked_id_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocked(spark, tables_dir)


def blocklist_sync_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.blocklist_sync_gaps(blocklist_file_events(spark, tables_dir), blocked(spark, tables_dir))


def drop_blocked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.drop_blocked_products(ingest.valid_records(_feed(spark, tables_dir)), blocked(spark, tables_dir))


def allowed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.allowed_records(ingest.valid_records(_feed(spark, tables_dir)), blocked(spark, tables_dir))


def gated_out_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.gated_out_records(ingest.valid_records(_feed(spark, tables_dir)), blocked(spark, tables_dir))


def gate_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.gate_outcome_counts(_feed(spark, tables_dir), blocked(spark, tables_dir))


def allowed_brand_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.allowed_brand_category_counts(allowed_records(spark, tables_dir))


def current_catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.current_snapshot(allowed_records(spark, tables_dir))


def approx_top_republished_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.approx_top_products(ingest.valid_records(_feed(spark, tables_dir)))


def record_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape violations of every feed and blocklist record, and of the search
    job's query-log, response and recommendation records derived from the
    request and catalogue tables.

    A product's recommendation record is the same in every answer, so it is
    checked once and reported for each."""
    from vitrina.plans.search import saved_search  # the search plan depends on this module

    results, cat = saved_search(spark, tables_dir)

    def as_records(df, topic):
        return df.select(
            F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.col("query_id").alias("offset"), "value"
        )

    derived = as_records(search.query_log_records(results), "userQuery").unionByName(
        as_records(search.response_records(results), "response")
    )
    topics = ingest.dedup_records(_feed(spark, tables_dir)).unionByName(ingest.dedup_records(_blocks(spark, tables_dir)))
    records = topics.select("topic", "partition", "offset", "value").unionByName(derived)
    products = search.with_recommendation_record(cat).withColumns({"topic": F.lit("recommendations"), "partition": F.lit(0), "offset": F.lit(0)})
    found = ["topic", "partition", "violations", "violation_count"]
    recommended = search.recommend(results, contracts.check_contract(products, keep=cat.columns), columns=found)
    return contracts.check_contract(records).unionByName(recommended.withColumnRenamed("query_id", "offset"))
