"""The operations of this package over a folder of tables, with their results as digests.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``, and returns
mostly a row per document, vector or piece."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import private_data, secrets
from vitrina.llm.filter_audit import audit_filters
from vitrina.llm.mixing import mix_sources, repeating_weights
from vitrina.llm.near_text import near_duplicates
from vitrina.llm.near_vectors import linked_vectors
from vitrina.llm.packing import pack_documents
from vitrina.llm.quality import fit_quality, score_quality
from vitrina.llm.ranked_search import ranked_search
from vitrina.llm.repeats import remove_repeated_passages
from vitrina.llm.shards import LAW, shard_documents
from vitrina.llm.spans import count_kind, listed
from vitrina.llm.top_products import quantized, top_products
from vitrina.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from vitrina.sources.tables import read_table

SHARDS = 40
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MOST_TIMES = 2.0
SEQUENCE_TOKENS = 2048
TOXIC_FROM = 0.3
GOOD_FROM = 0.3


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return top_products(quantized(read_table(spark, tables_dir, "embeddings")), "vec_id % 100 = 0", 10)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and the hash of the words left."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes."""
    found = shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)
    law, grown = F.lit(LAW).alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def _span_digests(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    counts = [count_kind(kind) for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed().alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return _span_digests(secrets.find_secrets(read_table(spark, tables_dir, "documents")), secrets.BASE_KINDS)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in as few sequences of 2048 tokens as best fit finds."""
    return pack_documents(read_table(spark, tables_dir, "documents"), SEQUENCE_TOKENS)


def _falls_on(doc_id: Column, parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose toxicity labels are never learned from."""
    return _falls_on(doc_id, 4, 2)


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the labelled documents that aren't held out."""
    return fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fitted_toxicity(docs, read_table(spark, tables_dir, "labels")))
    doc_id = F.col("row.doc_id")
    toxic = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select(doc_id.alias("doc_id"), is_held_out(doc_id).alias("held_out"), "score", toxic)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, repeating_weights(SOURCE_WEIGHTS), MIX_SHARE, MOST_TIMES)
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken)


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds addresses, cards, phones and accounts."""
    return _span_digests(private_data.find_private_data(read_table(spark, tables_dir, "documents")), private_data.BASE_KINDS)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicates of each embedding: how many, and the smallest id they lead to."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes at each place in each order, per language."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return audit_filters(docs, labels).drop("filter")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, by a model that never saw the labels of a fixed fifth of them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    docs, held_out = docs.select("doc_id", "text"), lambda doc_id: _falls_on(doc_id, 5, 0)
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out(F.col("doc_id"))), GOOD_FROM))
    doc_id, good = F.col("row.doc_id"), (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score", good)


def reference_sql() -> dict[str, str]:
    """DuckDB SQL over the same tables, by the name of the function whose result it states."""
    return {"filter_interactions": resources.files(__package__).joinpath("filter_audit.sql").read_text(encoding="utf-8")}
