"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near-duplicates stays,
secrets are masked, sources are mixed to their weights, and the mix is packed
into sequences.  Each stage is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.llm import queries
from vitrina.llm.mixing import mixed_documents, repeating_weights
from vitrina.llm.near_text import drop_near_duplicates
from vitrina.llm.packing import pack_documents
from vitrina.llm.secrets import mask_secrets
from vitrina.llm.toxicity import drop_toxic
from vitrina.sources.tables import read_table
from vitrina.streaming.work import new_run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, lets pass."""
    model = queries.fitted_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, queries.TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    weigh = repeating_weights(queries.SOURCE_WEIGHTS)
    return mixed_documents(docs, weigh, queries.MIX_SHARE, queries.MOST_TIMES)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces with their token ids and their places in sequences of 2048 tokens."""
    return pack_documents(docs, queries.SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; the results stay in the shared checkpoint folder."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
