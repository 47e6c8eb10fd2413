import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vitrina.llm import queries
from vitrina.llm.near_text import drop_near_duplicates

ODD = [
    (1, "one two three four five six", "en", "a", 27), (1, "one two three four five six", "en", "a", 27), (2, "one two three four five six", "en", None, 27),
    (3, None, None, None, None), (4, "", "en", "b", 0), (None, "no id", "en", "b", 5), (5, "w " * 30_000, "de", "b", 60_000),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_per_document(spark, tiny):
    n = spark.read.parquet(f"{tiny}/documents.parquet").count()
    for query in (queries.documents_without_repeats, queries.document_shards, queries.document_secrets, queries.document_classes,
                  queries.document_toxicity, queries.source_mix, queries.document_private_data):
        rows = query(spark, tiny).select("doc_id").collect()
        assert len(rows) == len({r.doc_id for r in rows}) == n, query.__name__


def test_one_document_of_a_class_stays(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 1, 3, 4, 5]


@pytest.mark.parametrize("rows", [ODD, []])
def test_pipeline_stages_take_odd_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert k == len(corpus_pipeline.STAGES) - 1 or out.columns == docs.columns, name
        out.write.parquet(os.path.join(tmp_path, str(k)))
        docs = spark.read.parquet(os.path.join(tmp_path, str(k)))
    assert bool(docs.count()) == bool(rows)


def test_pipeline_runs(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= queries.SEQUENCE_TOKENS


def test_packed_ids_are_those_of_the_mixed_texts(spark, tiny):
    rows = corpus_pipeline.run(spark, tiny).collect()
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    whole = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows if r.length < queries.SEQUENCE_TOKENS and not r.start}
    same = [ids == [*tokenizer.encode(texts[d] or "", add_special_tokens=False).ids, 0] for d, ids in whole.items()]
    assert sum(same) > 0.8 * len(same) > 0  # the others had secrets, which are masked
