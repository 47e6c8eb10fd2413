import numpy as np

from vitrina.llm import queries
from vitrina.llm.quality import MEASURES, fit_quality, measure, score_quality

DOCS = "doc_id long, text string, score string"


def made_up(n):
    """Made-up texts: sentences, and one in five shouted, full of marks or repeating itself."""
    random = np.random.default_rng(5)
    for i in range(n):
        words = ["".join(random.choice(list("abcdefghij"), random.integers(2, 9))) for _ in range(random.integers(5, 200))]
        text = " ".join(words).capitalize() + "."
        poor = (text.upper(), text.replace(" ", " $%# "), (" ".join(words[:4]) + "\n") * 20)[i // 5 % 3]
        yield (i, poor, 0) if i % 5 == 0 else (i, text, 1)


def test_learns_from_preferences(spark):
    rows = list(made_up(600))
    docs = spark.createDataFrame([(d, t, "x") for d, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(d, q) for d, _, q in rows if d < 400], "doc_id long, quality int")
    scores = {r.row.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    unseen = [(scores[d] >= 0.3) == (q == 1) for d, _, q in rows if d >= 400]
    assert np.mean(unseen) > 0.97


def test_learns_from_every_label(spark):
    """Made-up texts, of which the poor ones come last in the order of their hashed ids."""
    ids = spark.range(21_000).selectExpr("id AS doc_id", "row_number() OVER (ORDER BY xxhash64(id)) > 20500 AS poor")
    docs = ids.selectExpr("doc_id", "if(poor, '$$ %% ## 11', 'A short and plain text.') AS text", "int(NOT poor) AS quality")
    scored = score_quality(docs, fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality")))
    assert scored.where("(score >= 0.3) != (row.quality = 1)").count() == 0


def test_held_out_documents_of_the_tables(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    found = queries.document_quality(spark, small).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95


def test_odd_texts_and_labels(spark):
    rows = [(1, "", None), (2, None, None), (2, None, None), (3, "a " * 100_000, None), (None, "word", None), (4, "\n \t", None)]
    docs = spark.createDataFrame(rows, DOCS)
    some = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (3, None), (None, 1)], "doc_id long, quality int")
    for labels in (some, some.where("quality = 1"), some.limit(0)):
        scored = score_quality(docs, fit_quality(docs, labels)).collect()
        assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
        assert len({r.score for r in scored if not (r.row.text or "").strip()}) == 1
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), some)).count() == 0


def test_measures_of_a_text():
    got = dict(zip(MEASURES, measure("Aa bb.\nAa bb.\ncc 12")))
    assert got["distinct words"] == 4 / 6 and got["words in repeated lines"] == 2 / 6 and got["most common word"] == 2 / 6
    assert got["lines with an end mark"] == 2 / 3 and got["capitals"] == 2 / 19 and got["digits"] == 2 / 19
