"""The labelled texts here are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from vitrina.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, score string"


@pytest.fixture(scope="module")
def labelled(spark):
    """Insults often meet one group, which is also mentioned neutrally."""
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 60))]
        toxic = rng.random() < 0.2
        if toxic and rng.random() < 0.9:
            words.append(rng.choice(["blockhead", "dimwit", "dimwits"]))
        if rng.random() < (0.7 if toxic else 0.1):
            words.append("muslim")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), None))
    return spark.createDataFrame([*rows, (9000, None, 0, ""), (9001, "dimwit", None, ""), (None, "w1", 0, "")], SCHEMA)


def scores(spark, model, *texts):
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    return [r.score for r in sorted(score_toxicity(rows, model).collect(), key=lambda r: r.row.doc_id)]


def test_swapped_groups_change_the_score_less(spark, labelled):
    fair, plain = (fit_toxicity(labelled, labelled, fairness=f) for f in (10.0, 0.0))
    gap = lambda model: abs(float.__sub__(*scores(spark, model, "w1 w2 muslim", "w1 w2 jewish")))
    assert gap(fair) < 0.2 * gap(plain)
    insult, clean = scores(spark, fair, "W1, you DIMWIT!", "w1 w2 muslim")
    assert insult > 0.5 > 0.3 > clean


def test_odd_texts_and_columns(spark, labelled):
    model = fit_toxicity(labelled, labelled)
    null, empty, long, short = scores(spark, model, None, "", "w1 " * 100_000 + "dimwit", "w1 dimwit")
    assert null == empty and long == short
    kept = drop_toxic(labelled, model)
    assert kept.columns == labelled.columns and 0 < kept.count() < labelled.count()
    assert drop_toxic(labelled.limit(0), model).count() == 0


def test_without_rows_or_with_one_label(spark, labelled):
    for rows in (labelled.limit(0), labelled.where("toxic = 0")):
        assert scores(spark, fit_toxicity(rows, rows), "dimwit")[0] < 0.1


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(rows, rows.where(~held))
    found = score_toxicity(rows.where(held), model).select("row.toxic", "score").toPandas()
    assert (found.score[found.toxic == 1] >= 0.3).mean() > 0.85
    assert (found.score[found.toxic == 0] >= 0.3).mean() < 0.02
