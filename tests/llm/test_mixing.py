import random

import pytest

from vitrina.llm.mixing import mix_sources, mixed_documents, repeating_weights, water_fill

WEIGH = repeating_weights((5, 2, 1))
SCHEMA = "doc_id long, text string, source string, size string, target int"


def test_water_filling_clamps_and_reshares():
    assert water_fill([100, 100, 100], [1, 1, 1], 150, 2) == [50, 50, 50]
    assert water_fill([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 260 / 3, 130 / 3])
    assert water_fill([10, 10], [1, 3], 100, 2) == [20, 20]
    assert water_fill([0, 10], [1, 1], 15, 2) == [0, 15]
    assert water_fill([], [], 0, 2) == []


def test_weights_follow_code_points_with_null_last():
    assert WEIGH([None, "b", "a", "é", ""]) == [2, 1, 2, 5, 5]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    return [
        (i, " x " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", "é", None]), "clash", 1) for i in range(3000)
    ] + [(3001, None, "a", None, None), (3002, "", "b", None, None), (None, "x y", "b", None, None), (3003, "z " * 900, "d", None, None)]


def test_taken_words_come_near_the_targets(spark, docs):
    rows = mix_sources(spark.createDataFrame(docs, SCHEMA), WEIGH).collect()
    assert len(rows) == len(docs)
    total = sum(len((d[1] or "").split(" ")) - 1 if d[1] and d[0] else len((d[1] or "").split()) for d in docs)
    assert sum(r["size"] for r in rows) == total
    for source in {r.row.source for r in rows}:
        own = [r for r in rows if r.row.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r.times for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1
        assert max(r.times for r in own) <= 2
    assert sum({r.row.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)


def test_reruns_agree_and_seeds_differ(spark, docs):
    frame = spark.createDataFrame(docs, SCHEMA)
    runs = [sorted((r.row.doc_id or -1, r.times) for r in mix_sources(frame.repartition(n), WEIGH, seed=s).collect()) for n, s in ((2, 0), (7, 0), (2, 1))]
    assert runs[0] == runs[1] != runs[2]


def test_mixed_documents_keep_the_columns(spark, docs):
    frame = spark.createDataFrame(docs, SCHEMA)
    mixed = mixed_documents(frame, WEIGH)
    assert mixed.columns == frame.columns
    assert mixed.count() == sum(r.times for r in mix_sources(frame, WEIGH).collect())
    assert mixed_documents(frame.limit(0), WEIGH).count() == 0
