import random

import pytest

from vitrina.llm.repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, kept_text string"


def expected(docs, window):
    first = {}
    words = {i: (t or "").encode().split() for i, t in docs}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - window + 1):
            if first[tuple(w[at : at + window])] < i:
                gone.update(range(at, at + window))
        out[i] = (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["é x", "ß"]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    rows = []
    for i in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 80))]
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(5) :]
        rows.append((i * 7, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(1000, None), (1001, ""), (1002, rows[5][1]), (1003, " ".join(passage * 400)), (1004, "a " * 50), (2, "a " * 9)]
    return rows


@pytest.mark.parametrize("window", [5, 13])
def test_same_as_comparing_every_window(spark, docs, window):
    found = remove_repeated_passages(spark.createDataFrame([(*r, "x") for r in docs], SCHEMA).repartition(5), window)
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in found.collect()}
    assert got == expected(docs, window)


def test_removed_intervals_are_maximal(spark):
    text = " ".join(f"w{i}" for i in range(20))
    found = remove_repeated_passages(spark.createDataFrame([(1, text), (2, f"x y {text} z")], "doc_id long, text string"))
    row = next(r for r in found.collect() if r.doc_id == 2)
    assert (row.removed_from, row.removed_to, row.kept_text) == ([2], [22], "x y z")


def test_repeated_and_missing_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(15))
    rows = [(2**60 + 1, text), (2**60 + 1, text), (None, text), (None, None), (2**60 + 2, text)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (2**60 + 1, 0), (2**60 + 1, 0), (2**60 + 2, 15)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
