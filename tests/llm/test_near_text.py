import random

import numpy as np
import pytest

from vitrina.llm.components import components
from vitrina.llm.near_text import aligned_similarity, labelled_runs, near_duplicates

SCHEMA = "doc_id long, text string, class_id string, copy int"


def test_components_equal_a_search(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5), (-3, 7)]
    around = {}
    for a, b in links:
        if a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(around):
        todo = [start] if start not in expected else []
        while todo:
            x = todo.pop()
            if x not in expected:
                expected[x] = start
                todo += around[x]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and {r.id: r.component for r in found} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def longest_common_order(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    return table[-1, -1]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = [f"n{rng.randrange(99)}"] * rng.randrange(2)
    return words


def test_banded_alignment_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(200):
        words = [f"w{rng.randrange(30)}" for _ in range(rng.randrange(6, 60))]
        a, b = (labelled_runs(" ".join(w)) for w in (words, edited(rng, words, rng.randrange(4))))
        common = longest_common_order(a, b)
        full = common / (len(a) + len(b) - common)
        found = aligned_similarity(a, b, 0.8)
        assert found == pytest.approx(full) if full >= 0.8 else found < 0.8


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(3)
    docs, group = [], {}
    for g in range(60):
        words = [f"w{rng.randrange(2000)}" for _ in range(rng.randrange(80, 300))]
        for k in range(rng.choice([1, 2, 5])):
            group[len(docs)] = g
            docs.append((len(docs), " ".join(edited(rng, words, k and 1)), None, 1))
    half = docs[0][1].split()
    docs.append((900, " ".join(half[len(half) // 2 :] + half[: len(half) // 2]), "", 1))
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(4)).collect()}
    first = {}
    for i, g in group.items():
        assert found[i] == first.setdefault(g, i)


def test_pairs_within_a_large_template_family(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    template = words(170)
    docs = [(i, " ".join(template + words(30))) for i in range(600)]
    for i in range(0, 600, 5):
        docs.append((1000 + i, " ".join(docs[i][1].split()[:185] + words(15))))
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {i: i % 1000 for i, _ in docs}


def test_odd_rows(spark):
    long = "a b c d e f g " * 30_000
    docs = [(5, "x"), (6, "x"), (6, "x"), (7, "x "), (8, ""), (9, ""), (10, None), (11, None), (None, "x"), (12, long), (13, long + "z"), (14, "y")]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    expected = [(5, 5), (6, 5), (6, 5), (7, 5), (8, 8), (9, 8), (10, 10), (11, 11), (12, 12), (13, 12), (14, 14), (None, None)]
    assert sorted(map(tuple, found), key=lambda r: (r[0] is None, r)) == expected
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
