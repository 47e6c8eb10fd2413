import os
from itertools import permutations

import duckdb
import pytest

from vitrina.llm import queries
from vitrina.llm.filter_audit import FILTERS, audit_filters, measured_documents
from vitrina.llm.term_matrix import row_totals, term_matrix

DOCS = "doc_id long, text string, lang string, filter string"


@pytest.mark.parametrize("hash_bits", [63, 2])  # with 2 bits, most words share a hash
def test_matrix_counts_words_exactly(spark, hash_bits):
    texts = ["  b a\tb\x0b", None, "", "a\xa0a a A", "\x1c x\x1c", "c " * 50, "b b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("struct(doc_id) AS row", "text")
    matrix, dictionary = term_matrix(docs.coalesce(1), 40, hash_bits)
    word = {r.id: r.word for r in dictionary.collect()}
    assert len(word) == len(set(word.values())) == 7
    cells = {}
    for shard in matrix.collect():
        starts, columns, counts = (memoryview(bytes(b)).cast(kind) for b, kind in zip(shard[1:], "qqi"))
        for row, a, b in zip(shard.rows, starts, starts[1:]):
            cells[row.doc_id] = {word[c]: n for c, n in zip(columns[a:b], counts[a:b])}
    assert cells[0] == {"b": 2, "a": 1} and cells[1] == cells[2] == {} and cells[5] == {"c": 50} and cells[6] == {"b": 2}
    assert cells[3] == {"a\xa0a": 1, "a": 1, "A": 1} and cells[4] == {"\x1c": 1, "x\x1c": 1}
    totals = {r.row.doc_id: (r.n_words, r.n_distinct) for r in row_totals(docs, 40, hash_bits).collect()}
    assert totals == {d: (sum(c.values()), len(c)) for d, c in cells.items()}


def test_audit_equals_applying_filters_one_by_one(spark):
    long, symbols = " ".join(f"w{i}" for i in range(200)), "a | b"
    docs = [
        (1, long, "en", "x"), (2, long, "en", "x"), (3, symbols, "en", "x"), (4, symbols, None, "x"), (5, None, "", "x"),
        (6, "", "en", "x"), (7, "W " * 300, "de", "x"), (8, long + " |", "de", "x"), (8, long + " |", "de", "x"), (None, long, "de", "x"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, None), (4, None, 1), (99, 1, 1)]
    frame = spark.createDataFrame(docs, DOCS)
    got = audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    fails = {
        "A": lambda d, t: len(t.split()) < 200,
        "B": lambda d, t: 100 * len(set(t.split())) < 50 * len(t.split()),
        "C": lambda d, t: 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t),
        "D": lambda d, t: any(c in t for c in "#$%&*|"),
        "E": lambda d, t: d is not None and any(e is not None and e < d and (u or "") == t for e, u, *_ in docs),
    }
    good, toxic, want = {1, 2}, {2, 4}, {}
    for part in ("", "de", "en"):
        rows = [(d, {f for f in fails if fails[f](d, t or "")}) for d, t, lang, _ in docs if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = list(rows)
            for step, f in enumerate(order, 1):
                removed, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                want[part, "".join(order), step] = (
                    len(left), len(removed), sum(f in r[1] for r in rows) - len(removed), sum(r[1] == {f} for r in rows),
                    sum(r[0] in good for r in removed), sum(r[0] in toxic for r in removed),
                )
    assert {(r.part, r.filter_order, r.step): tuple(r[4:10]) for r in got} == want
    for part in ("", "de", "en"):
        for f in "ABCDE":
            total = sum(v[1] for (p, order, step), v in want.items() if p == part and order[step - 1] == f)
            assert {r.shapley for r in got if r.part == part and r.filter == f} == {total}


def test_audit_equals_its_sql(spark, tiny):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tiny, name)}.parquet')")
    found = con.execute(queries.reference_sql()["filter_interactions"])
    columns = [c[0] for c in found.description]
    got = queries.filter_interactions(spark, tiny).select(*columns)
    assert sorted(map(tuple, got.collect())) == sorted(found.fetchall())


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"), FILTERS).count() == 0
    assert measured_documents(docs).count() == 0
