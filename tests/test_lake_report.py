"""The lake scan and typing, and the brand/category report and its figures."""

import json

from conftest import rows

from vitrina.operators import lake, report


def _lines(spark, values):
    return spark.createDataFrame(
        [("p0+0", i + 1, v) for i, v in enumerate(values)], "path string, line_no int, value string"
    )


# Lake values made up for the test.
LAKE = [
    '{"product_id":"1","brand":"B","category":"C","price":{"amount":1.5},"updated_at":"2024-01-01T00:00:00Z"}',
    '{"product_id":"2","brand":"B","category":"C","price":{"amount":"1,5"}}',
    '{"product_id":"3","brand":null,"category":"C","stock":{"available":"7","reserved":null}}',
    '{"product_id":"4","brand":"unknown","category":"C","updated_at":"2024-01-01"}',
    '{"brand":"B","category":"C"}',
    "   ",
    "not json",
]


def test_lake_typing_rejects_bad_numbers_and_times(spark):
    typed = {r["line_no"]: r["reason"] for r in lake.type_lake_products(_lines(spark, LAKE)).collect()}
    assert typed == {1: None, 2: "bad_number", 3: "bad_number", 4: "bad_timestamp", 5: "no_id"}


def test_null_groups_stay_apart_from_unknown(spark):
    counts = report.brand_category_counts(_lines(spark, LAKE))
    got = rows(counts, "brand", "category", "product_count")
    assert got == sorted([("B", "C", 2), (None, "C", 1), ("unknown", "C", 1)], key=repr)
    lines = sorted(json.loads(r["line"])["brand"] for r in report.report_lines(counts).collect())
    assert lines == ["B", "unknown", "unknown"]
    (keys,) = report.distinct_brand_category_keys(counts).collect()
    assert (keys["brands"], keys["categories"]) == (3, 1)
    (total,) = report.total_products(counts).collect()
    assert total["total"] == 4
    (msg,) = report.report_message(report.report_lines(counts)).collect()
    assert msg["lines"] == 3 and msg["body"].count("\n") == 2


def test_top_groups_are_sorted_with_ties_by_key(spark):
    counts = spark.createDataFrame(
        [("a", "x", 5), ("b", "x", 9), (None, "x", 9), ("c", None, 1)], "brand string, category string, product_count bigint"
    )
    got = [(r["rank"], r["brand"]) for r in report.top_groups(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, None), (3, "a")]


def test_rewritten_records_and_spelling_variants(spark):
    vals = ['{"product_id":"1","brand":"Acme"}', '{"product_id":"1","brand":"Acme"}', '{"product_id":"2","brand":" ACME"}']
    lines = spark.createDataFrame(
        [("a", 1, vals[0]), ("b", 1, vals[1]), ("b", 2, vals[2])], "path string, line_no int, value string"
    )
    (rw,) = lake.lake_rewritten_records(lines).collect()
    assert (rw["first_path"], rw["copies"], rw["files"]) == ("a", 2, 2)
    (v,) = lake.brand_spelling_variants(lines).collect()
    assert (v["folded"], v["spellings"], v["records"]) == ("acme", 2, 3)
