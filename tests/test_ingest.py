"""Validation of feed and blocklist records, feed files and blocklist lines."""

from conftest import rows

from vitrina.operators import ingest
from vitrina.sources.tables import RECORD_SCHEMA

# Record values below are made up for the test; they mimic the feed's faults.
VALUES = [
    ('{"product_id":"1","name":"a"}', "valid", "1"),
    ('  {"product_id":"2"}\n', "valid", "2"),
    (None, "null_value", None),
    ('{"product_id":"3"', "malformed", None),
    ("{'product_id':'4'}", "malformed", None),
    ('[{"product_id":"5"}]', "malformed", None),
    ('{"name":"x"}', "missing_id", None),
    ('{"product_id":null}', "missing_id", None),
    ('{"product_id":77}', "valid", "77"),
    ('{"product_id":"8","product_id":"9"}', "valid", "9"),
    ('{"product_id":"10"} trailing', "malformed", None),
    ("", "malformed", None),
]


def _records(spark, values, topic="inputJsonStream"):
    data = [(topic, 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def test_classify_records(spark):
    recs = _records(spark, [v for v, _, _ in VALUES])
    got = {r["offset"]: (r["status"], r["product_id"]) for r in ingest.classify_records(recs).collect()}
    for i, (_, status, pid) in enumerate(VALUES):
        assert got[i] == (status, pid), VALUES[i]


def test_redelivered_copies_collapse_but_republished_products_stay(spark):
    v = '{"product_id":"1"}'
    recs = _records(spark, [v, v]).unionByName(_records(spark, [v]))
    assert ingest.dedup_records(recs).count() == 2


def test_blocklist_lines_normalize(spark):
    # Blocklist lines made up for the test.
    lines = spark.createDataFrame(
        [("f", 1, "123,"), ("f", 2, "\t 456 \t"), ("f", 3, "1, 2"), ("f", 4, "   "), ("f", 5, ","), ("f", 6, " 789")],
        "file string, line_no int, line string",
    )
    got = rows(ingest.normalize_blocklist(lines), "line_no", "product_id")
    assert got == [(1, "123"), (2, "456"), (3, "12"), (6, " 789")]


def test_feed_files_split_into_elements(spark):
    files = spark.createDataFrame(
        [
            ("a", None, '[{"product_id":"1"}, {"name":"x"}]'),
            ("b", None, "[]"),
            ("c", None, '{"product_id":"2"}'),
            ("d", None, "[{"),
        ],
        "path string, modified_at timestamp_ntz, content string",
    )
    v = {r["path"]: (r["status"], r["elements"], r["without_id"]) for r in ingest.feed_file_validation(files).collect()}
    assert v == {"a": ("array", 2, 1), "b": ("array", 0, 0), "c": ("not_array", 0, 0), "d": ("broken", 0, 0)}
    recs = rows(ingest.feed_file_records(files), "path", "position", "key")
    assert recs == [("a", 0, "1"), ("a", 1, None)]


def test_lateness_counts_records_behind_an_earlier_maximum(spark):
    from datetime import datetime

    ts = [datetime(2024, 1, 1, 0, 0, s) for s in (0, 5, 3, 10, 1)]
    recs = spark.createDataFrame([("t", 0, i, t, None, "x") for i, t in enumerate(ts)], RECORD_SCHEMA)
    (r,) = ingest.feed_record_lateness(recs, chunk_offsets=2).collect()
    assert (r["records"], r["late"], r["max_lateness_s"]) == (5, 2, 9.0)
