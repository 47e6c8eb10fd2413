"""File sources read real files: line numbering and whole feed files."""

import os
import tempfile

from conftest import rows

from vitrina.operators import ingest
from vitrina.sources.tables import read_feed_files, read_text_lines


def test_text_lines_are_numbered_per_file(spark):
    d = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("1,\n\t2 \r\n\n3")
    with open(os.path.join(d, "b.txt"), "w") as f:
        f.write("x\n")
    got = rows(read_text_lines(spark, d), "line_no", "line")
    assert got == sorted([(1, "1,"), (2, "\t2 "), (3, ""), (4, "3"), (1, "x")], key=repr)
    events = rows(ingest.normalize_blocklist(read_text_lines(spark, d)), "product_id")
    assert events == [("1",), ("2",), ("3",), ("x",)]


def test_feed_file_is_read_whole(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    with open(os.path.join(d, "products.json"), "w") as f:
        f.write('[\n  {"product_id": "1"},\n  {"product_id": "2"}\n]\n')
    files = read_feed_files(spark, d)
    assert files.count() == 1
    assert rows(ingest.feed_file_records(files), "key") == [("1",), ("2",)]


def test_lines_of_a_file_in_many_splits_keep_their_numbers(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.txt").write_text("".join(f"{name}{k}{'x' * (k * 37 % 90)}\n" for k in range(1, 3001)))
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_text_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        found = lines.selectExpr("line_no", "regexp_extract(line, '^(.)([0-9]+)', 1) AS name", "int(regexp_extract(line, '^.([0-9]+)', 1)) AS k").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    assert len(found) == 6000 and all(r["line_no"] == r["k"] for r in found)
    assert {r["name"] for r in found} == {"a", "b"}
