"""The catalogue dump's unquoted {k=v} form: import rules and rejects."""

from conftest import rows

from vitrina.operators import dump

# Catalogue lines made up for the test.
LINES = [
    "{product_id=1, name=Phone, description=big, bright, fast, price={amount=9.5, currency=EUR}, "
    "stock={available=3, reserved=1}, tags=[a, b], updated_at=2024-01-02T03:04:05Z}",
    "{product_id=2, name=x=y, name=last, tags=[], updated_at=2024-01-02T03:04:05+03:00}",
    "{product_id=3, stock={available=1.0, reserved=0}}",
    "{product_id=4, updated_at=2024-01-02T03:04:05}",
    "{name=no id}",
    "hello",
    '{"product_id":"5"}',
    " \t ",
    "  {product_id=6, name=null, description=}  ",
]


def _lines(spark):
    return spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(LINES)], "file string, line_no bigint, line string")


def test_import_rules(spark):
    cat = {r["line_no"]: r for r in dump.import_catalog(_lines(spark)).collect()}
    assert sorted(cat) == [1, 2, 9]
    one = cat[1]
    assert one["description"] == "big, bright, fast"
    assert (one["price_amount"], one["price_currency"]) == (9.5, "EUR")
    assert (one["stock_available"], one["stock_reserved"]) == (3, 1)
    assert one["tags"] == ["a", "b"]
    assert str(one["updated_at"]) == "2024-01-02 03:04:05"
    two = cat[2]
    assert two["name"] == "last"
    assert two["tags"] == []
    assert str(two["updated_at"]) == "2024-01-02 03:04:05"
    six = cat[9]
    assert six["name"] == "null" and six["description"] is None and six["price_amount"] is None


def test_rejects_give_first_reason_and_partition_the_lines(spark):
    lines = _lines(spark)
    rej = dict(rows(dump.catalog_rejects(lines), "line_no", "reason"))
    assert rej == {3: "bad_number", 4: "bad_timestamp", 5: "no_id", 6: "no_braces", 7: "no_id"}
    assert len(rej) + dump.import_catalog(lines).count() + 1 == len(LINES)


def test_parse_lists_members(spark):
    got = rows(dump.catalog_dump_parse(_lines(spark)).where("line_no = 2"), "name", "value")
    assert got == [("name", "last"), ("product_id", "2"), ("tags", "[]"), ("updated_at", "2024-01-02T03:04:05+03:00")]


def test_export_then_import_round_trip(spark):
    from vitrina.sources.tables import RECORD_SCHEMA

    value = '{"product_id":"7","name":"Lamp","price":{"amount":2.5,"currency":"USD"},"tags":["x","y"]}'
    recs = spark.createDataFrame([("t", 0, 0, None, None, value)], RECORD_SCHEMA)
    (line,) = [r["line"] for r in dump.export_lines(recs).collect()]
    assert line == "{product_id=7, name=Lamp, price={amount=2.5, currency=USD}, tags=[x, y]}"
    back = dump.import_catalog(spark.createDataFrame([("f", 1, line)], "file string, line_no bigint, line string"))
    (r,) = back.collect()
    assert (r["product_id"], r["name"], r["price_amount"], r["tags"]) == ("7", "Lamp", 2.5, ["x", "y"])


def test_pieces_equal_counting_brackets_one_by_one(spark):
    """Random text with deep and unbalanced brackets, made up for the test."""
    import random

    from pyspark.sql import functions as F

    from vitrina.functions import kv

    def plain(text):
        pieces, depth = [""], 0
        for c in text:
            if c == "," and depth == 0:
                pieces.append("")
                continue
            depth = depth + 1 if c in "{[" else max(depth - 1, 0) if c in "}]" else depth
            pieces[-1] += c
        return pieces

    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "b=", ",", "{", "}", "[", "]", " "], k=rng.randrange(1, 30))) for _ in range(3000)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("tokens", kv.tokens(F.col("text")))
    for row in frame.select("text", kv.cut_top_level(F.col("tokens")).alias("pieces")).collect():
        assert row["pieces"] == plain(row["text"]), row["text"]
