"""The product lake: records landed as one JSON value per line.

Every line is its own record, however many a file holds, so the lake is
read as JSON Lines; a record written again after a sink restart counts
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions import json as J
from vitrina.functions.text import trim_control

# The declared product record: the shape the Avro lake stores.
PRODUCT_RECORD_DDL = (
    "product_id string, name string, description string, price struct<amount: double, currency: string>, "
    "category string, brand string, stock struct<available: int, reserved: int>, sku string, "
    "tags array<string>, images array<struct<url: string, alt: string>>, specifications map<string, string>, "
    "created_at string, updated_at string, index string, store_id string"
)

TOP_FIELDS = ["product_id", "name", "brand", "category", "updated_at"]

# Lake times: an ISO date-time that ends in Z or an offset.
ZONED_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$"
_ZONE = r"(Z|[+-]\d{2}:\d{2}(:\d{2})?)$"


def lake_records(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object, with path, line_no and value."""
    return lines.where(J.is_json_object(F.col("value"))).select("path", "line_no", "value")


def with_members(records: DataFrame, names: list[str]) -> DataFrame:
    m = J.members_as_text(F.col("value"), names)
    return records.select("*", *[m[n].alias(n) for n in names])


def lake_product_scan(lines: DataFrame) -> DataFrame:
    return with_members(lake_records(lines), TOP_FIELDS).drop("value")


def local_time(text):
    """Parse ``...Z`` or ``...+03:00`` and drop the zone without converting; else null."""
    local = F.regexp_replace(text, F.lit(_ZONE), F.lit(""))
    ok = F.coalesce(F.regexp_like(text, F.lit(ZONED_ISO)), F.lit(False))
    return F.when(ok, local.try_cast("timestamp_ntz"))


def type_lake_products(lines: DataFrame) -> DataFrame:
    """Typed product rows with a ``reason`` column, null for accepted records.

    Reasons: no_id, bad_number (amount not a JSON number, stock counts not
    whole JSON numbers), bad_timestamp (not an ISO date-time with a zone)."""
    recs = lake_records(lines)
    v = F.col("value")
    top = J.members_as_text(v, ["product_id", "name", "brand", "category", "created_at", "updated_at", "price", "stock"])
    typed = F.from_json(
        v,
        "price struct<amount double, currency string>, stock struct<available bigint, reserved bigint>, tags array<string>",
        J.STRICT,
    )
    price_txt = J.members_as_text(top["price"], ["amount", "currency"])
    stock_txt = J.members_as_text(top["stock"], ["available", "reserved"])
    amount_typed = F.from_json(top["price"], "amount double", J.STRICT)["amount"]
    avail_typed = F.from_json(top["stock"], "available bigint", J.STRICT)["available"]
    reserved_typed = F.from_json(top["stock"], "reserved bigint", J.STRICT)["reserved"]
    created = local_time(top["created_at"])
    updated = local_time(top["updated_at"])
    bad_number = (
        (price_txt["amount"].isNotNull() & amount_typed.isNull())
        | (stock_txt["available"].isNotNull() & avail_typed.isNull())
        | (stock_txt["reserved"].isNotNull() & reserved_typed.isNull())
    )
    bad_ts = (top["created_at"].isNotNull() & created.isNull()) | (top["updated_at"].isNotNull() & updated.isNull())
    reason = (
        F.when(top["product_id"].isNull(), F.lit("no_id"))
        .when(F.coalesce(bad_number, F.lit(False)), F.lit("bad_number"))
        .when(F.coalesce(bad_ts, F.lit(False)), F.lit("bad_timestamp"))
    )
    return recs.select(
        "path",
        "line_no",
        top["product_id"].alias("product_id"),
        top["name"].alias("name"),
        top["brand"].alias("brand"),
        top["category"].alias("category"),
        amount_typed.alias("price_amount"),
        price_txt["currency"].alias("price_currency"),
        avail_typed.alias("stock_available"),
        reserved_typed.alias("stock_reserved"),
        F.coalesce(typed["tags"], F.array().cast("array<string>")).alias("tags"),
        created.alias("created_at"),
        updated.alias("updated_at"),
        reason.alias("reason"),
    )


def lake_product_table(lines: DataFrame) -> DataFrame:
    return type_lake_products(lines).where(F.col("reason").isNull()).drop("reason")


def lake_product_rejects(lines: DataFrame) -> DataFrame:
    return type_lake_products(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "reason")


def lake_rewritten_records(lines: DataFrame) -> DataFrame:
    """Values held by more than one line, with where they first appear."""
    nonblank = lines.where(F.trim(F.col("value")) != "")
    return (
        nonblank.groupBy(F.sha2("value", 256).alias("value"))
        .agg(
            F.min(F.struct("path", "line_no")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("path").alias("files"),
        )
        .where(F.col("copies") > 1)
        .select(F.col("first.path").alias("first_path"), F.col("first.line_no").alias("first_line_no"), "copies", "files")
    )


def source_partition(path: str) -> Column:
    """The number N of the folder ``partition=N`` in a file's path, null without one."""
    return F.regexp_extract(path, "(?:^|/)partition=([0-9]+)/", 1).try_cast("int")


def sort_out_blocked(lines: DataFrame, blocked: DataFrame) -> DataFrame:
    """``lines`` with their ``product_id``, its ``first_blocked_at`` and their ``fate``: kept, blank or blocked.

    A product counts as blocked whenever it was.  Lines that aren't JSON or have no id are kept."""
    product_id = F.when(J.is_json_object(F.col("value")), J.members_as_text(F.col("value"), ["product_id"])["product_id"])
    found = lines.withColumn("product_id", product_id)
    found = found.join(blocked.select("product_id", "first_blocked_at"), "product_id", "left")
    fate = F.when(trim_control(F.col("value")) == "", F.lit("blank")).when(F.col("first_blocked_at").isNotNull(), F.lit("blocked"))
    return found.withColumn("fate", fate.otherwise(F.lit("kept")))


def lake_record_count(lines: DataFrame) -> DataFrame:
    pid = J.members_as_text(F.col("value"), ["product_id"])["product_id"]
    return lake_records(lines).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(pid).alias("with_id"),
        F.count(F.when(pid.isNull(), F.lit(1))).alias("without_id"),
    )


def lake_preview(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first n records in (path, line_no) order with their main fields."""
    cols = ["product_id", "name", "brand", "category"]
    return with_members(lake_records(lines), cols).drop("value").orderBy("path", "line_no").limit(n)


def infer_lake_schema(lines: DataFrame) -> DataFrame:
    """One row: the schema of all lake records merged by one aggregation
    (each task merges its records' types, then the partial schemas merge),
    the schema the preview reports."""
    records = J.with_variant(lake_records(lines), "value", "v")
    return records.agg(F.schema_of_variant_agg("v").alias("schema"), F.count(F.lit(1)).alias("records"))


def read_lake(spark, path: str, schema=None) -> DataFrame:
    """The lake's JSON Lines files as a table, with a declared schema or, by
    default, the schema Spark infers from all records."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


# White space for brand folding: Unicode separators and the ASCII/Latin-1 set.
_UNICODE_SPACE_EDGES = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def brand_spelling_variants(lines: DataFrame) -> DataFrame:
    """Brands that differ only in case or surrounding white space."""
    brand = J.members_as_text(F.col("value"), ["brand"])["brand"]
    b = lake_records(lines).select(brand.alias("brand")).where(F.col("brand").isNotNull())
    folded = F.lower(F.regexp_replace("brand", F.lit(_UNICODE_SPACE_EDGES), F.lit("")))
    return (
        b.groupBy(folded.alias("folded"))
        .agg(F.count_distinct("brand").alias("spellings"), F.count(F.lit(1)).alias("records"))
        .where(F.col("spellings") >= 2)
    )


def approx_distinct_products_by_brand(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct product ids per brand from mergeable HLL sketches (one pass,
    fixed memory per brand); small counts are exact in the sketch's list mode."""
    m = J.members_as_text(F.col("value"), ["brand", "product_id"])
    recs = lake_records(lines).select(m["brand"].alias("brand"), m["product_id"].alias("product_id"))
    return recs.groupBy("brand").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).cast("double").alias("products_estimate")
    )
