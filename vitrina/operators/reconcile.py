"""What the lake, the catalogue dump and the current catalogue say about each other."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions import json as J
from vitrina.functions.text import trim_control
from vitrina.functions.time import utc_day
from vitrina.operators.lake import lake_product_scan, lake_records


def stock_value(snapshot: DataFrame) -> DataFrame:
    """Products, stock counts and stock value per category and currency of the current catalogue.

    Counts that aren't whole numbers and amounts that aren't numbers add nothing."""
    v = J.with_variant(snapshot.select("value"), "value", "v")
    whole = lambda path: F.when(J.number_at("v", path) % 1 == 0, J.number_at("v", path))
    read = v.select(
        J.string_at("v", "$.category").alias("category"),
        F.upper(trim_control(J.string_at("v", "$.price.currency"))).alias("currency"),
        J.number_at("v", "$.price.amount").alias("amount"),
        whole("$.stock.available").alias("available"),
        whole("$.stock.reserved").alias("reserved"),
    )
    total = lambda values: F.coalesce(F.sum(values), F.lit(0))
    return read.groupBy("category", "currency").agg(
        F.count(F.lit(1)).alias("products"),
        total(F.col("available").cast("bigint")).alias("available"),
        total(F.col("reserved").cast("bigint")).alias("reserved"),
        total(F.col("amount") * F.col("available")).cast("double").alias("stock_value"),
    )


def daily_states(allowed: DataFrame) -> DataFrame:
    """Price and stock in each product's last record of each UTC day, and which record that is."""
    record = F.struct("timestamp", "partition", "offset")
    last = [F.max_by("value", record).alias("value"), F.max(record).alias("record")]
    daily = allowed.groupBy("product_id", utc_day("timestamp").alias("batch_date")).agg(*last)
    v = J.with_variant(daily, "value", "v")
    currency = F.upper(trim_control(J.string_at("v", "$.price.currency")))
    available, reserved = (J.number_at("v", f"$.stock.{name}").alias(name) for name in ("available", "reserved"))
    return v.select(
        "product_id",
        F.struct(J.number_at("v", "$.price.amount").alias("amount"), currency.alias("currency")).alias("price"),
        F.struct(available, reserved).alias("stock"),
        "record",
        "batch_date",
    )


def snapshot_changes(states: DataFrame) -> DataFrame:
    """What each day's states changed in the catalogue snapshot.

    A product's state meets that of the day before on which it was published.
    It has at most one per day however often it is published."""
    days = Window.partitionBy("product_id").orderBy("batch_date")
    earlier = states.select("*", *(F.lag(c).over(days).alias(f"old_{c}") for c in ("price", "stock")))
    known = F.col("old_price").isNotNull()
    price, stock = (known & ~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in ("price", "stock"))
    counts = {"inserted": ~known, "updated": known, "price_changed": price, "stock_changed": stock, "changed": price | stock}
    batches = earlier.groupBy("batch_date").agg(*(F.count_if(c).alias(name) for name, c in counts.items()))
    return batches.withColumn("products", F.sum("inserted").over(Window.orderBy("batch_date")))


def blocked_in_lake(lines: DataFrame, index: DataFrame, blocked: DataFrame) -> DataFrame:
    """Lake records whose product was blocked at or before the record's time.

    Records without a known time aren't listed."""
    records = lake_product_scan(lines).where(F.col("product_id").isNotNull()).select("path", "line_no", "product_id")
    timed = records.join(index.select("path", "line_no", "timestamp"), ["path", "line_no"])
    found = timed.join(blocked.select("product_id", F.col("first_blocked_at").alias("blocked_at")), "product_id")
    return found.where("blocked_at <= timestamp").select("path", "line_no", "product_id", "timestamp", "blocked_at")


def compare_sinks(lake_products: DataFrame, dump_products: DataFrame) -> DataFrame:
    """Products that only one sink has, or has with a later update."""

    def side(products: DataFrame, name: str) -> DataFrame:
        return products.groupBy("product_id").agg(
            F.count(F.lit(1)).alias(f"{name}_records"), F.max("updated_at").alias(f"{name}_updated_at")
        )

    both = side(lake_products, "lake").join(side(dump_products, "dump"), "product_id", "full_outer")
    in_lake, in_dump = F.col("lake_updated_at"), F.col("dump_updated_at")
    later = lambda a, b: a.isNotNull() & (b.isNull() | (a > b))
    status = (
        F.when(F.col("dump_records").isNull(), F.lit("lake_only"))
        .when(F.col("lake_records").isNull(), F.lit("dump_only"))
        .when(later(in_lake, in_dump), F.lit("lake_newer"))
        .when(later(in_dump, in_lake), F.lit("dump_newer"))
    )
    records = [F.coalesce(f"{name}_records", F.lit(0)).alias(f"{name}_records") for name in ("lake", "dump")]
    return both.select("product_id", status.alias("status"), *records, in_lake, in_dump).where("status is not null")


def _member_types(text: str) -> list[tuple[str, str]]:
    """Every path of one JSON object with its type; each pair once.

    Half a surrogate pair is no character, so in a name it becomes a question mark."""
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}
    found, todo = set(), [(None, json.loads(text, strict=False, parse_int=lambda digits: 0))]
    while todo:
        path, value = todo.pop()
        if path is not None:
            found.add((path.encode("utf-8", "replace").decode(), names[type(value)]))
        if isinstance(value, dict):
            todo += [(name if path is None else f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", member) for member in value]
    return sorted(found)


def inferred_schema(lines: DataFrame) -> DataFrame:
    """Every path in the lake's records with the types it takes and in how many records."""
    types = F.udf(_member_types, "array<struct<path:string,type:string>>", useArrow=True)
    found = lake_records(lines).select(F.inline(types("value")))
    return found.groupBy("path", "type").agg(F.count(F.lit(1)).alias("records"))
