"""The catalogue dump: products as unquoted ``{k=v, ...}`` lines.

Import splits each line at top-level commas with a bracket-depth fold and
glues text without ``=`` back onto the value before it, so descriptions keep
their commas.  Typing rejects a line for a bad number or time instead of
guessing; rejected lines come back as data with the first reason that
applies.  Export renders JSON products in the same form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import json as J
from vitrina.functions import kv
from vitrina.functions.columns import fenced
from vitrina.functions.text import trim_control
from vitrina.operators.lake import local_time

# A Java-style decimal number and a Java-style int.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INTEGER = r"^[+-]?\d+$"


def _inner(lines: DataFrame) -> DataFrame:
    lines = lines.select("file", "line_no", trim_control(F.col("line")).alias("trimmed"))
    t = F.col("trimmed")
    braced = t.startswith("{") & t.endswith("}") & (F.length(t) >= 2)
    return lines.select(
        "file",
        "line_no",
        (t == F.lit("")).alias("blank"),
        F.when(braced, t.substr(F.lit(2), F.length(t) - 2)).alias("inner"),
    )


def catalog_dump_parse(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no, member name) with the raw value text."""
    parsed = fenced(kv.with_members(_inner(lines).where(F.col("inner").isNotNull()), "inner", "members"))
    return parsed.select("file", "line_no", F.explode("members").alias("m")).select(
        "file", "line_no", F.col("m.name").alias("name"), F.col("m.value").alias("value")
    )


def _number(text, pattern, cast):
    ok = F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False))
    return F.when(ok, text.try_cast(cast))


def _get(map_col: str, key: str):
    return F.try_element_at(F.col(map_col), F.lit(key))


def type_dump_lines(lines: DataFrame) -> DataFrame:
    """Typed catalogue rows with ``reason`` (null when accepted) for non-blank lines.

    Each stage is its own projection: the line's members, then the price
    and stock members, then the typed values, then the reason, so every
    fold runs once per row."""
    base = _inner(lines).where(~F.col("blank")).withColumn("inner_", F.coalesce(F.col("inner"), F.lit("")))
    fields = ["product_id", "name", "description", "brand", "category", "tags", "created_at", "updated_at"]
    step1 = kv.with_kv_map(base, "inner_", "m")
    step2 = step1.select(
        "file",
        "line_no",
        "inner",
        *[_get("m", f).alias(f) for f in fields],
        kv.strip_outer(_get("m", "price"), "{", "}").alias("price_"),
        kv.strip_outer(_get("m", "stock"), "{", "}").alias("stock_"),
    )
    step3 = kv.with_list_items(kv.with_kv_map(kv.with_kv_map(step2, "price_", "pm"), "stock_", "sm"), "tags", "tags")
    step4 = step3.select(
        "file",
        "line_no",
        "inner",
        "product_id",
        "name",
        "description",
        "brand",
        "category",
        "price_",
        "stock_",
        F.col("created_at").alias("created_raw"),
        F.col("updated_at").alias("updated_raw"),
        _number(_get("pm", "amount"), _NUMBER, "double").alias("price_amount"),
        _get("pm", "currency").alias("price_currency"),
        _number(_get("sm", "available"), _INTEGER, "int").alias("stock_available"),
        _number(_get("sm", "reserved"), _INTEGER, "int").alias("stock_reserved"),
        "tags",
        local_time(F.col("created_at")).alias("created_at"),
        local_time(F.col("updated_at")).alias("updated_at"),
    )
    c = F.col
    bad_number = (c("price_").isNotNull() & c("price_amount").isNull()) | (
        c("stock_").isNotNull() & (c("stock_available").isNull() | c("stock_reserved").isNull())
    )
    bad_ts = (c("created_raw").isNotNull() & c("created_at").isNull()) | (
        c("updated_raw").isNotNull() & c("updated_at").isNull()
    )
    reason = (
        F.when(c("inner").isNull(), F.lit("no_braces"))
        .when(c("product_id").isNull(), F.lit("no_id"))
        .when(F.coalesce(bad_number, F.lit(False)), F.lit("bad_number"))
        .when(F.coalesce(bad_ts, F.lit(False)), F.lit("bad_timestamp"))
    )
    typed = step4.select(
        c("file"),
        c("line_no").cast("bigint").alias("line_no"),
        "product_id",
        "name",
        "description",
        "brand",
        "category",
        "price_amount",
        "price_currency",
        "stock_available",
        "stock_reserved",
        "tags",
        "created_at",
        "updated_at",
        reason.alias("reason"),
    )
    return fenced(typed)


def import_catalog(lines: DataFrame) -> DataFrame:
    """Accepted catalogue rows; (file, line_no) is the catalogue order."""
    return type_dump_lines(lines).where(F.col("reason").isNull()).drop("reason")


def catalog_rejects(lines: DataFrame) -> DataFrame:
    return type_dump_lines(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "reason")


def latest_products(catalog: DataFrame) -> DataFrame:
    """Last entry per product id in catalogue order, with the entry count."""
    cols = ["file", "line_no", "name", "brand", "category", "price_amount", "updated_at"]
    return (
        catalog.groupBy("product_id")
        .agg(F.max_by(F.struct(*cols), F.struct("file", "line_no")).alias("r"), F.count(F.lit(1)).alias("entries"))
        .select("product_id", *[F.col(f"r.{c}").alias(c) for c in cols], "entries")
    )


def blocked_in_catalogue(catalog: DataFrame, blocked: DataFrame) -> DataFrame:
    """Catalogue entries whose id is on the blocklist (exact match)."""
    return catalog.join(blocked.select("product_id", "first_blocked_at"), "product_id").select(
        "file", "line_no", "product_id", "first_blocked_at"
    )


def export_lines(records: DataFrame) -> DataFrame:
    """Dump lines for records whose value is one JSON object, member order kept."""
    objs = records.where(J.is_json_object(F.col("value")))
    return objs.select("partition", "offset", kv.json_to_kv(F.col("value")).alias("line"))
