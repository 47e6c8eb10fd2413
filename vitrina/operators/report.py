"""Products per brand and category, and the figures published with it.

The counts are computed once and reused by every figure; null keys stay
groups of their own and are written as ``unknown`` only when rendered,
so a null group and a real ``unknown`` group never merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions import json as J
from vitrina.operators.lake import lake_records


def brand_category_counts(lines: DataFrame) -> DataFrame:
    """Records with a non-null id per (brand, category) of the lake."""
    m = J.members_as_text(F.col("value"), ["brand", "category", "product_id"])
    recs = lake_records(lines).select(
        m["brand"].alias("brand"), m["category"].alias("category"), m["product_id"].alias("product_id")
    )
    return recs.groupBy("brand", "category").agg(F.count("product_id").alias("product_count"))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("records"))


def distinct_brand_category_keys(counts: DataFrame) -> DataFrame:
    """Distinct brands and categories, null counted as a value."""
    return counts.agg(
        F.count_distinct(F.struct("brand")).alias("brands"),
        F.count_distinct(F.struct("category")).alias("categories"),
    )


def total_products(counts: DataFrame) -> DataFrame:
    return counts.agg(F.coalesce(F.sum("product_count"), F.lit(0)).cast("bigint").alias("total"))


def report_lines(counts: DataFrame) -> DataFrame:
    """One JSON line per group, null keys written as unknown after grouping."""
    body = F.struct(
        F.coalesce("brand", F.lit("unknown")).alias("brand"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.col("product_count"),
    )
    return counts.select("brand", "category", F.to_json(body, {"ignoreNullFields": "false"}).alias("line"))


def report_message(lines: DataFrame) -> DataFrame:
    """All lines sorted by code point and joined by newlines into one body.

    The body is a single value by definition; its size is bounded by the
    number of brand and category groups, not by the lake."""
    return lines.agg(
        F.coalesce(F.array_join(F.sort_array(F.collect_list("line")), "\n"), F.lit("")).alias("body"),
        F.count("line").alias("lines"),
    )


def top_groups(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k groups with the most products; ties by brand then category, nulls last."""
    order = [F.desc("product_count"), F.asc_nulls_last("brand"), F.asc_nulls_last("category")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "brand", "category", "product_count"
    )
