"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str], name: str, parts: int = 512) -> DataFrame:
    """``rows`` with a number from 0 in column ``name``, without gaps within each ``group``.

    Each group is numbered in ``parts`` hashed parts, shifted by the counts of
    the parts before, so that no task sorts a whole group.  ``rows`` is read
    twice and should be saved.  The group column may not be null."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, "_part").agg(F.count("*").alias("_count"))
    shifts = counts.select(group, "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        rows.withColumn("_within", within)
        .join(shifts, [group, "_part"])
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_part", "_within", "_before")
    )
