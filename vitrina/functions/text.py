"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set that Java's String.trim() removes.
_CONTROL = "".join(map(chr, range(0x21)))


def trim_control(col: Column) -> Column:
    """Trim U+0000..U+0020 from both ends; Spark's trim() only strips spaces."""
    return F.btrim(col, F.lit(_CONTROL))


def blank_to_null(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)
