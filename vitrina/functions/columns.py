"""Plan-shaping helpers for rows computed by long expression chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fenced(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a one-row generator.

    A filter on a derived column (such as a reject reason) is normally
    pushed below the projections that compute it, with each derived
    column inlined into the condition.  For parsers built from
    higher-order functions that copies whole folds into the filter and
    recomputes them.  Filters are never pushed through a generator's own
    output, so after this fence every column is computed once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
