"""Alerts for consumers that fall further and further behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.time import epoch_micros, from_epoch_seconds, step_ceiling

# The bean of the lag of one topic partition.
_LAG = (
    r"^kafka\.consumer<type=consumer-fetch-manager-metrics, client-id=([^,]+), topic=([^,]+), partition=([^,]+)><>records-lag\z"
)
_SERIES = ["instance", "client_id", "topic", "partition"]


def rising_lag_alerts(readings: DataFrame, step: int = 30, hold: int = 300) -> DataFrame:
    """One row per series and evaluation at which the lag has risen at every step for ``hold`` seconds.

    A reading counts for the one evaluation that sees it, and each rise supports
    the evaluations up to ``hold`` seconds later, so no task holds a whole series."""
    span = readings.agg(F.max(epoch_micros("ts")).alias("last"))
    series = [F.regexp_extract("source", _LAG, i + 1).alias(name) for i, name in enumerate(_SERIES[1:])]
    lags = readings.where(F.col("source").rlike(_LAG) & ~F.isnan("value")).select(
        "instance", *series, step_ceiling("ts", step).alias("at"), "ts", "value"
    )
    lags = lags.groupBy(*_SERIES, "at").agg(F.max_by("value", "ts").alias("lag"))
    lags = lags.join(F.broadcast(span), F.col("at") * 1_000_000 <= F.col("last")).drop("last")
    before = lags.select(*_SERIES, (F.col("at") + step).alias("at"), F.col("lag").alias("before"))
    rises = lags.join(before, [*_SERIES, "at"]).where("lag > before").drop("before")
    supports = F.explode(F.sequence(F.col("at"), F.col("at") + hold, F.lit(step)))
    held = rises.select(*_SERIES, supports.alias("at")).groupBy(*_SERIES, "at").agg(F.count(F.lit(1)).alias("n"))
    fires = rises.join(held.where(F.col("n") == hold // step + 1), [*_SERIES, "at"])
    return fires.select(from_epoch_seconds(F.col("at")).alias("ts"), *_SERIES, "lag")
