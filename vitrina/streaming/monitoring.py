"""Alert rules over samples as they arrive.

An evaluation is final once samples ``lateness_s`` seconds newer have arrived.  Each
batch evaluates the times that it made final, on stored samples no older than the
rules look back.  Work and memory so follow the longest hold, and not the history,
and the rules are the same functions that evaluate a table of samples.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.functions.time import epoch_seconds
from vitrina.operators.alerts import STEP_SECONDS
from vitrina.operators.metrics import clean_samples
from vitrina.streaming.jobs import start_batches

_SAMPLES = "metric string, labels map<string,string>, ts timestamp_ntz, value double, hour bigint, batch_id bigint"
_HOUR = 3600


def run_alert_rules(
    samples_stream: DataFrame,
    rules: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    lateness_s: int = 120,
    looks_back_s: int = 900,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write what ``rules(clean samples)`` fires to ``out_dir/firing``, each evaluation once.

    ``rules`` gives rows with the evaluation time ``ts`` and may use samples up to
    ``looks_back_s`` seconds before it.  Samples that come later than ``lateness_s``
    after newer ones are only seen by evaluations that aren't final yet."""
    spark = samples_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(epoch_seconds("ts") / _HOUR).cast("bigint")
        arrived = batch.withColumns({"hour": hour, "batch_id": F.lit(batch_id).cast("bigint")})
        by_hour = arrived.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id")
        by_hour.parquet(f"{out_dir}/samples")
        newest = batch.agg(F.max(epoch_seconds("ts"))).first()[0]
        read_until = lambda of: spark.read.schema("final double").parquet(f"{out_dir}/final/{of}").first()[0]
        before = read_until(batch_id - 1) if batch_id else None
        final = before if newest is None else (newest - lateness_s) // STEP_SECONDS * STEP_SECONDS
        final = final if before is None else max(before, final)
        samples = spark.read.schema(_SAMPLES).parquet(f"{out_dir}/samples").where(F.col("batch_id") <= batch_id)
        at = epoch_seconds("ts")
        if before is not None:
            samples = samples.where((F.col("hour") >= (before - looks_back_s) // _HOUR) & (at > before - looks_back_s))
        firing = rules(clean_samples(samples.drop("hour", "batch_id"))).where(at <= F.lit(final))
        firing = firing if before is None else firing.where(at > before)
        firing.write.mode("overwrite").parquet(f"{out_dir}/firing/batch_id={batch_id}")
        spark.createDataFrame([(final,)], "final double").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/final/{batch_id}")

    return start_batches(samples_stream, checkpoint, handle, trigger or {"processingTime": f"{STEP_SECONDS} seconds"}, "alert_rules")


def read_firing(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts that fired at evaluations that are final."""
    return spark.read.parquet(f"{out_dir}/firing").drop("batch_id")
