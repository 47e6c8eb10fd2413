"""Cutting lineage with data that survives the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrina.streaming.work import checkpoint_root, new_run_folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Spark removes the files with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table to the shared folder and read back: as ``saved``, but compressed."""
    folder = new_run_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
