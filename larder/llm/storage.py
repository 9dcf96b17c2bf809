"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import fresh_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts lineage, survives lost executors, and tells the planner the
    table's true size, so it broadcasts the table only when that is small.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(stored: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """A stored table for a join with much text: sent to every task when it has
    at most ``most_rows`` rows, so the text need not move; beyond that the
    planner joins the two sides by shuffling them."""
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def small_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> None:
    """Let the session hand texts to Python a few megabytes at a time, not
    64 as Spark does by default.  A limit that the session has set stays."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit) == f"{64 << 20}b":
        spark.conf.set(limit, str(most_bytes))
