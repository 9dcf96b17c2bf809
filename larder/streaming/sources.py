"""File streams over stage folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import DELIVERED_SCHEMAS, STAGE_FOLDERS


def stage_stream(spark: SparkSession, stage_root: str, group: str, max_files: int | None = None) -> DataFrame:
    """A stream of one exporter's files, oldest first, with its declared schema.

    Files are found recursively under the exporter's stage folder and taken
    in modification-time order, which is their arrival order; ``max_files``
    caps the files per micro-batch.
    """
    reader = spark.readStream.schema(DELIVERED_SCHEMAS[group]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{stage_root.rstrip('/')}/{STAGE_FOLDERS[group]}")


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def run_available(writer, checkpoint: str, spark: SparkSession | None = None) -> None:
    """Process every file available now, in micro-batches, then stop.

    Every micro-batch lists the files it takes.  Spark lists many paths
    with a job of up to 10 000 tasks; with batches of thousands of small
    delivery files that job costs far more than the listing itself, so
    while the stream runs the listing uses at most four tasks per core.
    """
    previous = None
    if spark is not None:
        previous = spark.conf.get(LISTING_PARALLELISM, None)
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING_PARALLELISM, str(min(10000, LISTING_TASKS_PER_CORE * cores)))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    finally:
        if spark is not None:
            if previous is None:
                spark.conf.unset(LISTING_PARALLELISM)
            else:
                spark.conf.set(LISTING_PARALLELISM, previous)


def adaptive(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """A micro-batch whose shuffles are sized at run time if ``spark``'s are.

    Streams run in a session of their own in which Spark turns that off, as
    state must keep its partitions.  A micro-batch handed to a function has
    none, and small ones would run hundreds of empty tasks.
    """
    setting = "spark.sql.adaptive.enabled"
    batch.sparkSession.conf.set(setting, spark.conf.get(setting))
    return batch
