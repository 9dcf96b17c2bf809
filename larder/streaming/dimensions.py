"""Dimensions kept current by a stream of delivery files.

Each micro-batch is cleaned and hashed like the batch load, reduced to one
row per key (latest arrival, then file name, then hash), merged into the
dimension.  A batch reads and writes only the parts of the dimension that hold
its keys.  The dimension remembers the last delivery of every key, so it ends
the same however the files fall into batches, in whatever order they come, and
when a batch is replayed after a failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clean import TypedFields, clean_columns
from larder.plans import gold, layers
from larder.schemas import ARRIVAL_COLUMN, ENTITIES, FILE_COLUMN, Entity
from larder.sources.parts import KeyedTable
from larder.streaming.sources import adaptive, run_available, stage_stream


def _cleaned(stream: DataFrame, entity: Entity) -> DataFrame:
    fields = TypedFields(stream)
    return stream.select(*clean_columns(fields, entity), F.col(FILE_COLUMN), F.col(ARRIVAL_COLUMN))


def stream_dimension(
    spark: SparkSession,
    entity: str | Entity,
    stage_root: str,
    dimension_root: str,
    checkpoint: str,
    start: DataFrame | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Merge every newly landed file of ``entity`` into its dimension and
    return the current dimension.

    All exporters of the entity are read as one stream: each is cleaned to
    the silver types first, so clashing delivered types never meet.
    ``start`` seeds a dimension that does not exist yet.
    """
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    table = KeyedTable(spark, dimension_root, gold.delivered_schema(spec), spec.key)
    if not table.exists() and start is not None:
        table.fill(start.withColumns({ARRIVAL_COLUMN: F.lit(None), FILE_COLUMN: F.lit(None)}))
    streams = [_cleaned(stage_stream(spark, stage_root, g, max_files), spec) for g in spec.feeds]
    rows = reduce(DataFrame.unionByName, streams)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        gold.merge_deliveries(table, layers.with_hash(adaptive(batch, spark), spec), spec)

    run_available(rows.writeStream.foreachBatch(each_batch), checkpoint, spark)
    return table.read().select(*spec.dimension_schema().names)
