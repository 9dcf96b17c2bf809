"""One entity's layers as lasting tables, each filled from the stored layer
below it: bronze from the stage, silver from bronze, the dimension from
silver.

The stored bronze and silver rows keep their file and arrival time, so the
merge can tell the latest delivery of a key without reading the stage again,
and files that land during a refresh cannot reach one layer but not another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans import gold, layers
from larder.plans.quarantine import unreadable_in_bronze
from larder.schemas import ARRIVAL_COLUMN, FILE_COLUMN, Entity
from larder.sources.bronze import land
from larder.sources.parts import KeyedTable
from larder.sources.tables import Warehouse


def replace_bronze(warehouse: Warehouse, groups: Sequence[DataFrame], entity: Entity, run_ts=None) -> DataFrame:
    """Replace the bronze table with the delivered rows of ``groups``."""
    return warehouse.overwrite(land(groups, run_ts, keep=(ARRIVAL_COLUMN,)), f"bronze_{entity.name}")


def replace_silver(warehouse: Warehouse, entity: Entity, run_ts=None, skip_unreadable: bool = False) -> DataFrame:
    """Replace the silver table with the cleaned rows of stored bronze.  A
    number that cannot be read fails the load, or with ``skip_unreadable``
    leaves its row out."""
    rows = warehouse.read(f"bronze_{entity.name}")
    if skip_unreadable:
        rows = rows.filter(~unreadable_in_bronze(entity))
    return warehouse.overwrite(layers.silver(rows, entity, run_ts, keep=("filename", ARRIVAL_COLUMN)), f"silver_{entity.name}")


def dimension(warehouse: Warehouse, entity: Entity) -> KeyedTable:
    """The entity's stored dimension, with the last delivery of every key."""
    return KeyedTable(warehouse.spark, warehouse.path(f"gold_dim_{entity.name}"), gold.delivered_schema(entity), entity.key)


def merge_silver(warehouse: Warehouse, entity: Entity, run_ts=None, start: DataFrame | None = None) -> DataFrame:
    """Merge stored silver into the stored dimension and return the dimension.
    ``start`` seeds a dimension that does not exist yet."""
    table = dimension(warehouse, entity)
    if start is not None and not table.exists():
        table.fill(start.withColumns({ARRIVAL_COLUMN: F.lit(None), FILE_COLUMN: F.lit(None)}))
    silver = warehouse.read(f"silver_{entity.name}").withColumnRenamed("filename", FILE_COLUMN)
    gold.merge_deliveries(table, layers.with_hash(silver, entity), entity, run_ts, whole=True)
    return table.read().select(*entity.dimension_schema().names)
