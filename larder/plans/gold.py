"""Gold dimensions: Type 1 customer and product dimensions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from larder.operators.latest import latest_per_key
from larder.operators.merge import DuplicateKeyError, change_detect, scd1_merge
from larder.operators.replay import replay_scd1, replay_scd2
from larder.plans.layers import MERGE_SOURCE_ORDER
from larder.schemas import ARRIVAL_COLUMN, CUSTOMERS, FILE_COLUMN, PRODUCTS, Entity
from larder.sources.parts import KeyedTable
from larder.sources.tables import SnapshotStore

CUSTOMER_DIM_SCHEMA = CUSTOMERS.dimension_schema()
PRODUCT_DIM_SCHEMA = PRODUCTS.dimension_schema()


def empty_dimension(spark: SparkSession, entity: Entity) -> DataFrame:
    return spark.createDataFrame([], entity.dimension_schema())


def merge_source(hashed: DataFrame, entity: Entity) -> DataFrame:
    """One row per key: the latest (arrival, file name, hash) delivery."""
    return latest_per_key(hashed, [entity.key], MERGE_SOURCE_ORDER, entity.attributes + ["hash_diff"])


def merge_dimension(target: DataFrame, source: DataFrame, entity: Entity, run_ts=None) -> DataFrame:
    """The entity's dimension after one Type 1 merge of ``source``."""
    return scd1_merge(target, source, entity.key, entity.dimension_schema(), run_ts)


def commit_merge(store: SnapshotStore, target: DataFrame, source: DataFrame, entity: Entity, run_ts=None) -> DataFrame:
    """Merge ``source`` into ``target`` and write the result as the store's
    next snapshot.

    The source is computed once and kept (memory, spilling to disk) for
    both the key check and the merge; a lost executor recomputes its part
    from lineage.
    """
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return store.commit(merge_dimension(target, source, entity, run_ts))
    finally:
        source.unpersist()


def delivered_schema(entity: Entity) -> StructType:
    """The dimension with the last delivery of every key."""
    return StructType([*entity.dimension_schema().fields, StructField(ARRIVAL_COLUMN, TimestampNTZType()), StructField(FILE_COLUMN, StringType())])


def changed_parts(table: KeyedTable, source: DataFrame) -> list[str]:
    """Parts in which ``source`` has other last deliveries than the dimension.

    Both sides are added up part by part as hashes of key and delivery, so no
    row of either side is moved to find out.
    """
    def sums(rows: DataFrame, sign: int) -> DataFrame:
        delivery = F.xxhash64(table.key, ARRIVAL_COLUMN, FILE_COLUMN, "hash_diff").cast("decimal(20,0)")
        return rows.filter(F.col(ARRIVAL_COLUMN).isNotNull()).select(table.part().alias("part"), (F.lit(sign) * delivery).alias("s"), F.lit(sign).alias("n"))

    both = sums(table.read(), -1).union(sums(source, 1)).groupBy("part").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return [r["part"] for r in both.filter("s <> 0 or n <> 0").collect()]


def merge_deliveries(table: KeyedTable, hashed: DataFrame, entity: Entity, run_ts=None, whole: bool = False) -> None:
    """Merge cleaned, hashed deliveries into a dimension kept in parts (with
    :func:`delivered_schema`).

    Only parts that hold a delivered key are read and written.  Deliveries may
    come in any order and again: the latest one of each key decides.  ``whole`` says that
    these are all deliveries so far, as after a full load; then parts without
    a new one are left alone.
    """
    delivery = (ARRIVAL_COLUMN, FILE_COLUMN)
    source = latest_per_key(hashed, [entity.key], MERGE_SOURCE_ORDER, [*entity.attributes, "hash_diff", *delivery])
    if not whole:
        # The parts are told by the keys alone, so the rows are read and reduced once, by the merge.
        touched = table.parts_of(hashed)
        if None in touched:
            raise DuplicateKeyError(f"merge source: key {entity.key} is NULL")
        if touched:
            merged = scd1_merge(table.read(touched), source, entity.key, table.schema, run_ts, check_key=False, delivery=delivery)
            table.replace(merged, table.part(), touched)
        return
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = changed_parts(table, source)
        if touched:
            source_part = source.filter(table.part().isin(touched))
            merged = scd1_merge(table.read(touched), source_part, entity.key, table.schema, run_ts, delivery=delivery)
            table.replace(merged, table.part(), touched)
    finally:
        source.unpersist()


def classify_keys(target: DataFrame, source: DataFrame, entity: Entity) -> DataFrame:
    """insert / update / unchanged / retained for every key of either side."""
    return change_detect(target, source, entity.key)


def _replayed(replay, start: DataFrame | None, hashed: DataFrame, entity: Entity) -> DataFrame:
    return replay(
        start,
        hashed.select(entity.key, *entity.attributes, "hash_diff", FILE_COLUMN, ARRIVAL_COLUMN),
        entity.key,
        entity.dimension_schema(),
        arrival=ARRIVAL_COLUMN,
        tie_break=(FILE_COLUMN, "hash_diff"),
    )


def replay_dimension(start: DataFrame | None, hashed: DataFrame, entity: Entity) -> DataFrame:
    """The dimension as hourly merges of every delivery instant would keep it."""
    return _replayed(replay_scd1, start, hashed, entity)


def dimension_history(start: DataFrame | None, hashed: DataFrame, entity: Entity) -> DataFrame:
    """Every version those merges wrote, with the interval it was valid in."""
    return _replayed(replay_scd2, start, hashed, entity)


def dimension_as_of(start: DataFrame | None, hashed: DataFrame, entity: Entity, instant) -> DataFrame:
    """The replayed dimension using only deliveries that arrived by ``instant``."""
    cutoff = F.lit(str(instant)).cast("timestamp_ntz")
    return replay_dimension(start, hashed.filter(F.col(ARRIVAL_COLUMN) <= cutoff), entity)


def attribute_changes(target: DataFrame, source: DataFrame, entity: Entity) -> DataFrame:
    """One row per (key, attribute) the merge's update branch overwrites with
    a different value: ``column_name``, ``old_value``, ``new_value`` as text.

    Only keys whose hash differs are updated; a key whose hash changed while
    an attribute kept its value lists only the attributes that did change.
    """
    key = entity.key
    t = target.select(key, "hash_diff", *[F.col(a).cast("string").alias(f"t_{a}") for a in entity.attributes])
    s = source.select(
        key, F.col("hash_diff").alias("s_hash"), *[F.col(a).cast("string").alias(f"s_{a}") for a in entity.attributes]
    )
    updated = t.join(s, key).filter(F.col("hash_diff") != F.col("s_hash"))
    pairs = F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col(f"t_{a}").alias("old_value"), F.col(f"s_{a}").alias("new_value"))
        for a in entity.attributes
    ])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return updated.select(key, F.inline(changed))


# Reference SQL (DuckDB dialect) over the delivered tables: ``product_dim``
# holds the product dimension built from all deliveries of both exporters.
# DuckDB upper-cases ß to ẞ; full Unicode case mapping (Spark's) gives SS,
# hence the replace.
PRODUCT_DIM_CTE_SQL = """
WITH product_rows AS (
  SELECT coalesce(CAST(product_id AS VARCHAR), 'N/A') AS product_id,
         coalesce(replace(upper(product_name), 'ẞ', 'SS'), 'N/A') AS product_name,
         coalesce(CAST(supplier_id AS VARCHAR), 'N/A') AS supplier_id,
         coalesce(CAST(category_id AS VARCHAR), 'N/A') AS category_id,
         coalesce(quantity_per_unit, 'N/A') AS quantity_per_unit,
         coalesce(CAST(unit_price AS DOUBLE), 0.0) AS unit_price,
         CAST(coalesce(units_in_stock, 0) AS BIGINT) AS units_in_stock,
         CAST(coalesce(units_on_order, 0) AS BIGINT) AS units_on_order,
         CAST(coalesce(reorder_level, 0) AS BIGINT) AS reorder_level,
         coalesce(upper(CAST(discontinued AS VARCHAR)), 'N/A') AS discontinued,
         src_file, landed_at
  FROM product_feed
  UNION ALL
  SELECT coalesce(product_id, 'N/A'), coalesce(replace(upper(product_name), 'ẞ', 'SS'), 'N/A'),
         coalesce(supplier_id, 'N/A'), coalesce(category_id, 'N/A'), coalesce(quantity_per_unit, 'N/A'),
         coalesce(CAST(unit_price AS DOUBLE), 0.0), CAST(round(coalesce(CAST(units_in_stock AS DECIMAL(38, 10)), 0)) AS BIGINT),
         CAST(round(coalesce(CAST(units_on_order AS DECIMAL(38, 10)), 0)) AS BIGINT),
         CAST(round(coalesce(CAST(reorder_level AS DECIMAL(38, 10)), 0)) AS BIGINT),
         coalesce(upper(discontinued), 'N/A'), src_file, landed_at
  FROM product_feed_legacy
), product_hashed AS (
  SELECT *, md5(concat_ws('|', product_name, supplier_id, category_id, CAST(unit_price AS VARCHAR), discontinued)) AS hash_diff
  FROM product_rows
), product_dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, src_file DESC, hash_diff DESC) AS rn
    FROM product_hashed
  ) WHERE rn = 1
)
"""
