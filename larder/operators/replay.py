"""Replay a sequence of Type 1 merges without running them one by one.

Merging each delivery instant in arrival order has a closed form per key:
the state's hash after every merge equals the hash of the last delivery
(an update copies it, an unchanged merge means it was equal already), so a
delivery changes the row exactly when its hash differs from the previous
event's hash.  The final row is the last changing event: the last insert or
update, else the starting row.  A starting row with a NULL hash never
compares unequal, so such a key keeps its starting row forever.

That turns an hour-by-hour loop into one shuffle on the key, a lag window
and a grouped pick, whatever the number of hours.  Each key's window holds
at most one event per delivery instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.latest import latest_per_key


def row_versions(
    start: DataFrame | None,
    deliveries: DataFrame,
    key: str,
    schema: StructType,
    arrival: str = "landed_at",
    tie_break: tuple[str, ...] = ("src_file", "hash_diff"),
) -> DataFrame:
    """Every row the dimension ever held when each arrival instant is merged
    in order: the starting rows, inserts and updates, with ``version``
    numbering each key's rows from 1.

    ``deliveries`` holds cleaned, hashed rows with their arrival instant and
    the ``tie_break`` columns.  Per key and instant the row with the
    greatest ``tie_break`` is the merge source; its run time is the instant.
    """
    values = [f.name for f in schema.fields if f.name not in (key, "updated_at")]
    ts_type = schema["updated_at"].dataType
    per_instant = latest_per_key(deliveries, [key, arrival], list(tie_break), values)
    events = per_instant.select(
        key, *values,
        F.col(arrival).cast(ts_type).alias("updated_at"),
        F.lit(1).alias("_is_delivery"),
        F.col(arrival).cast(ts_type).alias("_at"),
    )
    if start is not None:
        events = events.unionByName(
            start.select(
                key, *values,
                F.col("updated_at").cast(ts_type).alias("updated_at"),
                F.lit(0).alias("_is_delivery"),
                F.lit(None).cast(ts_type).alias("_at"),
            )
        )
    ordered = Window.partitionBy(key).orderBy("_is_delivery", "_at")
    whole_key = Window.partitionBy(key)
    frozen = F.max(F.when((F.col("_is_delivery") == 0) & F.col("hash_diff").isNull(), 1).otherwise(0)).over(whole_key) == 1
    prev_hash = F.lag("hash_diff").over(ordered)
    first_event = F.lag("_is_delivery").over(ordered).isNull()
    changed = (F.col("_is_delivery") == 0) | (
        ~frozen & (first_event | F.coalesce(prev_hash != F.col("hash_diff"), F.lit(False)))
    )
    held = events.withColumn("_changed", changed).filter("_changed")
    return held.select(key, *values, "updated_at", F.row_number().over(ordered).cast("bigint").alias("version"))


def replay_scd1(start: DataFrame | None, deliveries: DataFrame, key: str, schema: StructType, **how) -> DataFrame:
    """The dimension after merging every arrival instant in order: each key's
    last version.  ``how`` goes to :func:`row_versions`."""
    values = [f.name for f in schema.fields if f.name != key]
    last = row_versions(start, deliveries, key, schema, **how).groupBy(key).agg(
        F.max_by(F.struct(*values), "version").alias("_row")
    )
    return last.select(
        *[
            (F.col(key) if f.name == key else F.col(f"_row.{f.name}")).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def replay_scd2(start: DataFrame | None, deliveries: DataFrame, key: str, schema: StructType, **how) -> DataFrame:
    """The Type 2 history of the same merges: every version of every key,
    valid from its own change until the next one (NULL for the current
    version).  ``how`` goes to :func:`row_versions`."""
    values = [f.name for f in schema.fields if f.name not in (key, "updated_at")]
    until = F.lead("updated_at").over(Window.partitionBy(key).orderBy("version"))
    return row_versions(start, deliveries, key, schema, **how).select(
        key, "version", *values, F.col("updated_at").alias("valid_from"), until.alias("valid_to")
    )
