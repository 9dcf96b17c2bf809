"""Silver loads that set unreadable rows aside instead of failing.

A strict numeric cast fails a whole silver load on one bad value.  Here every
delivered row goes either to its silver table or, when any checked number is
unreadable, whole to a quarantine table, from which it can be repaired and
delivered again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from larder.functions.clean import TypedFields, VariantFields, clean_columns
from larder.plans.audits import STRICT_FIELDS
from larder.schemas import ARRIVAL_COLUMN, ENTITIES, FILE_COLUMN, Entity
from larder.sources.bronze import load_timestamp, variant_pack
from larder.sources.stage import Stage, business_columns
from larder.sources.tables import Warehouse, path_exists

# Exporters that send numbers as text, and corrections; not every stage has them.
TEXT_FEEDS = {
    "products": ("product_feed_branch",),
    "orders": ("order_feed_corrections", "order_feed_branch"),
    "order_details": ("order_detail_feed_branch",),
}
QUARANTINE = "silver_quarantine"


class RowsLost(RuntimeError):
    """Loaded and quarantined rows do not add up to the delivered ones."""


def delivered_groups(stage: Stage, entity: Entity) -> list[DataFrame]:
    more = [f for f in TEXT_FEEDS.get(entity.name, ()) if path_exists(stage.spark, stage.path(f))]
    return stage.groups(entity) + [stage.group(f) for f in more]


def failing_fields(group: DataFrame, entity: Entity) -> Column:
    """Names of the row's unreadable numbers, in alphabetical order: text that
    is not a number, and integers that do not fit 64 bits."""
    fields, failing = TypedFields(group), [F.lit(None).cast("string")]
    for name, kind in sorted(STRICT_FIELDS.get(entity.name, ())):
        if name not in fields.types:
            continue
        failed = fields.rejected(name)
        if kind == "integer" and not isinstance(fields.types[name], IntegralType):
            value = F.col(f"`{name}`")
            failed = failed | (value.isNotNull() & value.try_cast("decimal(38,0)").try_cast("bigint").isNull())
        failing.append(F.when(failed, F.lit(name)))
    return F.array_compact(F.array(*failing))


def unreadable_in_bronze(entity: Entity) -> Column:
    """True for bronze rows that :func:`failing_fields` would set aside."""
    fields, failed = VariantFields("raw"), F.lit(False)
    for name, kind in STRICT_FIELDS.get(entity.name, ()):
        failed = failed | fields.rejected(name)
        if kind == "integer":
            text = fields.text(name)
            failed = failed | (text.isNotNull() & text.try_cast("decimal(38,0)").try_cast("bigint").isNull())
    return failed


def load_with_quarantine(stage: Stage, warehouse: Warehouse, run_ts=None) -> DataFrame:
    """Overwrite the four silver tables with the readable rows and the
    quarantine table with the others; returns the quarantine.

    A quarantined row keeps all delivered fields in ``raw``.
    """
    rejected, delivered = [], {}
    for entity in ENTITIES.values():
        clean = []
        groups = delivered_groups(stage, entity)
        delivered[entity.name] = sum(g.count() for g in groups)
        for group in groups:
            failing = failing_fields(group, entity)
            good = group.filter(F.size(failing) == 0)
            clean.append(good.select(*clean_columns(TypedFields(good), entity), load_timestamp(run_ts).alias("created_at")))
            record = "product_id" if entity.name == "products" else "order_id"
            if entity.name in STRICT_FIELDS:
                rejected.append(
                    group.filter(F.size(failing) > 0).select(
                        F.lit(entity.name).alias("entity"), FILE_COLUMN, ARRIVAL_COLUMN, F.col(record).cast("string").alias("record_id"),
                        F.array_join(failing, ",").alias("failed_fields"), variant_pack(business_columns(group)).alias("raw"),
                    )
                )
        warehouse.overwrite(reduce(DataFrame.unionByName, clean), f"silver_{entity.name}")
    quarantine = warehouse.overwrite(reduce(DataFrame.unionByName, rejected), QUARANTINE)
    aside = {r["entity"]: r["count"] for r in quarantine.groupBy("entity").count().collect()}
    for name, n in delivered.items():
        loaded = warehouse.read(f"silver_{name}").count()
        if loaded + aside.get(name, 0) != n:
            raise RowsLost(f"{name}: {n} rows delivered, {loaded} loaded, {aside.get(name, 0)} quarantined")
    return quarantine
