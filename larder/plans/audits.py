"""Stage audits: lineage, drift, cast failures, date parsing, repeats,
defaults, freshness and late rows.

Each audit reads the delivered file groups directly and reduces them with
grouped aggregates (partial aggregation before every shuffle), so a file,
key or repeated row holding a large share of the input costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.clean import TypedFields, lenient_date
from larder.plans.star import LENIENT_DATE_SQL
from larder.schemas import ARRIVAL_COLUMN, ENTITIES, FILE_COLUMN, Entity
from larder.sources.stage import Stage, business_columns

DATE_FIELDS = ("order_date", "required_date", "shipped_date")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _entity_groups(stage: Stage):
    for entity in ENTITIES.values():
        for feed in entity.feeds:
            for group in stage.feed_groups(feed):
                yield entity, feed, group


def stage_file_inventory(stage: Stage) -> DataFrame:
    """One row per delivered file: entity, arrival time (latest seen) and rows."""
    parts = [
        g.select(F.col(FILE_COLUMN).alias("src_file"), F.lit(e.name).alias("entity"), F.col(ARRIVAL_COLUMN))
        for e, _, g in _entity_groups(stage)
    ]
    return _union(parts).groupBy("src_file").agg(
        F.max("entity").alias("entity"),
        F.max(ARRIVAL_COLUMN).alias("landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def schema_drift(stage: Stage, entity: str | Entity) -> DataFrame:
    """Per (field, delivered type): non-NULL rows and files, over the entity's
    file groups.  Types come from each group's own schema; counts from one
    aggregate per group, unpivoted."""
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    parts = []
    for group in stage.groups(spec):
        fields = business_columns(group)
        types = {f.name: f.dataType.simpleString() for f in group.schema.fields}
        counts = group.agg(
            *[F.count(F.col(f"`{f}`")).alias(f"n_{i}") for i, f in enumerate(fields)],
            F.count_distinct(FILE_COLUMN).alias("n_files"),
        )
        stacked = counts.select(
            F.inline(
                F.array(*[
                    F.struct(F.lit(f).alias("field"), F.lit(types[f]).alias("delivered_type"), F.col(f"n_{i}").alias("n_rows"))
                    for i, f in enumerate(fields)
                ])
            ),
            "n_files",
        )
        parts.append(stacked)
    return _union(parts).groupBy("field", "delivered_type").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_files").cast("bigint").alias("n_files")
    )


# Numeric fields a strict cast checks, per entity: (field, target type).
STRICT_FIELDS = {
    "products": (("unit_price", "double"), ("units_in_stock", "integer"), ("units_on_order", "integer"), ("reorder_level", "integer")),
    "orders": (("freight", "double"),),
    "order_details": (("unit_price", "double"), ("discount", "double"), ("quantity", "integer")),
}


def _rejection_entries(group: DataFrame, entity: str):
    fields = TypedFields(group)
    entries = []
    for name, _ in STRICT_FIELDS.get(entity, ()):
        if name in fields.types:
            entries.append(
                F.struct(
                    F.lit(name).alias("field"),
                    fields.text(name).alias("raw_value"),
                    fields.rejected(name).alias("failed"),
                )
            )
    return entries


def quarantine_split(group: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """Split a delivered file group into rows every strict cast accepts and
    the rejected ones, so a bad value can be set aside instead of failing
    the silver load."""
    entries = _rejection_entries(group, entity)
    if not entries:
        return group, group.limit(0)
    any_failed = F.exists(F.array(*entries), lambda e: e["failed"])
    return group.filter(~any_failed), group.filter(any_failed)


def strict_cast_failures(stage: Stage) -> DataFrame:
    """One row per delivered numeric value a strict cast rejects.

    Each file group is scanned once; its checked fields become an array of
    (field, text, failed) entries that is filtered and exploded in place.
    """
    parts = []
    for entity, _, group in _entity_groups(stage):
        entries = _rejection_entries(group, entity.name)
        if not entries:
            continue
        failing = F.filter(F.array(*entries), lambda e: e["failed"])
        parts.append(
            group.select(F.lit(entity.name).alias("entity"), F.col(FILE_COLUMN).alias("src_file"), F.inline(failing))
            .select("entity", "src_file", "field", "raw_value")
        )
    return _union(parts)


def date_parse_audit(order_rows: DataFrame) -> DataFrame:
    """Per (date field, distinct delivered text): the lenient reading and the
    number of rows.  Texts are counted first, so each distinct text is
    parsed once."""
    fields = TypedFields(order_rows)
    present = [f for f in DATE_FIELDS if f in fields.types]
    stacked = order_rows.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), fields.text(f).alias("raw_text")) for f in present]))
    ).filter(F.col("raw_text").isNotNull())
    counted = stacked.groupBy("field", "raw_text").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("field", "raw_text", lenient_date(F.col("raw_text")).alias("parsed"), "n_rows")


def duplicate_deliveries(group: DataFrame, table_name: str) -> DataFrame:
    """Exact repeated rows of one feed: within a file and across files.

    Two grouped aggregates: rows are first counted per distinct full row,
    then those per distinct business row, then totalled.  NULLs compare
    equal, text exactly.
    """
    full_cols = [F.col(f"`{c}`") for c in group.columns]
    biz_cols = [f"`{c}`" for c in business_columns(group)]
    per_row = group.groupBy(*full_cols).agg(F.count(F.lit(1)).alias("_n"))
    per_biz = per_row.groupBy(*biz_cols).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct"))
    totals = per_biz.agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum("_distinct").cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_business_rows"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_distinct_rows", F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_distinct_rows", F.lit(0))).cast("bigint").alias("same_file_repeats"),
        (F.coalesce("n_distinct_rows", F.lit(0)) - F.col("n_business_rows")).cast("bigint").alias("cross_file_repeats"),
    )


def duplicate_delivery_report(stage: Stage) -> DataFrame:
    """The repeats of every feed.  Rows of files with different column types
    are never equal, so the counts of a feed's groups add up."""
    counts = _union([duplicate_deliveries(g, feed) for _, feed, g in _entity_groups(stage)])
    return counts.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])


def default_fill_audit(stage: Stage) -> DataFrame:
    """Per silver table and defaulted column: delivered values that were
    NULL or absent, and all rows.  One aggregate per file group."""
    parts = []
    for entity in ENTITIES.values():
        defaulted = [n for n, r in entity.fields if r in ("upper", "text", "double", "integer")]
        for group in stage.groups(entity):
            present = set(group.columns)
            counts = group.agg(
                F.count(F.lit(1)).alias("n_rows"),
                *[
                    (F.count_if(F.col(f"`{n}`").isNull()) if n in present else F.count(F.lit(1))).alias(f"d_{i}")
                    for i, n in enumerate(defaulted)
                ],
            )
            parts.append(
                counts.select(
                    F.inline(F.array(*[
                        F.struct(F.lit(n).alias("column_name"), F.col(f"d_{i}").alias("n_defaulted"))
                        for i, n in enumerate(defaulted)
                    ])),
                    "n_rows",
                ).withColumn("table_name", F.lit(f"silver_{entity.name}"))
            )
    return _union(parts).groupBy("table_name", "column_name").agg(
        F.sum("n_defaulted").cast("bigint").alias("n_defaulted"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def data_freshness(stage: Stage, run_ts) -> DataFrame:
    """Per entity: files, rows, last arrival and whole hours behind ``run_ts``."""
    parts = [
        g.select(F.lit(e.name).alias("entity"), F.col(FILE_COLUMN), F.col(ARRIVAL_COLUMN))
        for e, _, g in _entity_groups(stage)
    ]
    run = F.lit(str(run_ts)).cast("timestamp_ntz")
    return (
        _union(parts)
        .groupBy("entity")
        .agg(
            F.count_distinct(FILE_COLUMN).alias("n_files"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max(ARRIVAL_COLUMN).alias("last_landed_at"),
        )
        .withColumn("hours_behind", F.floor(F.timestamp_diff("SECOND", F.col("last_landed_at"), run) / 3600).cast("bigint"))
    )


def late_arriving_orders(order_rows: DataFrame, max_days: int = 7) -> DataFrame:
    """Header rows that landed more than ``max_days`` after their order date."""
    fields = TypedFields(order_rows)
    dated = order_rows.select(
        F.col("order_id"),
        lenient_date(fields.text("order_date")).alias("order_date"),
        F.col(ARRIVAL_COLUMN),
        F.col(FILE_COLUMN),
    ).withColumn("days_late", F.datediff(F.to_date(F.col(ARRIVAL_COLUMN)), F.col("order_date")).cast("int"))
    return dated.filter(F.col("order_date").isNotNull() & (F.col("days_late") > max_days))


def customer_id_case_collisions(customer_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Upper-cased ids spelt two or more ways across customer and order rows.

    Rows are first counted per exact spelling, then spellings are folded."""
    spellings = (
        customer_rows.select(F.col("customer_id"), F.lit(1).alias("f"), F.lit(0).alias("o"))
        .unionByName(order_rows.select(F.col("customer_id"), F.lit(0).alias("f"), F.lit(1).alias("o")))
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("f").alias("feed_rows"), F.sum("o").alias("order_rows"))
    )
    return (
        spellings.groupBy(F.upper("customer_id").alias("customer_id_upper"))
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("feed_rows").cast("bigint").alias("feed_rows"),
            F.sum("order_rows").cast("bigint").alias("order_rows"),
        )
        .filter(F.col("n_spellings") >= 2)
    )


# Reference SQL (DuckDB dialect) over the delivered tables.
_ALL_FEEDS_SQL = """
  SELECT src_file, landed_at, 'customers' AS entity FROM customer_feed
  UNION ALL SELECT src_file, landed_at, 'products' FROM product_feed
  UNION ALL SELECT src_file, landed_at, 'products' FROM product_feed_legacy
  UNION ALL SELECT src_file, landed_at, 'orders' FROM order_feed
  UNION ALL SELECT src_file, landed_at, 'order_details' FROM order_detail_feed
"""

STAGE_FILE_INVENTORY_SQL = """
SELECT src_file, max(entity) AS entity, max(landed_at) AS landed_at, count(*) AS n_rows
FROM (""" + _ALL_FEEDS_SQL + """) GROUP BY 1
"""

DATA_FRESHNESS_SQL = """
SELECT entity, count(DISTINCT src_file) AS n_files, count(*) AS n_rows, max(landed_at) AS last_landed_at,
       CAST(floor(epoch(TIMESTAMP '2024-08-01 00:00:00' - max(landed_at)) / 3600) AS BIGINT) AS hours_behind
FROM (""" + _ALL_FEEDS_SQL + """) GROUP BY 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (src_file, landed_at) FROM {t})) AS cross_file_repeats"""
    for t in ("customer_feed", "product_feed", "product_feed_legacy", "order_feed", "order_detail_feed")
)

LATE_ARRIVING_ORDERS_SQL = """
SELECT order_id, order_day AS order_date, landed_at, src_file, CAST(CAST(landed_at AS DATE) - order_day AS INTEGER) AS days_late
FROM (SELECT *, {order_date} AS order_day FROM order_feed)
WHERE order_day IS NOT NULL AND CAST(landed_at AS DATE) - order_day > 7
""".format(order_date=LENIENT_DATE_SQL.format(t="order_date"))

ORDER_DATE_PARSE_AUDIT_SQL = """
SELECT field, raw_text, {raw_text} AS parsed, count(*) AS n_rows FROM (
  SELECT 'order_date' AS field, order_date AS raw_text FROM order_feed
  UNION ALL SELECT 'required_date', required_date FROM order_feed
  UNION ALL SELECT 'shipped_date', shipped_date FROM order_feed
) WHERE raw_text IS NOT NULL GROUP BY 1, 2
""".format(raw_text=LENIENT_DATE_SQL.format(t="raw_text"))

CUSTOMER_ID_CASE_COLLISIONS_SQL = """
SELECT upper(customer_id) AS customer_id_upper, count(DISTINCT customer_id) AS n_spellings,
       CAST(sum(f) AS BIGINT) AS feed_rows, CAST(sum(o) AS BIGINT) AS order_rows
FROM (SELECT customer_id, 1 AS f, 0 AS o FROM customer_feed UNION ALL SELECT customer_id, 0, 1 FROM order_feed)
WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""


def order_header_conflicts(order_rows: DataFrame) -> DataFrame:
    """Orders whose delivered headers disagree: more than one distinct
    version of the business fields among the rows delivered for one order
    id.  ``n_rows`` counts all its header rows, ``n_versions`` the distinct
    versions, and ``differing_fields`` names the fields that take more than
    one value (NULL counts as a value).

    Versions are first reduced per (order, version), so an order re-sent
    many times unchanged costs one row per version in the shuffle.
    """
    fields = [c for c in business_columns(order_rows) if c != "order_id"]
    keyed = order_rows.filter(F.col("order_id").isNotNull())
    versions = keyed.groupBy("order_id", *fields).agg(F.count(F.lit(1)).alias("_n"))
    per_order = versions.groupBy("order_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        *[
            ((F.min(f) < F.max(f)) | F.count(f).between(1, F.count(F.lit(1)) - 1)).alias(f"_d_{i}")
            for i, f in enumerate(fields)
        ],
    )
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{i}"), F.lit(f)) for i, f in enumerate(fields)]), lambda x: x.isNotNull()
    )
    return per_order.filter(F.col("n_versions") > 1).select("order_id", "n_rows", "n_versions", differing.alias("differing_fields"))
