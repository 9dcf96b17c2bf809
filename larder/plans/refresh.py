"""One whole refresh: land, clean and merge all four entities, then build
the calendar and the fact, and report each written table's row count.

The four entity branches share no data, so they are submitted from driver
threads and run as concurrent Spark jobs.  A failing branch does not stop
the others; whatever depends on it is skipped, and the refresh raises once
everything it could do is done.  Bronze, silver, calendar and fact are
overwritten; dimensions change only when a merge is complete, so a rerun
after a stop converges to the same tables (the merge is idempotent).  Only
bronze reads the stage: a file that lands during a refresh reaches all layers
of its entity or none.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.plans import star, stored
from larder.schemas import CUSTOMERS, FILE_COLUMN, ORDER_DETAILS, ORDERS, PRODUCTS, Entity
from larder.sources.stage import Stage, open_stage
from larder.sources.tables import Warehouse

COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("n_rows", LongType())])


class RefreshFailed(RuntimeError):
    """Some branches of a refresh failed; the others were completed."""

    def __init__(self, failures: dict[str, BaseException], counts: dict[str, int]):
        self.failures = failures
        self.counts = counts
        detail = "; ".join(f"{k}: {type(v).__name__}: {v}" for k, v in failures.items())
        super().__init__(f"refresh failed in {sorted(failures)} ({detail})")


def _count(df: DataFrame) -> int:
    return df.count()


def _entity(wh: Warehouse, stage: Stage, entity: Entity, run_ts, start: DataFrame | None) -> dict[str, int]:
    counts = {
        f"bronze_{entity.name}": _count(stored.replace_bronze(wh, stage.groups(entity), entity, run_ts)),
        f"silver_{entity.name}": _count(stored.replace_silver(wh, entity, run_ts)),
    }
    if entity.key is not None:
        counts[f"gold_dim_{entity.name}"] = _count(stored.merge_silver(wh, entity, run_ts, start))
    return counts


def hourly_refresh(
    spark: SparkSession,
    stage_root: str,
    out_root: str,
    run_ts=None,
    customer_start: DataFrame | None = None,
    product_start: DataFrame | None = None,
) -> DataFrame:
    """Run one refresh into ``out_root`` and return ``(table_name, n_rows)``.

    ``customer_start`` / ``product_start`` seed a dimension that does
    not exist yet (an inherited dimension); an existing one wins.
    """
    stage = open_stage(spark, stage_root)
    wh = Warehouse(spark, out_root)

    starts = {CUSTOMERS.name: customer_start, PRODUCTS.name: product_start}
    counts: dict[str, int] = {}
    failures: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {e.name: pool.submit(_entity, wh, stage, e, run_ts, starts.get(e.name)) for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)}
        for name, fut in futures.items():
            try:
                counts.update(fut.result())
            except Exception as exc:
                failures[name] = exc

    def calendar():
        return {"gold_dim_calendar": _count(wh.overwrite(star.calendar_from_dates(wh.read("silver_orders")), "gold_dim_calendar"))}

    def fact():
        lines, headers = (wh.read(f"silver_{e.name}").withColumnRenamed("filename", FILE_COLUMN) for e in (ORDER_DETAILS, ORDERS))
        return {"gold_fact_orders": _count(wh.overwrite(star.fact_of_cleaned(lines, headers, run_ts), "gold_fact_orders"))}

    # The calendar needs the orders; the fact needs every entity and the calendar.
    for name, job, needs in (
        ("gold_dim_calendar", calendar, {ORDERS.name}),
        ("gold_fact_orders", fact, {CUSTOMERS.name, PRODUCTS.name, ORDERS.name, ORDER_DETAILS.name, "gold_dim_calendar"}),
    ):
        if needs & set(failures):
            continue
        try:
            counts.update(job())
        except Exception as exc:
            failures[name] = exc

    if failures:
        raise RefreshFailed(failures, counts)
    return spark.createDataFrame(sorted(counts.items()), COUNTS_SCHEMA)
