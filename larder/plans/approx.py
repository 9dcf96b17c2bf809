"""Approximate reports: bounded-memory sketches where exact answers need a
full distinct set or a full sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.clean import NOT_AVAILABLE, TypedFields, clean_field
from larder.plans.customers import customer_lines
from larder.plans.sales import month_of

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_per_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month by HyperLogLog++ with relative standard
    deviation ``rsd``; each task keeps one small sketch per month."""
    return customer_lines(lines).groupBy(month_of(F.col("date_key")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("n_customers_est")
    )


def order_value_quantiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order net value by a mergeable
    quantile sketch (rank error about 1/accuracy), with the exact order count."""
    orders = lines.filter(F.col("order_id") != NOT_AVAILABLE).groupBy("order_id").agg(F.sum("net_amount").alias("v"))
    summary = orders.agg(
        F.percentile_approx("v", list(QUANTILES), accuracy).alias("values"), F.count(F.lit(1)).alias("n_orders")
    )
    return summary.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("values").alias("value"))),
        "n_orders",
    ).select(F.col("p").cast("double"), F.col("value").cast("double"), "n_orders")


def approx_top_products(line_rows: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their share.

    One pass with a frequent-items sketch of at most ``tracked`` products per
    task, however many there are.  The sketch never counts a product too low,
    and too high by less than four lines in ``tracked``, so no product is missed.
    """
    fields = TypedFields(line_rows)
    products = line_rows.select(clean_field(fields, "product_id", "text").alias("product_id"))
    # No more than this many products can reach a share slightly below the least.
    most = int(1 / (min_share - min(4 / tracked, min_share / 2))) + 1
    found = products.agg(F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select(F.inline("top"), "total")
        .select(F.col("item").alias("product_id"), (F.col("count") / F.col("total")).alias("line_share"))
        .filter(F.col("line_share") >= min_share)
    )
