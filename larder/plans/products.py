"""Product reports from the product dimension and the order-line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.latest import latest_per_key
from larder.plans.layers import MERGE_SOURCE_ORDER
from larder.plans.sales import dated

STOCK_FIELDS = ("quantity_per_unit", "units_in_stock", "units_on_order", "reorder_level")


def reorder_alerts(products: DataFrame) -> DataFrame:
    """Active products whose stock plus units on order is at or below their
    reorder level."""
    available = F.col("units_in_stock") + F.col("units_on_order")
    return products.filter(
        ~F.col("discontinued").isin("TRUE", "1") & (F.col("reorder_level") > 0) & (available <= F.col("reorder_level"))
    ).select(
        "product_id",
        "product_name",
        "units_in_stock",
        "units_on_order",
        "reorder_level",
        (F.col("reorder_level") - available).cast("bigint").alias("shortfall"),
    )


def stale_product_stock(replayed: DataFrame, hashed: DataFrame) -> DataFrame:
    """Products whose dimension stock fields differ from their latest delivery,
    because only untracked fields changed since the last hashed change."""
    latest = latest_per_key(hashed, ["product_id"], MERGE_SOURCE_ORDER, [*STOCK_FIELDS, "landed_at"])
    d = replayed.alias("d")
    l = latest.alias("l")
    differs = None
    for f in STOCK_FIELDS:
        cond = ~F.col(f"d.{f}").eqNullSafe(F.col(f"l.{f}"))
        differs = cond if differs is None else differs | cond
    return d.join(l, "product_id").filter(differs).select(
        "product_id",
        F.col("d.units_in_stock").alias("dim_units_in_stock"),
        F.col("l.units_in_stock").alias("latest_units_in_stock"),
        F.col("d.updated_at").alias("dim_updated_at"),
        F.col("l.landed_at").alias("latest_landed_at"),
    )


def product_demand_forecast(lines: DataFrame, products: DataFrame, horizon: int = 4) -> DataFrame:
    """Weekly units per product for the next ``horizon`` weeks.

    A least-squares line is fitted to each product's weekly units over all
    weeks from the first to the latest week with any sales (weeks without
    sales count as 0) and extended forward, never below 0.  Every product with
    a dated sale gets a forecast.  The
    zero weeks enter the sums in closed form, so only weeks with sales are
    ever materialised.  ``suggested_reorder_level`` is the forecast units of
    the whole horizon.
    """
    weekly = (
        lines.filter(dated() & (F.col("product_id") != "N/A"))
        .withColumn("week_start", F.date_trunc("week", F.col("order_date")).cast("date"))
        .groupBy("product_id", "week_start")
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    last_week = weekly.select(F.max("week_start")).scalar()
    first_week = weekly.select(F.min("week_start")).scalar()
    n = (F.floor(F.datediff(last_week, first_week) / 7) + 1).cast("double")
    x = F.floor(F.datediff(F.col("week_start"), first_week) / 7).cast("double")
    sum_x = n * (n - 1) / 2
    sum_xx = (n - 1) * n * (2 * n - 1) / 6
    fitted = weekly.withColumn("x", x).groupBy("product_id").agg(F.sum("units").alias("sy"), F.sum(F.col("x") * F.col("units")).alias("sxy"))
    slope = F.coalesce(F.try_divide(n * F.col("sxy") - sum_x * F.col("sy"), n * sum_xx - sum_x * sum_x), F.lit(0.0))
    intercept = (F.col("sy") - slope * sum_x) / n
    per_product = fitted.select(
        "product_id",
        (F.col("sy") / n).alias("avg_weekly_units"),
        slope.alias("trend_per_week"),
        intercept.alias("_intercept"),
    )
    steps = per_product.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    forecast = F.greatest(F.col("_intercept") + F.col("trend_per_week") * (n - 1 + F.col("horizon")), F.lit(0.0))
    out = steps.select(
        "product_id",
        F.date_add(last_week, F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int"),
        forecast.alias("forecast_units"),
        "avg_weekly_units",
        "trend_per_week",
    )
    per_key = Window.partitionBy("product_id")
    out = out.withColumn("suggested_reorder_level", F.ceil(F.sum("forecast_units").over(per_key)).cast("bigint"))
    names = products.select("product_id", "product_name", F.col("reorder_level").alias("current_reorder_level"))
    return out.join(names, "product_id", "left")


# Reference SQL (DuckDB dialect) over ``product_dim`` (``gold.PRODUCT_DIM_CTE_SQL``).
REORDER_ALERTS_SQL = """
SELECT product_id, product_name, units_in_stock, units_on_order, reorder_level,
       reorder_level - units_in_stock - units_on_order AS shortfall
FROM product_dim
WHERE discontinued NOT IN ('TRUE', '1') AND reorder_level > 0 AND units_in_stock + units_on_order <= reorder_level
"""
