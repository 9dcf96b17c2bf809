"""Reports on order lines and headers that arrive at different times, and on
customers whose details change after an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.clean import NOT_AVAILABLE, TypedFields, clean_columns, date_key, fill_text, lenient_date
from larder.operators.asof import last_before
from larder.operators.latest import latest_per_key
from larder.plans.star import line_amounts
from larder.schemas import ARRIVAL_COLUMN, FILE_COLUMN, ORDER_DETAILS


def incomplete_orders(line_rows: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Orders of which only the header or only the lines have arrived.

    Both sides are reduced together in one grouping by order, so nothing is
    joined and an order with very many lines is summed before the shuffle.
    """
    priced = line_rows.select(
        F.col("order_id").alias("_order"), ARRIVAL_COLUMN, *clean_columns(TypedFields(line_rows), ORDER_DETAILS)
    )
    lines = priced.select(F.col("_order").alias("order_id"), ARRIVAL_COLUMN, line_amounts()[1].alias("net_amount"), F.lit(1).alias("is_line"))
    headers = header_rows.select("order_id", ARRIVAL_COLUMN, F.lit(None).cast("double").alias("net_amount"), F.lit(0).alias("is_line"))
    orders = lines.union(headers).filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("is_line").alias("lo"),
        F.max("is_line").alias("hi"),
        F.min(ARRIVAL_COLUMN).alias("first_landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("net_amount").alias("net_amount"),
    )
    return orders.filter("lo = hi").select(
        "order_id", F.when(F.col("lo") == 1, "header").otherwise("lines").alias("missing"), "first_landed_at", "n_rows", "net_amount"
    )


def restated_lines(line_rows: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Fact rows whose customer or date key a later refresh changed, one row
    per line and refresh, when a refresh runs at every arrival.

    Headers are first reduced to the arrivals that changed an order's keys.
    Lines meet only those, so the join grows with the changes, not with the
    number of refreshes.  An order without a header has customer 'N/A' and no
    date.
    """
    delivered = header_rows.filter(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("_order"),
        F.col(ARRIVAL_COLUMN).alias("refreshed_at"),
        FILE_COLUMN,
        fill_text(F.col("customer_id")).alias("customer_id"),
        date_key(lenient_date(TypedFields(header_rows).text("order_date"))).alias("date_key"),
    )
    keys = ["customer_id", "date_key"]
    current = latest_per_key(delivered, ["_order", "refreshed_at"], [FILE_COLUMN, *keys], keys)
    before = Window.partitionBy("_order").orderBy("refreshed_at")
    changes = current.select(
        "*",
        F.lag("customer_id", 1, NOT_AVAILABLE).over(before).alias("old_customer_id"),
        F.lag("date_key").over(before).alias("old_date_key"),
    ).filter((F.col("customer_id") != F.col("old_customer_id")) | ~F.col("date_key").eqNullSafe(F.col("old_date_key")))
    lines = line_rows.select(
        F.col("order_id").alias("_order"), ARRIVAL_COLUMN, *clean_columns(TypedFields(line_rows), ORDER_DETAILS)
    )
    gross, net = line_amounts()
    return (
        lines.join(changes, "_order")
        .filter(F.col("refreshed_at") > F.col(ARRIVAL_COLUMN))
        .select(
            "refreshed_at", "order_id", "customer_id", "product_id", "date_key", "unit_price", "quantity", "discount",
            gross.alias("gross_amount"), net.alias("net_amount"), "old_customer_id", "old_date_key",
        )
    )


def with_customer_at_order_date(lines: DataFrame, header_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines with the customer's name, city and country as they stood at
    the end of the order date; 'N/A' where no version is that old.
    A detail that version lacks stays NULL.

    The version is looked up once per customer and order date, not per line,
    so a customer with a large share of all lines meets its versions only as
    often as it ordered on different days.
    """
    details = ["company_name", "city", "country"]
    ordered = header_rows.select(
        fill_text(F.col("customer_id")).alias("customer_id"),
        lenient_date(TypedFields(header_rows).text("order_date")).alias("order_date"),
    ).filter("order_date IS NOT NULL").distinct()
    ends = ordered.select("customer_id", F.date_add("order_date", 1).cast("timestamp_ntz").alias("day_end"))
    found = last_before(ends, history.select("customer_id", "valid_from", "version", *details), "customer_id", "day_end", "valid_from")
    versions = found.select("customer_id", F.date_sub(F.to_date("day_end"), 1).alias("order_date"), F.col("version").alias("then"))
    return lines.join(versions, ["customer_id", "order_date"], "left").select(
        "order_id", "customer_id", "product_id", "date_key", "quantity", "net_amount",
        *[F.when(F.col("then").isNull(), NOT_AVAILABLE).otherwise(F.col(f"then.{c}")).alias(c) for c in details],
        F.col("then.valid_from").alias("valid_from"),
    )
