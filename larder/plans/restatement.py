"""How late rows restate closed months.

A month's net at its close counts the lines that had landed by the first
instant of the next month, each dated by the header of its order that was
current at that instant.  Per order, the delivered header versions are
ordered by arrival; a version is current at instant C when it landed by C
and the next version landed after C.  A version can only date a line into
its own order month, so each version is checked against exactly one close:
lines meet at most one candidate month per distinct order date of their
order, never every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.clean import TypedFields, lenient_date
from larder.operators.latest import latest_per_key
from larder.plans.sales import sales_by_month
from larder.schemas import ARRIVAL_COLUMN, FILE_COLUMN


def _month_key(d) -> F.Column:
    return (F.year(d) * 100 + F.month(d)).cast("bigint")


def header_versions_at_close(order_rows: DataFrame) -> DataFrame:
    """(order_id text, month, close) for every header version that is the
    current one at the close of its own order month."""
    keyed = order_rows.filter(F.col("order_id").isNotNull())
    # Same tie rule as the current header: equal arrival and file resolve by
    # the header tie order, of which the order date needs only the prefix.
    per_file = latest_per_key(keyed, ["order_id", ARRIVAL_COLUMN, FILE_COLUMN], ["customer_id", "order_date"], ["order_date"])
    fields = TypedFields(per_file)
    versions = per_file.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col(ARRIVAL_COLUMN),
        F.col(FILE_COLUMN),
        fields.text("order_date").alias("order_date_text"),
    )
    w = Window.partitionBy("order_id").orderBy(ARRIVAL_COLUMN, FILE_COLUMN)
    d = lenient_date(F.col("order_date_text"))
    close = F.add_months(F.trunc(d, "MM"), 1).cast("timestamp_ntz")
    dated = versions.select(
        "order_id",
        F.col(ARRIVAL_COLUMN),
        F.lead(ARRIVAL_COLUMN).over(w).alias("_next_at"),
        _month_key(d).alias("month"),
        close.alias("close"),
    )
    current_at_close = (F.col(ARRIVAL_COLUMN) <= F.col("close")) & (
        F.col("_next_at").isNull() | (F.col("_next_at") > F.col("close"))
    )
    return dated.filter(F.col("month").isNotNull() & current_at_close).select("order_id", "month", "close")


def restated_monthly_net(lines: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Per month: final net, net as reported at the month's close, the
    restatement between them and the number of lines that arrived late."""
    final = sales_by_month(lines).select("month", F.col("net_amount").alias("final_net"), F.col("n_lines").alias("_final_lines"))
    candidates = header_versions_at_close(order_rows)
    at_close = (
        lines.select("order_id", "net_amount", F.col(ARRIVAL_COLUMN).alias("_line_at"))
        .filter(F.col("order_id") != "N/A")  # these match no header and would all meet in one task
        .join(candidates, "order_id")
        .filter(F.col("_line_at") <= F.col("close"))
        .groupBy("month")
        .agg(F.sum("net_amount").alias("as_of_net"), F.count(F.lit(1)).alias("_close_lines"))
    )
    return final.join(at_close, "month", "left").select(
        "month",
        "final_net",
        F.coalesce(F.col("as_of_net"), F.lit(0.0)).alias("as_of_net"),
        (F.col("final_net") - F.coalesce(F.col("as_of_net"), F.lit(0.0))).alias("restatement"),
        (F.col("_final_lines") - F.coalesce(F.col("_close_lines"), F.lit(0))).cast("bigint").alias("late_lines"),
    )
