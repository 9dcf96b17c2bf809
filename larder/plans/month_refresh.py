"""The order fact kept by month, refreshed at the cost of what changed.

A refresh looks at the orders that new deliveries touch.  Their stored lines
and their lines as they are now are added up by month, the old ones negative,
as sums of row hashes that do not depend on the order of the rows and count
repeats.  Only where such a sum is not zero did a month's rows change; only
these months are written again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.clean import NOT_AVAILABLE
from larder.plans.star import fact_of_cleaned, headers_of_orders
from larder.schemas import ARRIVAL_COLUMN, FACT_SCHEMA
from larder.sources.parts import PartTable

UNDATED = "none"
CONTENT = [f.name for f in FACT_SCHEMA.fields if f.name != "created_at"]


def month_name() -> Column:
    """The part of the fact that a row belongs to: yyyymm, or one for all
    rows without a date."""
    return F.coalesce(F.floor(F.col("date_key") / 100).cast("string"), F.lit(UNDATED))


def _sums(rows: DataFrame, sign: int) -> DataFrame:
    hashes = [F.xxhash64(*CONTENT), F.xxhash64(F.lit(1), *CONTENT), F.lit(1)]
    return rows.select(month_name().alias("month"), *[(F.lit(sign) * h.cast("decimal(20,0)")).alias(f"s{i}") for i, h in enumerate(hashes)])


def changed_months(old: DataFrame, new: DataFrame) -> list[str]:
    """Months in which the two collections of fact rows differ, load time aside."""
    both = _sums(old, -1).union(_sums(new, 1)).groupBy("month").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(3)])
    return [r["month"] for r in both.filter("s0 <> 0 or s1 <> 0 or s2 <> 0").collect()]


def refresh_fact_months(table: PartTable, lines: DataFrame, headers: DataFrame, since, until) -> list[str]:
    """Bring the stored fact from the deliveries that landed by ``since`` to
    those that landed by ``until``; returns the months written.

    ``lines`` and ``headers`` are all cleaned deliveries with their arrival and
    file.  A table that does not exist yet is built whole.
    """
    landed_by = lambda df, at: df.filter(F.col(ARRIVAL_COLUMN) <= F.lit(str(at)).cast("timestamp_ntz"))
    lines, headers = landed_by(lines, until), landed_by(headers, until)
    if not table.exists():
        fact = fact_of_cleaned(lines, headers, until)
        months = [r[0] for r in fact.select(month_name()).distinct().collect()]
        table.replace(fact, month_name(), months)
        return months

    fresh = lambda df: df.filter(F.col(ARRIVAL_COLUMN) > F.lit(str(since)).cast("timestamp_ntz"))
    known = F.col("order_id") != NOT_AVAILABLE
    touched = fresh(lines).select("order_id").union(fresh(headers).select("order_id")).filter(known).distinct()
    touched = touched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Stored lines of these orders can only lie in the month of their old header.
        before = headers_of_orders(landed_by(headers, since).join(touched, "order_id", "left_semi"))
        months = {r[0] for r in before.select(month_name()).distinct().collect()} | {UNDATED}
        old = table.read(months).join(touched, "order_id", "left_semi")
        # Lines without an order never change; new ones only add to the undated.
        own = lines.join(touched, "order_id", "left_semi").union(fresh(lines).filter(~known))
        new = fact_of_cleaned(own, headers.join(touched, "order_id", "left_semi"), until)
        changed = changed_months(old, new)
        if changed:
            kept = table.read(changed).join(touched, "order_id", "left_anti")
            rows = kept.unionByName(new).filter(month_name().isin(changed))
            table.replace(rows.withColumn("created_at", F.lit(str(until)).cast("timestamp_ntz")), month_name(), changed)
        return changed
    finally:
        touched.unpersist()


def month_summary(fact: DataFrame) -> DataFrame:
    """Rows, net amount and load time of every stored month."""
    return fact.groupBy(F.floor(F.col("date_key") / 100).cast("long").alias("month")).agg(
        F.count("*").alias("n_rows"), F.sum("net_amount").alias("net_amount"), F.max("created_at").alias("created_at")
    )
