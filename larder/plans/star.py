"""The star: calendar dimension and order-line fact.

The fact keeps every delivered order line exactly once.  Each line takes its
order's *current header* — among the header rows delivered for its order id,
the one that arrived last (arrival time, then file name) — so re-sent and
repeated headers never multiply lines.  Headers are reduced to one per order
before the join, and lines without an order id are spread by a second join
key, so a NULL key never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from larder.functions.clean import NOT_AVAILABLE, TypedFields, clean_field, date_key, lenient_date
from larder.operators.latest import latest_per_key
from larder.schemas import ARRIVAL_COLUMN, CALENDAR_SCHEMA, FACT_SCHEMA, FILE_COLUMN, ORDER_DETAILS
from larder.sources.bronze import load_timestamp
from larder.sources.tables import conform_to_schema

# Which delivered header is an order's current one: the latest arrival, then
# the greatest file name.  Headers equal on both are told apart by the
# remaining columns, greatest first, in this order -- the columns reports
# read come first, so a report only carries the prefix it needs.
HEADER_TIE_ORDER = (
    ARRIVAL_COLUMN, FILE_COLUMN, "customer_id", "order_date", "employee_id", "ship_country",
    "required_date", "shipped_date", "ship_via", "freight", "ship_name", "ship_address",
    "ship_city", "ship_postal_code",
)


def current_headers(order_rows: DataFrame, values: tuple[str, ...] | None = None, with_count: bool = False) -> DataFrame:
    """One header per non-NULL order id: the latest delivered (arrival time,
    then file name, then the tie order above), with the ``values`` columns
    as delivered (all columns when not given)."""
    rows = order_rows.filter(F.col("order_id").isNotNull())
    if values is None:
        values = tuple(c for c in order_rows.columns if c != "order_id")
    values = tuple(v for v in values if v in order_rows.columns)
    ranked = [c for c in HEADER_TIE_ORDER if c in order_rows.columns]
    last = max([ranked.index(v) for v in values if v in ranked], default=1)
    order = ranked[: max(last, 1) + 1]
    return latest_per_key(rows, ["order_id"], order, list(values), count_as="n_deliveries" if with_count else None)


NULL_KEY_SALTS = 512

HEADER_COLUMNS = ("customer_id", "order_date", "employee_id", "ship_country")


def header_attributes(headers: DataFrame) -> DataFrame:
    """Header columns the fact and reports read, cleaned once per order."""
    fields = TypedFields(headers)
    return headers.select(
        F.col("order_id").alias("_header_order_id"),
        F.col("customer_id").alias("header_customer_id"),
        lenient_date(fields.text("order_date")).alias("order_date"),
        clean_field(fields, "employee_id", "text").alias("employee_id"),
        clean_field(fields, "ship_country", "upper").alias("ship_country"),
    )


def line_amounts() -> tuple[Column, Column]:
    """Gross and net amount of a cleaned order line."""
    gross = F.col("unit_price") * F.col("quantity")
    return gross, gross * (F.lit(1.0) - F.col("discount"))


def order_lines(line_rows: DataFrame, order_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every delivered line with its cleaned measures, amounts and the
    attributes of its current header (NULL where it has none).  ``keep``
    names line columns to carry through unchanged.

    The fact is a projection of this; reports that need a header attribute
    the fact does not carry read it from here, so every report sees the
    same header choice.
    """
    fields = TypedFields(line_rows)
    lines = line_rows.select(
        F.col("order_id").alias("_line_order_id"),
        *[clean_field(fields, name, rule).alias(name) for name, rule in ORDER_DETAILS.fields],
        F.col(FILE_COLUMN),
        F.col(ARRIVAL_COLUMN),
        *[F.col(c) for c in keep],
    )
    headers = header_attributes(current_headers(order_rows, HEADER_COLUMNS))
    same_type = isinstance(line_rows.schema["order_id"].dataType, IntegralType) and isinstance(
        order_rows.schema["order_id"].dataType, IntegralType
    )
    if not same_type:
        lines = lines.withColumn("_line_order_id", F.col("_line_order_id").cast("string"))
        headers = headers.withColumn("_header_order_id", F.col("_header_order_id").cast("string"))
    # Lines without an order id can match no header.  They get a salt in
    # 1..NULL_KEY_SALTS as a second join key (headers carry 0), so they are
    # spread over many tasks instead of all hashing to one.
    salt = F.when(
        F.col("_line_order_id").isNull(),
        F.pmod(F.xxhash64("product_id", "unit_price", "quantity", "discount"), F.lit(NULL_KEY_SALTS)) + 1,
    ).otherwise(F.lit(0))
    lines = lines.withColumn("_null_salt", salt.cast("int"))
    # Always 0, but not a constant: the optimiser would drop a constant key.
    headers = headers.withColumn("_header_salt", F.pmod(F.xxhash64("_header_order_id"), F.lit(1)).cast("int"))
    joined = lines.join(
        headers,
        (F.col("_line_order_id") == F.col("_header_order_id")) & (F.col("_null_salt") == F.col("_header_salt")),
        "left",
    )
    gross, net = line_amounts()
    return joined.select(
        "order_id",
        F.coalesce(F.col("header_customer_id"), F.lit(NOT_AVAILABLE)).alias("customer_id"),
        "product_id",
        date_key(F.col("order_date")).alias("date_key"),
        "unit_price",
        "quantity",
        "discount",
        gross.alias("gross_amount"),
        net.alias("net_amount"),
        "order_date",
        F.coalesce(F.col("employee_id"), F.lit(NOT_AVAILABLE)).alias("employee_id"),
        F.coalesce(F.col("ship_country"), F.lit(NOT_AVAILABLE)).alias("ship_country"),
        F.col(FILE_COLUMN),
        F.col(ARRIVAL_COLUMN),
        *[F.col(c) for c in keep],
    )


def fact_orders(line_rows: DataFrame, order_rows: DataFrame, run_ts=None) -> DataFrame:
    """The order-line fact: one row per delivered line, with customer, date
    key, gross = unit_price * quantity and net = gross * (1 - discount)."""
    lines = order_lines(line_rows, order_rows).withColumn("created_at", load_timestamp(run_ts))
    return conform_to_schema(lines, FACT_SCHEMA)


def headers_of_orders(headers: DataFrame) -> DataFrame:
    """``order_id, customer_id, date_key`` of each order's current header, from
    cleaned headers with their arrival and file."""
    dated = headers.filter(F.col("order_id") != NOT_AVAILABLE).withColumn("date_key", date_key(F.col("order_date")))
    return latest_per_key(dated, ["order_id"], [ARRIVAL_COLUMN, FILE_COLUMN, "customer_id", "date_key"], ["customer_id", "date_key"])


def fact_of_cleaned(lines: DataFrame, headers: DataFrame, run_ts=None) -> DataFrame:
    """The order-line fact from cleaned lines and headers, such as silver's."""
    # Lines without an order match no header and would all meet in one task.
    known = F.col("order_id") != NOT_AVAILABLE
    with_order = lines.filter(known).join(headers_of_orders(headers), "order_id", "left")
    without = lines.filter(~known).withColumns({"customer_id": F.lit(None).cast("string"), "date_key": F.lit(None).cast("long")})
    gross, net = line_amounts()
    rows = with_order.unionByName(without).withColumns({
        "customer_id": F.coalesce("customer_id", F.lit(NOT_AVAILABLE)), "gross_amount": gross, "net_amount": net, "created_at": load_timestamp(run_ts),
    })
    return conform_to_schema(rows, FACT_SCHEMA)


def calendar_from_dates(dates: DataFrame, column: str = "order_date") -> DataFrame:
    """One row per day from the earliest to the latest date, both included.

    The bounds are found by one aggregate and the days generated inside the
    plan, so nothing passes through the Spark driver.  ``week`` is the ISO
    week, ``day_of_week`` runs Monday 1 to Sunday 7, names are full English.
    """
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    dow = F.weekday(d) + 1
    out = days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
    )
    return conform_to_schema(out, CALENDAR_SCHEMA)


def dim_calendar(order_rows: DataFrame) -> DataFrame:
    """Calendar over the span of leniently read order dates."""
    fields = TypedFields(order_rows)
    return calendar_from_dates(order_rows.select(lenient_date(fields.text("order_date")).alias("order_date")))


# Reference SQL (DuckDB dialect) over the delivered tables, used by the tests
# as an independent statement of the same results.  ``FACT_CTE_SQL`` defines
# the common table ``fact``: every delivered line with its current header.
LENIENT_DATE_SQL = """CASE
  WHEN regexp_matches({t}, '^(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})([ T]\\d{{1,2}}:\\d{{2}}.*)?$')
    THEN try_strptime(regexp_extract({t}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1), '%Y-%m-%d')::DATE
  WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({t}, '%m/%d/%Y')::DATE
  WHEN regexp_matches({t}, '^\\d{{1,2}}-[A-Za-z]{{3}}-\\d{{4}}$') THEN try_strptime({t}, '%d-%b-%Y')::DATE
END"""

HEADER_ORDER_SQL = ", ".join(f"{c} DESC" for c in HEADER_TIE_ORDER)

FACT_CTE_SQL = """
WITH header AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY """ + HEADER_ORDER_SQL + """) AS rn
    FROM order_feed WHERE order_id IS NOT NULL
  ) WHERE rn = 1
), dated AS (
  SELECT *, """ + LENIENT_DATE_SQL.format(t="order_date") + """ AS order_day FROM header
), fact AS (
  SELECT coalesce(CAST(l.order_id AS VARCHAR), 'N/A') AS order_id,
         coalesce(h.customer_id, 'N/A') AS customer_id,
         coalesce(CAST(l.product_id AS VARCHAR), 'N/A') AS product_id,
         CAST(year(h.order_day) * 10000 + month(h.order_day) * 100 + day(h.order_day) AS BIGINT) AS date_key,
         coalesce(l.unit_price, 0.0) AS unit_price,
         CAST(coalesce(l.quantity, 0) AS BIGINT) AS quantity,
         coalesce(CAST(l.discount AS DOUBLE), 0.0) AS discount,
         coalesce(l.unit_price, 0.0) * coalesce(l.quantity, 0) AS gross_amount,
         coalesce(l.unit_price, 0.0) * coalesce(l.quantity, 0) * (1 - coalesce(CAST(l.discount AS DOUBLE), 0.0)) AS net_amount,
         h.order_day AS order_date,
         coalesce(CAST(h.employee_id AS VARCHAR), 'N/A') AS employee_id,
         coalesce(upper(h.ship_country), 'N/A') AS ship_country,
         l.landed_at AS landed_at
  FROM order_detail_feed l LEFT JOIN dated h ON l.order_id = h.order_id
)
"""

FACT_ORDERS_SQL = FACT_CTE_SQL + """
SELECT order_id, customer_id, product_id, date_key, unit_price, quantity, discount,
       gross_amount, net_amount, TIMESTAMP '2024-08-01 00:00:00' AS created_at
FROM fact
"""

DIM_CALENDAR_SQL = """
WITH days AS (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS full_date
  FROM (SELECT """ + LENIENT_DATE_SQL.format(t="order_date") + """ AS d FROM order_feed)
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_key, full_date,
       CAST(year(full_date) AS BIGINT) AS year, CAST(quarter(full_date) AS BIGINT) AS quarter,
       CAST(month(full_date) AS BIGINT) AS month, strftime(full_date, '%B') AS month_name,
       CAST(weekofyear(full_date) AS BIGINT) AS week, CAST(day(full_date) AS BIGINT) AS day_of_month,
       CAST(isodow(full_date) AS BIGINT) AS day_of_week, strftime(full_date, '%A') AS day_name,
       isodow(full_date) >= 6 AS is_weekend
FROM days
"""
