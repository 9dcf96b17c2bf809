"""Order-header reports over the current header of each order.

The current header of an order is the latest delivered one (arrival time,
then file name); re-sent and repeated headers therefore count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.clean import TypedFields, clean_field, lenient_date
from larder.plans.star import HEADER_ORDER_SQL, LENIENT_DATE_SQL, current_headers


def orders_latest_version(order_rows: DataFrame) -> DataFrame:
    """One current header per order with the number of rows delivered for it."""
    headers = current_headers(order_rows, ("customer_id", "order_date", "freight", "src_file", "landed_at"), with_count=True)
    fields = TypedFields(headers)
    return headers.select(
        "order_id",
        "customer_id",
        lenient_date(fields.text("order_date")).alias("order_date"),
        "freight",
        "src_file",
        "landed_at",
        "n_deliveries",
    )


def _dated_headers(order_rows: DataFrame) -> DataFrame:
    headers = current_headers(
        order_rows, ("customer_id", "freight", "ship_via", "order_date", "required_date", "shipped_date")
    )
    fields = TypedFields(headers)
    return headers.select(
        "order_id",
        "customer_id",
        "freight",
        clean_field(fields, "ship_via", "text").alias("ship_via"),
        lenient_date(fields.text("order_date")).alias("order_date"),
        lenient_date(fields.text("required_date")).alias("required_date"),
        lenient_date(fields.text("shipped_date")).alias("shipped_date"),
    )


def late_shipments(order_rows: DataFrame) -> DataFrame:
    h = _dated_headers(order_rows)
    days = F.datediff("shipped_date", "required_date")
    return h.filter(F.col("required_date").isNotNull() & F.col("shipped_date").isNotNull() & (days > 0)).select(
        "order_id", "customer_id", "required_date", "shipped_date", days.cast("int").alias("days_late")
    )


def unshipped_orders(order_rows: DataFrame, run_date) -> DataFrame:
    h = _dated_headers(order_rows)
    run = F.lit(str(run_date)).cast("date")
    return h.filter(F.col("shipped_date").isNull() & F.col("order_date").isNotNull()).select(
        "order_id", "order_date", F.datediff(run, F.col("order_date")).cast("int").alias("days_open"), "freight"
    )


def freight_by_shipper(order_rows: DataFrame) -> DataFrame:
    h = _dated_headers(order_rows).withColumn("freight", F.coalesce(F.col("freight").cast("double"), F.lit(0.0)))
    return h.groupBy("ship_via").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("freight").alias("total_freight"),
        (F.sum("freight") / F.count(F.lit(1))).alias("avg_freight"),
        F.max("freight").alias("max_freight"),
    )


def shipping_lead_time(order_rows: DataFrame) -> DataFrame:
    h = _dated_headers(order_rows)
    readable = F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()
    days = F.when(readable, F.datediff("shipped_date", "order_date"))
    return h.groupBy("ship_via").agg(
        F.count_if(readable).alias("n_shipped"),
        F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(~readable).alias("n_unreadable"),
    )


def order_features(order_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Current headers with their shipper, employee, freight and size
    (lines and units per order, from the fact), and whether they shipped
    late."""
    h = current_headers(order_rows, ("ship_via", "employee_id", "freight", "required_date", "shipped_date"))
    fields = TypedFields(h)
    headers = h.select(
        F.col("order_id").cast("string").alias("order_id"),
        clean_field(fields, "ship_via", "text").alias("ship_via"),
        clean_field(fields, "employee_id", "text").alias("employee_id"),
        clean_field(fields, "freight", "double").alias("freight"),
        lenient_date(fields.text("required_date")).alias("required_date"),
        lenient_date(fields.text("shipped_date")).alias("shipped_date"),
    )
    size = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"), F.sum("quantity").cast("double").alias("units")
    )
    return headers.join(size, "order_id", "left").fillna({"n_lines": 0.0, "units": 0.0}).withColumn(
        "shipped_late",
        F.when(
            F.col("required_date").isNotNull() & F.col("shipped_date").isNotNull(),
            (F.col("shipped_date") > F.col("required_date")).cast("double"),
        ),
    )


def risk_pipeline():
    """Feature encoding and logistic regression, as one Spark ML pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    return Pipeline(
        stages=[
            StringIndexer(inputCols=["ship_via", "employee_id"], outputCols=["_via_i", "_emp_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_via_i", "_emp_i"], outputCols=["_via_v", "_emp_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["_via_v", "_emp_v", "_log_freight", "n_lines", "units"], outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="shipped_late", probabilityCol="_p", regParam=0.01, maxIter=50),
        ]
    )


def _with_log_freight(df: DataFrame) -> DataFrame:
    return df.withColumn("_log_freight", F.log1p(F.greatest(F.col("freight"), F.lit(0.0))))


def late_shipment_risk(order_rows: DataFrame, lines: DataFrame, run_date) -> DataFrame:
    """Chance that each open order (no readable shipment date, readable
    required date) ships after its required date.  Orders whose required date
    lies before ``run_date`` are late already and get 1; the others are scored
    by a logistic model trained on orders whose both dates are readable."""
    from pyspark.ml.functions import vector_to_array

    feats = _with_log_freight(order_features(order_rows, lines))
    past = feats.filter(F.col("shipped_late").isNotNull())
    open_orders = feats.filter(F.col("shipped_date").isNull() & F.col("required_date").isNotNull())
    model = risk_pipeline().fit(past)
    scored = model.transform(open_orders)
    return scored.select(
        "order_id",
        "ship_via",
        "employee_id",
        "freight",
        "n_lines",
        "units",
        "required_date",
        F.when(F.col("required_date") < F.lit(str(run_date)).cast("date"), 1.0)
        .otherwise(vector_to_array("_p")[1])
        .alias("late_probability"),
    )


# Reference SQL (DuckDB dialect) over the delivered ``order_feed``: the
# common table ``cur`` holds one current header per order with dates read.
CURRENT_HEADERS_CTE_SQL = ("""
WITH h AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {header_order}) AS rn
    FROM order_feed WHERE order_id IS NOT NULL
  ) WHERE rn = 1
), cur AS (
  SELECT order_id, customer_id, freight, src_file, landed_at, coalesce(CAST(ship_via AS VARCHAR), 'N/A') AS ship_via,
         {order_date} AS order_day, {required_date} AS required_day, {shipped_date} AS shipped_day
  FROM h
)
""").format(
    header_order=HEADER_ORDER_SQL, **{f: LENIENT_DATE_SQL.format(t=f) for f in ("order_date", "required_date", "shipped_date")}
)

LATE_SHIPMENTS_SQL = """
SELECT order_id, customer_id, required_day AS required_date, shipped_day AS shipped_date,
       CAST(shipped_day - required_day AS INTEGER) AS days_late
FROM cur WHERE shipped_day > required_day
"""

UNSHIPPED_ORDERS_SQL = """
SELECT order_id, order_day AS order_date, CAST(DATE '2024-08-01' - order_day AS INTEGER) AS days_open, freight
FROM cur WHERE shipped_day IS NULL AND order_day IS NOT NULL
"""

FREIGHT_BY_SHIPPER_SQL = """
SELECT ship_via, count(*) AS n_orders, sum(coalesce(freight, 0.0)) AS total_freight,
       sum(coalesce(freight, 0.0)) / count(*) AS avg_freight, max(coalesce(freight, 0.0)) AS max_freight
FROM cur GROUP BY 1
"""

SHIPPING_LEAD_TIME_SQL = """
SELECT ship_via,
       count(*) FILTER (WHERE order_day IS NOT NULL AND shipped_day IS NOT NULL) AS n_shipped,
       avg(shipped_day - order_day) FILTER (WHERE order_day IS NOT NULL AND shipped_day IS NOT NULL) AS avg_days,
       CAST(max(shipped_day - order_day) FILTER (WHERE order_day IS NOT NULL AND shipped_day IS NOT NULL) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE order_day IS NULL OR shipped_day IS NULL) AS n_unreadable
FROM cur GROUP BY 1
"""

ORDERS_LATEST_VERSION_SQL = """
SELECT c.order_id, c.customer_id, c.order_day AS order_date, c.freight, c.src_file, c.landed_at, n.n_deliveries
FROM cur c JOIN (SELECT order_id, count(*) AS n_deliveries FROM order_feed GROUP BY 1) n USING (order_id)
"""
