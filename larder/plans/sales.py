"""Sales reports over the order-line fact.

All reports start from ``star.order_lines`` (the fact plus the attributes
of each line's current header).  Reports that attach a dimension attribute
first reduce the fact to one row per dimension key, so the join touches a
few rows per product or day instead of every line, and a product holding a
large share of all lines cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.clean import NOT_AVAILABLE
from larder.operators.ranking import running_totals
from larder.plans.star import LENIENT_DATE_SQL
from larder.session import shared_dir


def dated():
    """Lines whose order date could be read."""
    return F.col("date_key").isNotNull()


def month_of(date_key: Column) -> Column:
    return F.floor(date_key / 100).cast("bigint")


def year_of(date_key: Column) -> Column:
    return F.floor(date_key / 10000).cast("bigint")


def date_of(date_key: Column) -> Column:
    return F.to_date(date_key.cast("string"), "yyyyMMdd")


def _sums(*names: str) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def sales_by_month(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(dated())
        .groupBy(month_of(F.col("date_key")).alias("month"))
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            *_sums("gross_amount", "net_amount"),
        )
    )


def sales_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        *_sums("gross_amount", "net_amount"),
    )


def sales_by_customer(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        *_sums("gross_amount", "net_amount"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )


def sales_by_ship_country(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ship_country").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("net_amount").alias("net_amount"),
    )


def _per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        *_sums("gross_amount", "net_amount"),
    )


def _with_product_attribute(per_product: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    attrs = products.select("product_id", attribute)
    return per_product.join(attrs, "product_id", "left").withColumn(
        attribute, F.coalesce(F.col(attribute), F.lit(NOT_AVAILABLE))
    )


def sales_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    per = _with_product_attribute(_per_product(lines), products, "category_id")
    return per.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net_amount").alias("net_amount"),
    )


def sales_by_supplier(lines: DataFrame, products: DataFrame) -> DataFrame:
    per = _with_product_attribute(_per_product(lines), products, "supplier_id")
    return per.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        *_sums("gross_amount", "net_amount"),
    )


def sales_by_employee_year(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(dated())
        .groupBy("employee_id", year_of(F.col("date_key")).alias("year"))
        .agg(F.count_distinct("order_id").alias("n_orders"), F.sum("net_amount").alias("net_amount"))
    )


def sales_by_weekday(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    per_day = lines.filter(dated()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").alias("net_amount")
    )
    days = calendar.select("date_key", "day_of_week", "day_name", "is_weekend")
    return (
        per_day.join(days, "date_key")
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(F.sum("n_lines").cast("bigint").alias("n_lines"), F.sum("net_amount").alias("net_amount"))
    )


def discount_impact(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("discount")
        .agg(F.count(F.lit(1)).alias("n_lines"), *_sums("gross_amount", "net_amount"))
        .withColumn("discount_amount", F.col("gross_amount") - F.col("net_amount"))
    )


def sales_rollup_country_year(lines: DataFrame) -> DataFrame:
    """Country and year, country subtotals and a grand total, in one rollup."""
    return (
        lines.filter(dated())
        .withColumn("year", year_of(F.col("date_key")))
        .rollup("ship_country", "year")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.sum("net_amount").alias("net_amount"),
            (F.grouping("ship_country") + F.grouping("year")).cast("int").alias("level"),
        )
        .select("ship_country", "year", "level", "n_orders", "net_amount")
    )


def _rank_order(value: str, tie: str) -> list[Column]:
    return [F.round(F.col(value), 2).desc(), F.col(tie).asc()]


def top_products_per_month(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by net per month.  The row_number filter
    is planned as a window group limit: each task keeps only its own top k
    per month before the shuffle."""
    per = lines.filter(dated()).groupBy(month_of(F.col("date_key")).alias("month"), "product_id").agg(
        F.sum("net_amount").alias("net_amount")
    )
    w = Window.partitionBy("month").orderBy(*_rank_order("net_amount", "product_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "product_id", "net_amount")
    )


def top_customers(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest net; a global top-k, each task
    keeping its own k best before the final merge."""
    per = lines.filter(F.col("customer_id") != NOT_AVAILABLE).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("n_orders"), F.sum("net_amount").alias("net_amount")
    )
    top = per.orderBy(*_rank_order("net_amount", "customer_id")).limit(k)
    w = Window.orderBy(*_rank_order("net_amount", "customer_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "customer_id", "n_orders", "net_amount")


def top_products_per_customer(lines: DataFrame, k: int = 3) -> DataFrame:
    per = lines.filter(F.col("customer_id") != NOT_AVAILABLE).groupBy("customer_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count_distinct("order_id").alias("n_orders")
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("customer_id", F.col("rank").cast("int"), "product_id", "units", "n_orders")
    )


def product_rank_in_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Dense rank of every sold product within its category by net rounded
    to cents (descending), and its share of the category's net.

    A dense rank is the place of a product's rounded net among the distinct
    rounded nets of its category.  Distinct (category, level) pairs are put
    in one global order and numbered by a parallel prefix sum; a level's
    rank is its number minus its category's first number, plus one.  No
    category is ever gathered into one task.
    """
    per = lines.groupBy("product_id").agg(F.sum("net_amount").alias("net_amount"))
    per = _with_product_attribute(per, products, "category_id").withColumn("_level", F.round(F.col("net_amount"), 2))
    # Sums of doubles may differ from run to run in their last digit, so ranks and rows come from one run.
    shared_dir(lines.sparkSession)
    per = per.checkpoint()
    levels = per.select("category_id", "_level").distinct().withColumn("_one", F.lit(1))
    numbered = running_totals(
        levels, [F.col("category_id").asc(), F.col("_level").desc()], "_one", position_as="_pos", running_as="_run"
    )
    first = numbered.groupBy("category_id").agg(F.min("_pos").alias("_first"))
    ranks = numbered.join(first, "category_id").select(
        "category_id", "_level", (F.col("_pos") - F.col("_first") + 1).cast("int").alias("category_rank")
    )
    totals = per.groupBy("category_id").agg(F.sum("net_amount").alias("_total"))
    return (
        per.join(ranks, ["category_id", "_level"])
        .join(totals, "category_id")
        .select(
            "category_id",
            "product_id",
            "net_amount",
            "category_rank",
            F.when(F.col("_total") != 0, F.col("net_amount") / F.col("_total")).alias("category_share"),
        )
    )


def abc_product_classes(lines: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Pareto classes: A up to ``a_share`` of cumulative net, B up to
    ``b_share``, C beyond, in order of rounded net descending."""
    per = lines.groupBy("product_id").agg(F.sum("net_amount").alias("net_amount"))
    total = per.select(F.sum("net_amount")).scalar()
    ordered = running_totals(per, _rank_order("net_amount", "product_id"), "net_amount", running_as="_running")
    share = F.col("_running") / total
    return ordered.select(
        "product_id",
        "net_amount",
        "position",
        share.alias("cumulative_share"),
        F.when(share <= a_share, "A").when(share <= b_share, "B").otherwise("C").alias("abc_class"),
    )


def running_net_by_product(lines: DataFrame) -> DataFrame:
    per = lines.filter(dated()).groupBy("product_id", month_of(F.col("date_key")).alias("month")).agg(
        F.sum("net_amount").alias("net_amount")
    )
    w = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative_net", F.sum("net_amount").over(w))


def moving_avg_daily_net(lines: DataFrame, calendar: DataFrame, days: int = 7) -> DataFrame:
    """Daily net over every calendar day and its trailing ``days``-day mean.

    Each day's net is sent to the ``days`` days whose window holds it and
    summed there, so no single window spans the whole calendar.
    """
    per_day = lines.filter(dated()).groupBy("date_key").agg(F.sum("net_amount").alias("net_amount"))
    daily = calendar.select("date_key", "full_date").join(per_day, "date_key", "left").withColumn(
        "net_amount", F.coalesce(F.col("net_amount"), F.lit(0.0))
    )
    spread = daily.select(
        F.col("full_date").alias("source_date"),
        "net_amount",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"),
    ).withColumn("full_date", F.date_add("source_date", F.col("offset")))
    windowed = spread.groupBy("full_date").agg(
        F.sum("net_amount").alias("_window_sum"), F.count(F.lit(1)).alias("_window_days")
    )
    return daily.join(windowed, "full_date").select(
        "date_key", "net_amount", (F.col("_window_sum") / F.col("_window_days")).alias("avg_7d")
    )


def yoy_monthly_growth(lines: DataFrame) -> DataFrame:
    monthly = sales_by_month(lines).select("month", "net_amount")
    prior = monthly.select((F.col("month") + 100).alias("month"), F.col("net_amount").alias("prior_net"))
    return monthly.join(prior, "month", "left").withColumn(
        "growth",
        F.when(F.col("prior_net").isNotNull() & (F.col("prior_net") != 0), F.col("net_amount") / F.col("prior_net") - 1),
    )


def basket_size_by_month(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(dated() & (F.col("order_id") != NOT_AVAILABLE))
        .groupBy(month_of(F.col("date_key")).alias("month"))
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.count(F.lit(1)).alias("_lines"),
            F.sum("quantity").alias("_units"),
            F.sum("net_amount").alias("_net"),
        )
        .select(
            "month",
            "n_orders",
            (F.col("_lines") / F.col("n_orders")).alias("lines_per_order"),
            (F.col("_units") / F.col("n_orders")).alias("units_per_order"),
            (F.col("_net") / F.col("n_orders")).alias("net_per_order"),
        )
    )


def price_deviation_lines(lines: DataFrame, products: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Lines charged more than ``tolerance`` away from the product's list price.

    The join is planned by adaptive execution: the product dimension is
    broadcast when its measured size is under the broadcast threshold, and
    a hot product is split by the skew-join rule otherwise.
    """
    listed = products.select("product_id", F.col("unit_price").alias("list_price")).filter(F.col("list_price") > 0)
    return (
        lines.filter(F.col("unit_price") > 0)
        .join(listed, "product_id")
        .filter(F.abs(F.col("unit_price") - F.col("list_price")) > F.lit(tolerance) * F.col("list_price"))
        .select("order_id", "product_id", "unit_price", "list_price", (F.col("unit_price") / F.col("list_price")).alias("ratio"))
    )


def product_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with
    supports and lift.

    Baskets are distinct (order, product) rows.  A pair can only reach the
    minimum if both products do, so rarer products are dropped before the
    pairs are formed (exact pruning).  Pairs are counted with a grouped
    aggregate that reduces map-side.
    """
    baskets = lines.filter((F.col("order_id") != NOT_AVAILABLE) & (F.col("product_id") != NOT_AVAILABLE)).select(
        "order_id", "product_id"
    ).distinct()
    total_orders = baskets.select(F.count_distinct("order_id")).scalar()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = support.filter(F.col("support") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .filter(F.col("n_orders") >= min_orders)
    )
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("support").alias("support_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("support").alias("support_b"))
    return (
        pairs.join(sa, "product_a")
        .join(sb, "product_b")
        .select(
            "product_a",
            "product_b",
            "n_orders",
            "support_a",
            "support_b",
            (F.col("n_orders").cast("double") * total_orders / (F.col("support_a") * F.col("support_b"))).alias("lift"),
        )
    )


# Reference SQL (DuckDB dialect) for the sales reports, over the ``fact``
# common table of ``star.FACT_CTE_SQL``.
SALES_BY_MONTH_SQL = """
SELECT date_key // 100 AS month, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(gross_amount) AS gross_amount, sum(net_amount) AS net_amount
FROM fact WHERE date_key IS NOT NULL GROUP BY 1
"""

SALES_BY_PRODUCT_SQL = """
SELECT product_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(gross_amount) AS gross_amount, sum(net_amount) AS net_amount
FROM fact GROUP BY 1
"""

SALES_BY_CUSTOMER_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines, sum(gross_amount) AS gross_amount,
       sum(net_amount) AS net_amount, min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM fact GROUP BY 1
"""

SALES_BY_SHIP_COUNTRY_SQL = """
SELECT ship_country, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines, sum(net_amount) AS net_amount
FROM fact GROUP BY 1
"""

SALES_BY_EMPLOYEE_YEAR_SQL = """
SELECT employee_id, date_key // 10000 AS year, count(DISTINCT order_id) AS n_orders, sum(net_amount) AS net_amount
FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2
"""

DISCOUNT_IMPACT_SQL = """
SELECT discount, count(*) AS n_lines, sum(gross_amount) AS gross_amount, sum(net_amount) AS net_amount,
       sum(gross_amount) - sum(net_amount) AS discount_amount
FROM fact GROUP BY 1
"""

SALES_ROLLUP_COUNTRY_YEAR_SQL = """
SELECT ship_country, date_key // 10000 AS year,
       CAST(grouping(ship_country) + grouping(date_key // 10000) AS INTEGER) AS level,
       count(DISTINCT order_id) AS n_orders, sum(net_amount) AS net_amount
FROM fact WHERE date_key IS NOT NULL
GROUP BY ROLLUP (ship_country, date_key // 10000)
"""

TOP_PRODUCTS_PER_MONTH_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, net_amount FROM (
  SELECT month, product_id, net_amount,
         row_number() OVER (PARTITION BY month ORDER BY round(net_amount, 2) DESC, product_id ASC) AS rank
  FROM (SELECT date_key // 100 AS month, product_id, sum(net_amount) AS net_amount
        FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY round(net_amount, 2) DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, n_orders, net_amount
FROM (SELECT customer_id, count(DISTINCT order_id) AS n_orders, sum(net_amount) AS net_amount
      FROM fact WHERE customer_id <> 'N/A' GROUP BY 1)
ORDER BY rank LIMIT 100
"""

TOP_PRODUCTS_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, units, n_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, product_id ASC) AS rank
  FROM (SELECT customer_id, product_id, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS n_orders
        FROM fact WHERE customer_id <> 'N/A' GROUP BY 1, 2)
) WHERE rank <= 3
"""

ABC_PRODUCT_CLASSES_SQL = """
SELECT product_id, net_amount, position, cumulative_share,
       CASE WHEN cumulative_share <= 0.80 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
  SELECT product_id, net_amount,
         row_number() OVER (ORDER BY round(net_amount, 2) DESC, product_id ASC) AS position,
         sum(net_amount) OVER (ORDER BY round(net_amount, 2) DESC, product_id ASC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(net_amount) OVER () AS cumulative_share
  FROM (SELECT product_id, sum(net_amount) AS net_amount FROM fact GROUP BY 1)
)
"""

RUNNING_NET_BY_PRODUCT_SQL = """
SELECT product_id, month, net_amount,
       sum(net_amount) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_net
FROM (SELECT product_id, date_key // 100 AS month, sum(net_amount) AS net_amount
      FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2)
"""

YOY_MONTHLY_GROWTH_SQL = """
, monthly AS (SELECT date_key // 100 AS month, sum(net_amount) AS net_amount FROM fact WHERE date_key IS NOT NULL GROUP BY 1)
SELECT m.month, m.net_amount, p.net_amount AS prior_net,
       CASE WHEN p.net_amount IS NOT NULL AND p.net_amount <> 0 THEN m.net_amount / p.net_amount - 1 END AS growth
FROM monthly m LEFT JOIN monthly p ON p.month = m.month - 100
"""

BASKET_SIZE_BY_MONTH_SQL = """
SELECT date_key // 100 AS month, count(DISTINCT order_id) AS n_orders,
       count(*) / count(DISTINCT order_id) AS lines_per_order,
       sum(quantity) / count(DISTINCT order_id) AS units_per_order,
       sum(net_amount) / count(DISTINCT order_id) AS net_per_order
FROM fact WHERE date_key IS NOT NULL AND order_id <> 'N/A' GROUP BY 1
"""

PRODUCT_PAIRS_SQL = """
, baskets AS (SELECT DISTINCT order_id, product_id FROM fact WHERE order_id <> 'N/A' AND product_id <> 'N/A'),
support AS (SELECT product_id, count(*) AS support FROM baskets GROUP BY 1),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       any_value(sa.support) AS support_a, any_value(sb.support) AS support_b,
       count(*) * any_value(total.n) / (any_value(sa.support) * any_value(sb.support)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN support sa ON sa.product_id = a.product_id JOIN support sb ON sb.product_id = b.product_id, total
GROUP BY 1, 2 HAVING count(*) >= 5
"""

MOVING_AVG_DAILY_NET_SQL = """
, days AS (SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS d
           FROM (SELECT """ + LENIENT_DATE_SQL.format(t="order_date") + """ AS order_day FROM order_feed)),
daily AS (SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d,
                 coalesce((SELECT sum(net_amount) FROM fact f WHERE f.date_key = CAST(strftime(d, '%Y%m%d') AS BIGINT)), 0.0) AS net_amount
          FROM days)
SELECT date_key, net_amount,
       avg(net_amount) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM daily
"""

SALES_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(order_date) AS BIGINT) AS day_of_week, strftime(order_date, '%A') AS day_name,
       isodow(order_date) >= 6 AS is_weekend, count(*) AS n_lines, sum(net_amount) AS net_amount
FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2, 3
"""

# Reports over ``fact`` and ``product_dim`` (``gold.PRODUCT_DIM_CTE_SQL``),
# the two common tables joined into one WITH clause.
SALES_BY_CATEGORY_SQL = """
, per AS (SELECT product_id, count(*) AS n_lines, sum(quantity) AS units, sum(net_amount) AS net_amount FROM fact GROUP BY 1)
SELECT coalesce(d.category_id, 'N/A') AS category_id, count(*) AS n_products, CAST(sum(n_lines) AS BIGINT) AS n_lines,
       CAST(sum(units) AS BIGINT) AS units, sum(p.net_amount) AS net_amount
FROM per p LEFT JOIN product_dim d USING (product_id) GROUP BY 1
"""

SALES_BY_SUPPLIER_SQL = """
, per AS (SELECT product_id, count(*) AS n_lines, sum(gross_amount) AS gross_amount, sum(net_amount) AS net_amount FROM fact GROUP BY 1)
SELECT coalesce(d.supplier_id, 'N/A') AS supplier_id, count(*) AS n_products, CAST(sum(n_lines) AS BIGINT) AS n_lines,
       sum(p.gross_amount) AS gross_amount, sum(p.net_amount) AS net_amount
FROM per p LEFT JOIN product_dim d USING (product_id) GROUP BY 1
"""

PRODUCT_RANK_IN_CATEGORY_SQL = """
, per AS (SELECT f.product_id, coalesce(any_value(d.category_id), 'N/A') AS category_id, sum(f.net_amount) AS net_amount
          FROM fact f LEFT JOIN product_dim d USING (product_id) GROUP BY 1)
SELECT category_id, product_id, net_amount,
       CAST(dense_rank() OVER (PARTITION BY category_id ORDER BY round(net_amount, 2) DESC) AS INTEGER) AS category_rank,
       CASE WHEN sum(net_amount) OVER (PARTITION BY category_id) <> 0
            THEN net_amount / sum(net_amount) OVER (PARTITION BY category_id) END AS category_share
FROM per
"""

PRICE_DEVIATION_LINES_SQL = """
SELECT f.order_id, f.product_id, f.unit_price, d.unit_price AS list_price, f.unit_price / d.unit_price AS ratio
FROM fact f JOIN product_dim d USING (product_id)
WHERE d.unit_price > 0 AND f.unit_price > 0 AND abs(f.unit_price - d.unit_price) > 0.05 * d.unit_price
"""
