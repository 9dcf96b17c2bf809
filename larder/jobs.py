"""Runnable jobs: each reads a stage root and returns its result table.

Every job takes ``(spark, stage_root)``.  Jobs that write tables write them
under a fresh folder inside the session's shared checkpoint folder and
return the table as written.  Run time defaults to a fixed instant so reruns
are reproducible; pass ``run_ts=None`` to stamp with the session clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.checks import fact_orphans as _fact_orphans
from larder.operators.checks import key_violations as _key_violations
from larder.operators.merge import merge_insert_new, merge_update_changed
from larder.plans import (
    approx, audits, customers, gold, layers, month_refresh, order_audit, orders, products, quarantine, recommendations, refresh, restatement, sales, star,
    stored,
)
from larder.schemas import ARRIVAL_COLUMN, CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS
from larder.session import fresh_folder
from larder.sources.parts import PartTable
from larder.sources.stage import Stage, open_stage
from larder.sources.tables import Warehouse, conform_to_schema

RUN_TS = "2024-08-01 00:00:00"
LEGACY_CUSTOMER_DIM = "customer_dim_legacy"
PRODUCT_SPLIT_INSTANT = "2024-01-01 00:00:00"
AS_OF_INSTANT = "2024-01-01 00:00:00"
LAST_MONTH_INSTANT = "2024-07-01 00:00:00"


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, label))


def legacy_customer_dimension(stage: Stage) -> DataFrame:
    """The inherited customer dimension, fitted to the dimension schema."""
    return conform_to_schema(stage.table(LEGACY_CUSTOMER_DIM), gold.CUSTOMER_DIM_SCHEMA)


# --- bronze -----------------------------------------------------------------

def _bronze_job(spark, stage_root, entity, run_ts):
    table = f"bronze_{entity.name}"
    return _warehouse(spark, table).overwrite(layers.bronze(open_stage(spark, stage_root), entity, run_ts), table)


def bronze_customers(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Land every delivered customer row unchanged, replacing the bronze table."""
    return _bronze_job(spark, stage_root, CUSTOMERS, run_ts)


def bronze_products(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Land both product exporters' rows, each keeping its own field types."""
    return _bronze_job(spark, stage_root, PRODUCTS, run_ts)


def bronze_orders(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Land every delivered order header unchanged."""
    return _bronze_job(spark, stage_root, ORDERS, run_ts)


def bronze_order_details(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Land every delivered order line unchanged."""
    return _bronze_job(spark, stage_root, ORDER_DETAILS, run_ts)


# --- silver -----------------------------------------------------------------

def _silver_job(spark, stage_root, entity, run_ts):
    table = f"silver_{entity.name}"
    rows = layers.silver(layers.bronze(open_stage(spark, stage_root), entity, run_ts), entity, run_ts)
    return _warehouse(spark, table).overwrite(rows, table)


def silver_customers(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Clean customer rows: ten upper-cased text fields with 'N/A' defaults."""
    return _silver_job(spark, stage_root, CUSTOMERS, run_ts)


def silver_products(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Clean both product exporters into one typed table; bad numbers fail the load."""
    return _silver_job(spark, stage_root, PRODUCTS, run_ts)


def silver_orders(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Clean order headers: lenient dates, upper-cased address text, defaults."""
    return _silver_job(spark, stage_root, ORDERS, run_ts)


def silver_order_details(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Clean order lines: text ids, numeric measures with zero defaults."""
    return _silver_job(spark, stage_root, ORDER_DETAILS, run_ts)


def silver_quarantine(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Load all four silver tables although some numbers are unreadable, and
    list the rows set aside for repair with the fields that failed."""
    rows = quarantine.load_with_quarantine(open_stage(spark, stage_root), _warehouse(spark, "silver_with_quarantine"), run_ts)
    return rows.drop("raw")


# --- hashes and merge branches ----------------------------------------------

def customer_hash_diff(spark: SparkSession, stage_root: str) -> DataFrame:
    """Change hash of every cleaned customer row."""
    rows = layers.hashed_deliveries(open_stage(spark, stage_root), CUSTOMERS)
    return rows.select("customer_id", "src_file", "landed_at", "hash_diff")


def product_hash_diff(spark: SparkSession, stage_root: str) -> DataFrame:
    """Change hash of every cleaned product row over the five tracked fields."""
    rows = layers.hashed_deliveries(open_stage(spark, stage_root), PRODUCTS)
    return rows.select("product_id", "src_file", "landed_at", "hash_diff")


def _customer_sides(spark, stage_root):
    stage = open_stage(spark, stage_root)
    target = legacy_customer_dimension(stage)
    source = gold.merge_source(layers.hashed_deliveries(stage, CUSTOMERS), CUSTOMERS)
    return target, source


def customer_change_actions(spark: SparkSession, stage_root: str) -> DataFrame:
    """insert / update / unchanged / retained for every customer key."""
    target, source = _customer_sides(spark, stage_root)
    return gold.classify_keys(target, source, CUSTOMERS)


def product_change_actions(spark: SparkSession, stage_root: str) -> DataFrame:
    """Classify product keys between deliveries before 2024 and those of 2024."""
    rows = layers.hashed_deliveries(open_stage(spark, stage_root), PRODUCTS)
    split = F.lit(PRODUCT_SPLIT_INSTANT).cast("timestamp_ntz")
    target = gold.merge_source(rows.filter(F.col(ARRIVAL_COLUMN) < split), PRODUCTS)
    source = gold.merge_source(rows.filter(F.col(ARRIVAL_COLUMN) >= split), PRODUCTS)
    return gold.classify_keys(target, source, PRODUCTS)


def customer_updates(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Rows the customer merge's update branch writes."""
    target, source = _customer_sides(spark, stage_root)
    return merge_update_changed(target, source, CUSTOMERS.key, gold.CUSTOMER_DIM_SCHEMA, run_ts)


def customer_inserts(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Rows the customer merge's insert branch writes."""
    target, source = _customer_sides(spark, stage_root)
    return merge_insert_new(target, source, CUSTOMERS.key, gold.CUSTOMER_DIM_SCHEMA, run_ts)


# --- dimensions ---------------------------------------------------------------

def dim_customers(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Merge the latest customer deliveries into the inherited dimension and
    write the result as a new snapshot."""
    target, source = _customer_sides(spark, stage_root)
    store = _warehouse(spark, "gold_dim_customers").snapshots("gold_dim_customers", gold.CUSTOMER_DIM_SCHEMA)
    return gold.commit_merge(store, target, source, CUSTOMERS, run_ts)


def dim_products(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Build the product dimension from all deliveries into an empty target."""
    stage = open_stage(spark, stage_root)
    source = gold.merge_source(layers.hashed_deliveries(stage, PRODUCTS), PRODUCTS)
    store = _warehouse(spark, "gold_dim_products").snapshots("gold_dim_products", gold.PRODUCT_DIM_SCHEMA)
    return gold.commit_merge(store, store.current(), source, PRODUCTS, run_ts)


def dim_customers_replay(spark: SparkSession, stage_root: str) -> DataFrame:
    """The customer dimension as hourly merges from the inherited one kept it."""
    stage = open_stage(spark, stage_root)
    return gold.replay_dimension(legacy_customer_dimension(stage), layers.hashed_deliveries(stage, CUSTOMERS), CUSTOMERS)


def dim_products_replay(spark: SparkSession, stage_root: str) -> DataFrame:
    """The product dimension as hourly merges kept it; stock-only changes stay stale."""
    stage = open_stage(spark, stage_root)
    return gold.replay_dimension(None, layers.hashed_deliveries(stage, PRODUCTS), PRODUCTS)


def dim_customers_as_of(spark: SparkSession, stage_root: str, instant=AS_OF_INSTANT) -> DataFrame:
    """The customer dimension as it stood at ``instant``."""
    stage = open_stage(spark, stage_root)
    return gold.dimension_as_of(
        legacy_customer_dimension(stage), layers.hashed_deliveries(stage, CUSTOMERS), CUSTOMERS, instant
    )


def dim_customers_history(spark: SparkSession, stage_root: str) -> DataFrame:
    """Every version the customer dimension held under hourly merges, with the
    interval it was valid in."""
    stage = open_stage(spark, stage_root)
    return gold.dimension_history(legacy_customer_dimension(stage), layers.hashed_deliveries(stage, CUSTOMERS), CUSTOMERS)


def product_refresh_stored_layers(
    spark: SparkSession, stage_root: str, run_times=(PRODUCT_SPLIT_INSTANT, RUN_TS)
) -> DataFrame:
    """Refresh the products once per run time into the same lasting tables,
    each time with the rows landed before it, unreadable ones left out;
    returns the product dimension after the last run."""
    stage, warehouse = open_stage(spark, stage_root), _warehouse(spark, "product_layers")
    for run_ts in run_times:
        landed = F.col(ARRIVAL_COLUMN) < F.lit(run_ts).cast("timestamp_ntz")
        groups = [g.filter(landed) for g in quarantine.delivered_groups(stage, PRODUCTS)]
        stored.replace_bronze(warehouse, groups, PRODUCTS, run_ts)
        stored.replace_silver(warehouse, PRODUCTS, run_ts, skip_unreadable=True)
        dimension = stored.merge_silver(warehouse, PRODUCTS, run_ts)
    return dimension


def key_violations(spark: SparkSession, stage_root: str) -> DataFrame:
    """Cleaned customer and product keys delivered more than once."""
    stage = open_stage(spark, stage_root)
    customers = _key_violations(layers.hashed_deliveries(stage, CUSTOMERS), CUSTOMERS.key, "customers")
    products = _key_violations(layers.hashed_deliveries(stage, PRODUCTS), PRODUCTS.key, "products")
    return customers.unionByName(products)


# --- star ---------------------------------------------------------------------

def dim_calendar(spark: SparkSession, stage_root: str) -> DataFrame:
    """One row per day over the span of order dates; overwrites the calendar."""
    stage = open_stage(spark, stage_root)
    cal = star.dim_calendar(stage.group("order_feed"))
    return _warehouse(spark, "gold_dim_calendar").overwrite(cal, "gold_dim_calendar")


def fact_orders(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Every delivered order line once, with customer, date key and amounts."""
    stage = open_stage(spark, stage_root)
    fact = star.fact_orders(stage.group("order_detail_feed"), stage.group("order_feed"), run_ts)
    return _warehouse(spark, "gold_fact_orders").overwrite(fact, "gold_fact_orders")


# --- shared inputs of reports -----------------------------------------------

def _lines(stage: Stage) -> DataFrame:
    return star.order_lines(stage.group("order_detail_feed"), stage.group("order_feed"))


def _all_headers(stage: Stage) -> DataFrame:
    """Order headers with the order desk's later corrections."""
    return stage.group("order_feed").unionByName(stage.group("order_feed_corrections"))


def _product_dimension(stage: Stage) -> DataFrame:
    """The product dimension's attributes as a build from all deliveries gives them."""
    return gold.merge_source(layers.hashed_deliveries(stage, PRODUCTS), PRODUCTS)


def _calendar(stage: Stage) -> DataFrame:
    return star.dim_calendar(stage.group("order_feed"))


def fact_orphans(spark: SparkSession, stage_root: str) -> DataFrame:
    """Fact customer, product and date keys with no row in their dimension."""
    stage = open_stage(spark, stage_root)
    # A merge keeps every key of both sides and adds none.
    delivered = layers.cleaned_deliveries(stage, CUSTOMERS).select("customer_id")
    customers = legacy_customer_dimension(stage).select("customer_id").union(delivered)
    return _fact_orphans(
        _lines(stage),
        {
            "customers": ("customer_id", customers, "customer_id"),
            "products": ("product_id", _product_dimension(stage), "product_id"),
            "calendar": ("date_key", _calendar(stage), "date_key"),
        },
    )


def fact_orders_customer_at_order_date(spark: SparkSession, stage_root: str) -> DataFrame:
    """Every order line with its customer's details as of the order date."""
    stage = open_stage(spark, stage_root)
    return order_audit.with_customer_at_order_date(
        _lines(stage), stage.group("order_feed"), dim_customers_history(spark, stage_root)
    )


def fact_orders_restated_by_batch(spark: SparkSession, stage_root: str) -> DataFrame:
    """Fact rows whose customer or date key changed from one refresh to the next."""
    stage = open_stage(spark, stage_root)
    return order_audit.restated_lines(stage.group("order_detail_feed"), _all_headers(stage))


def fact_orders_month_refresh(
    spark: SparkSession, stage_root: str, run_times=(LAST_MONTH_INSTANT, RUN_TS)
) -> DataFrame:
    """Refresh the fact, kept by month, once per run time with the rows landed by
    then; returns rows, net amount and load time of every stored month."""
    stage = open_stage(spark, stage_root)
    lines = layers.cleaned_deliveries(stage, ORDER_DETAILS)
    headers = layers.cleaned(_all_headers(stage), ORDERS)
    table = PartTable(spark, fresh_folder(spark, "fact-months"), star.FACT_SCHEMA)
    for since, until in zip((None, *run_times), run_times):
        month_refresh.refresh_fact_months(table, lines, headers, since, until)
    return month_refresh.month_summary(table.read())


def customer_product_recommendations(spark: SparkSession, stage_root: str) -> DataFrame:
    """Ten products for every customer that they have not bought yet."""
    return recommendations.recommendations(recommendations.purchases(_lines(open_stage(spark, stage_root))))


def incomplete_orders(spark: SparkSession, stage_root: str) -> DataFrame:
    """Orders of which only the header or only the lines have arrived."""
    stage = open_stage(spark, stage_root)
    return order_audit.incomplete_orders(stage.group("order_detail_feed"), _all_headers(stage))


# --- stage audits -------------------------------------------------------------

def stage_file_inventory(spark: SparkSession, stage_root: str) -> DataFrame:
    """Every delivered file with its entity, arrival time and row count."""
    return audits.stage_file_inventory(open_stage(spark, stage_root))


def products_schema_drift(spark: SparkSession, stage_root: str) -> DataFrame:
    """Delivered type of each product field, with rows and files per type."""
    return audits.schema_drift(open_stage(spark, stage_root), PRODUCTS)


def strict_cast_failures(spark: SparkSession, stage_root: str) -> DataFrame:
    """Delivered numeric values a strict cast rejects (the quarantine list)."""
    return audits.strict_cast_failures(open_stage(spark, stage_root))


def order_date_parse_audit(spark: SparkSession, stage_root: str) -> DataFrame:
    """Each distinct delivered date text with its lenient reading and count."""
    return audits.date_parse_audit(open_stage(spark, stage_root).group("order_feed"))


def duplicate_delivery_report(spark: SparkSession, stage_root: str) -> DataFrame:
    """Exact repeated rows per feed, within a file and across files."""
    return audits.duplicate_delivery_report(open_stage(spark, stage_root))


def default_fill_audit(spark: SparkSession, stage_root: str) -> DataFrame:
    """Delivered values replaced by a default, per silver table and column."""
    return audits.default_fill_audit(open_stage(spark, stage_root))


def data_freshness(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Files, rows, last arrival and hours behind the run time, per entity."""
    return audits.data_freshness(open_stage(spark, stage_root), run_ts)


def late_arriving_orders(spark: SparkSession, stage_root: str) -> DataFrame:
    """Header rows that landed more than seven days after their order date."""
    return audits.late_arriving_orders(open_stage(spark, stage_root).group("order_feed"))


def customer_id_case_collisions(spark: SparkSession, stage_root: str) -> DataFrame:
    """Customer ids spelt in different letter case across customers and orders."""
    stage = open_stage(spark, stage_root)
    return audits.customer_id_case_collisions(stage.group("customer_feed"), stage.group("order_feed"))


def orders_latest_version(spark: SparkSession, stage_root: str) -> DataFrame:
    """One current header per order, with its number of deliveries."""
    return orders.orders_latest_version(open_stage(spark, stage_root).group("order_feed"))


# --- order header reports -------------------------------------------------------

def late_shipments(spark: SparkSession, stage_root: str) -> DataFrame:
    """Current orders shipped after their required date."""
    return orders.late_shipments(open_stage(spark, stage_root).group("order_feed"))


def unshipped_orders(spark: SparkSession, stage_root: str, run_date=RUN_TS[:10]) -> DataFrame:
    """Current orders without a readable shipment date, with days open."""
    return orders.unshipped_orders(open_stage(spark, stage_root).group("order_feed"), run_date)


def freight_by_shipper(spark: SparkSession, stage_root: str) -> DataFrame:
    """Orders and freight per shipper over current headers."""
    return orders.freight_by_shipper(open_stage(spark, stage_root).group("order_feed"))


def shipping_lead_time(spark: SparkSession, stage_root: str) -> DataFrame:
    """Days from order to shipment per shipper."""
    return orders.shipping_lead_time(open_stage(spark, stage_root).group("order_feed"))


def late_shipment_risk(spark: SparkSession, stage_root: str, run_date=RUN_TS[:10]) -> DataFrame:
    """Chance each open order ships late: 1 for overdue orders, else from a
    model of past orders."""
    stage = open_stage(spark, stage_root)
    return orders.late_shipment_risk(stage.group("order_feed"), _lines(stage), run_date)


# --- sales reports ------------------------------------------------------------------

def sales_by_month(spark: SparkSession, stage_root: str) -> DataFrame:
    """Orders, lines, units, gross and net per month of order date."""
    return sales.sales_by_month(_lines(open_stage(spark, stage_root)))


def sales_by_product(spark: SparkSession, stage_root: str) -> DataFrame:
    """Lines, orders, units, gross and net per product."""
    return sales.sales_by_product(_lines(open_stage(spark, stage_root)))


def sales_by_customer(spark: SparkSession, stage_root: str) -> DataFrame:
    """Orders, lines, amounts and first/last date key per ordering customer."""
    return sales.sales_by_customer(_lines(open_stage(spark, stage_root)))


def sales_by_ship_country(spark: SparkSession, stage_root: str) -> DataFrame:
    """Orders, lines and net per destination country."""
    return sales.sales_by_ship_country(_lines(open_stage(spark, stage_root)))


def sales_by_category(spark: SparkSession, stage_root: str) -> DataFrame:
    """Sales per product category from the product dimension."""
    stage = open_stage(spark, stage_root)
    return sales.sales_by_category(_lines(stage), _product_dimension(stage))


def sales_by_supplier(spark: SparkSession, stage_root: str) -> DataFrame:
    """Sales per supplier from the product dimension."""
    stage = open_stage(spark, stage_root)
    return sales.sales_by_supplier(_lines(stage), _product_dimension(stage))


def sales_by_employee_year(spark: SparkSession, stage_root: str) -> DataFrame:
    """Orders and net per sales employee and year."""
    return sales.sales_by_employee_year(_lines(open_stage(spark, stage_root)))


def sales_by_weekday(spark: SparkSession, stage_root: str) -> DataFrame:
    """Lines and net per day of week, from the calendar dimension."""
    stage = open_stage(spark, stage_root)
    return sales.sales_by_weekday(_lines(stage), _calendar(stage))


def discount_impact(spark: SparkSession, stage_root: str) -> DataFrame:
    """Lines, gross, net and discount given away per discount level."""
    return sales.discount_impact(_lines(open_stage(spark, stage_root)))


def sales_rollup_country_year(spark: SparkSession, stage_root: str) -> DataFrame:
    """Net per country and year with country subtotals and a grand total."""
    return sales.sales_rollup_country_year(_lines(open_stage(spark, stage_root)))


def top_products_per_month(spark: SparkSession, stage_root: str) -> DataFrame:
    """Ten best-selling products by net per month."""
    return sales.top_products_per_month(_lines(open_stage(spark, stage_root)))


def top_customers(spark: SparkSession, stage_root: str) -> DataFrame:
    """The hundred customers with the highest net."""
    return sales.top_customers(_lines(open_stage(spark, stage_root)))


def top_products_per_customer(spark: SparkSession, stage_root: str) -> DataFrame:
    """Each customer's three most-bought products by units."""
    return sales.top_products_per_customer(_lines(open_stage(spark, stage_root)))


def product_rank_in_category(spark: SparkSession, stage_root: str) -> DataFrame:
    """Dense rank and share of each product within its category."""
    stage = open_stage(spark, stage_root)
    return sales.product_rank_in_category(_lines(stage), _product_dimension(stage))


def abc_product_classes(spark: SparkSession, stage_root: str) -> DataFrame:
    """A, B and C classes by cumulative share of net sales."""
    return sales.abc_product_classes(_lines(open_stage(spark, stage_root)))


def running_net_by_product(spark: SparkSession, stage_root: str) -> DataFrame:
    """Monthly net per product and its running total."""
    return sales.running_net_by_product(_lines(open_stage(spark, stage_root)))


def moving_avg_daily_net(spark: SparkSession, stage_root: str) -> DataFrame:
    """Daily net over every calendar day with a seven-day trailing mean."""
    stage = open_stage(spark, stage_root)
    return sales.moving_avg_daily_net(_lines(stage), _calendar(stage))


def yoy_monthly_growth(spark: SparkSession, stage_root: str) -> DataFrame:
    """Each month's net against the same month a year earlier."""
    return sales.yoy_monthly_growth(_lines(open_stage(spark, stage_root)))


def basket_size_by_month(spark: SparkSession, stage_root: str) -> DataFrame:
    """Lines, units and net per order, per month."""
    return sales.basket_size_by_month(_lines(open_stage(spark, stage_root)))


def price_deviation_lines(spark: SparkSession, stage_root: str) -> DataFrame:
    """Lines charged more than 5% away from the list price."""
    stage = open_stage(spark, stage_root)
    return sales.price_deviation_lines(_lines(stage), _product_dimension(stage))


def product_pairs(spark: SparkSession, stage_root: str) -> DataFrame:
    """Product pairs bought together in at least five orders, with lift."""
    return sales.product_pairs(_lines(open_stage(spark, stage_root)))


def restated_monthly_net(spark: SparkSession, stage_root: str) -> DataFrame:
    """How late lines and headers restate each month's net after its close."""
    stage = open_stage(spark, stage_root)
    return restatement.restated_monthly_net(_lines(stage), stage.group("order_feed"))


# --- customer analytics -------------------------------------------------------------

def customer_rfm(spark: SparkSession, stage_root: str, run_date=RUN_TS[:10]) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return customers.customer_rfm(_lines(open_stage(spark, stage_root)), run_date)


def customer_cohort_retention(spark: SparkSession, stage_root: str) -> DataFrame:
    """Active customers per first-order cohort and months since."""
    return customers.customer_cohort_retention(_lines(open_stage(spark, stage_root)))


def new_vs_returning_customers(spark: SparkSession, stage_root: str) -> DataFrame:
    """First-time and returning customers and their net per month."""
    return customers.new_vs_returning_customers(_lines(open_stage(spark, stage_root)))


def lapsed_customers(spark: SparkSession, stage_root: str) -> DataFrame:
    """Customers with no order in the 180 days before the latest order date."""
    return customers.lapsed_customers(_lines(open_stage(spark, stage_root)))


def customer_order_gaps(spark: SparkSession, stage_root: str) -> DataFrame:
    """Mean and longest gap between a customer's consecutive order dates."""
    return customers.customer_order_gaps(_lines(open_stage(spark, stage_root)))


def customer_segments(spark: SparkSession, stage_root: str, run_date=RUN_TS[:10]) -> DataFrame:
    """Behaviour segments from k-means over recency, frequency and monetary value."""
    return customers.customer_segments(_lines(open_stage(spark, stage_root)), run_date)


def customer_identity_clusters(spark: SparkSession, stage_root: str) -> DataFrame:
    """Customer ids linked by a shared phone or fax number, transitively."""
    return customers.customer_identity_clusters(open_stage(spark, stage_root).group("customer_feed"))


# --- products -------------------------------------------------------------------------

def reorder_alerts(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """Active products whose stock plus units on order is at or below reorder level."""
    stage = open_stage(spark, stage_root)
    source = _product_dimension(stage)
    dim = gold.merge_dimension(gold.empty_dimension(spark, PRODUCTS), source, PRODUCTS, run_ts)
    return products.reorder_alerts(dim)


def stale_product_stock(spark: SparkSession, stage_root: str) -> DataFrame:
    """Products whose dimension stock lags the latest delivery."""
    stage = open_stage(spark, stage_root)
    hashed = layers.hashed_deliveries(stage, PRODUCTS)
    return products.stale_product_stock(gold.replay_dimension(None, hashed, PRODUCTS), hashed)


def product_demand_forecast(spark: SparkSession, stage_root: str) -> DataFrame:
    """Weekly units per product for the coming four weeks."""
    stage = open_stage(spark, stage_root)
    return products.product_demand_forecast(_lines(stage), _product_dimension(stage))


# --- approximate ----------------------------------------------------------------------

def approx_distinct_customers_per_month(spark: SparkSession, stage_root: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++)."""
    return approx.approx_distinct_customers_per_month(_lines(open_stage(spark, stage_root)))


def order_value_quantiles_approx(spark: SparkSession, stage_root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net value."""
    return approx.order_value_quantiles_approx(_lines(open_stage(spark, stage_root)))


def approx_top_products(spark: SparkSession, stage_root: str) -> DataFrame:
    """Products on at least 1% of all order lines, with their line share."""
    return approx.approx_top_products(open_stage(spark, stage_root).group("order_detail_feed"))


# --- whole refresh --------------------------------------------------------------------

def hourly_refresh(spark: SparkSession, stage_root: str, run_ts=RUN_TS) -> DataFrame:
    """One whole refresh into a fresh folder, starting from the inherited
    customer dimension; returns each written table's row count."""
    stage = open_stage(spark, stage_root)
    return refresh.hourly_refresh(
        spark, stage_root, fresh_folder(spark, "refresh"), run_ts, customer_start=legacy_customer_dimension(stage)
    )


# --- further checks ---------------------------------------------------------------------

def customer_attribute_changes(spark: SparkSession, stage_root: str) -> DataFrame:
    """Attributes the customer merge overwrites, with old and new values."""
    target, source = _customer_sides(spark, stage_root)
    return gold.attribute_changes(target, source, CUSTOMERS)


def order_header_conflicts(spark: SparkSession, stage_root: str) -> DataFrame:
    """Orders whose delivered header versions disagree, and on which fields."""
    return audits.order_header_conflicts(open_stage(spark, stage_root).group("order_feed"))
