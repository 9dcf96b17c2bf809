"""The whole refresh: counts, reruns and failure isolation."""

import os

from pyspark.sql import functions as F

from larder import jobs
from larder.jobs import RUN_TS, legacy_customer_dimension
from larder.plans.refresh import RefreshFailed, hourly_refresh
from larder.plans.stored import dimension
from larder.schemas import CUSTOMERS, PRODUCTS
from larder.sources.stage import Stage
from larder.sources.tables import Warehouse

TABLES = {
    "bronze_customers", "bronze_products", "bronze_orders", "bronze_order_details",
    "silver_customers", "silver_products", "silver_orders", "silver_order_details",
    "gold_dim_customers", "gold_dim_products", "gold_dim_calendar", "gold_fact_orders",
}


def _run(spark, stage, out):
    start = legacy_customer_dimension(Stage(spark, stage))
    return {r.table_name: r.n_rows for r in hourly_refresh(spark, stage, out, RUN_TS, customer_start=start).collect()}


def test_refresh_writes_all_tables_and_reruns_identically(spark, small, out_dir):
    counts = _run(spark, small, out_dir)
    assert set(counts) == TABLES
    feeds = {n: spark.read.parquet(os.path.join(small, f"{n}.parquet")).count() for n in
             ("customer_feed", "product_feed", "product_feed_legacy", "order_feed", "order_detail_feed")}
    assert counts["silver_customers"] == counts["bronze_customers"] == feeds["customer_feed"]
    assert counts["silver_products"] == feeds["product_feed"] + feeds["product_feed_legacy"]
    assert counts["gold_fact_orders"] == feeds["order_detail_feed"]
    table = dimension(Warehouse(spark, out_dir), CUSTOMERS)
    dim_before, folders = sorted(map(str, table.read().collect())), table.folders()
    assert _run(spark, small, out_dir) == counts
    assert sorted(map(str, table.read().collect())) == dim_before
    assert table.folders() == folders  # without new deliveries no part is written
    fact = spark.read.parquet(os.path.join(out_dir, "gold_fact_orders"))
    want = jobs.fact_orders(spark, small, RUN_TS)
    assert fact.exceptAll(want).count() == 0 and want.exceptAll(fact).count() == 0


def test_failed_branch_does_not_stop_the_others(spark, small, out_dir):
    stage = os.path.join(out_dir, "stage")
    for name in ("customer_feed", "customer_dim_legacy", "product_feed", "order_feed", "order_detail_feed"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(os.path.join(stage, f"{name}.parquet"))
    # Made-up bad delivery: a legacy product price that is not a number.
    legacy = spark.read.parquet(os.path.join(small, "product_feed_legacy.parquet"))
    legacy.withColumn("unit_price", F.lit("n/a")).write.parquet(os.path.join(stage, "product_feed_legacy.parquet"))
    out = os.path.join(out_dir, "warehouse")
    try:
        _run(spark, stage, out)
        raised = None
    except RefreshFailed as exc:
        raised = exc
    assert raised is not None and set(raised.failures) == {"products"}
    assert {"silver_customers", "gold_dim_customers", "gold_dim_calendar"} <= set(raised.counts)
    assert not {"gold_dim_products", "gold_fact_orders"} & set(raised.counts)
    wh = Warehouse(spark, out)
    assert not wh.exists("silver_products")


def _lay_out_as_files(table_stage, file_stage):
    """Write each delivered table as one Parquet file per delivery file."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    for name in ("customer_feed", "product_feed", "product_feed_legacy", "order_feed", "order_detail_feed"):
        table = pq.read_table(os.path.join(table_stage, f"{name}.parquet"))
        for src in pc.unique(table.column("src_file")).to_pylist():
            part = table.filter(pc.equal(table.column("src_file"), src))
            path = os.path.join(file_stage, src)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(part, path)
    legacy = pq.read_table(os.path.join(table_stage, "customer_dim_legacy.parquet"))
    os.makedirs(os.path.join(file_stage, "customer_dim_legacy"))
    pq.write_table(legacy, os.path.join(file_stage, "customer_dim_legacy", "part-0.parquet"))


def test_refresh_over_delivery_files_equals_refresh_over_tables(spark, small, out_dir):
    files = os.path.join(out_dir, "files")
    _lay_out_as_files(small, files)
    from larder.sources.stage import FileStage, open_stage

    assert isinstance(open_stage(spark, files), FileStage)
    by_tables = _run(spark, small, os.path.join(out_dir, "from-tables"))
    start = legacy_customer_dimension(open_stage(spark, files))
    by_files = {
        r.table_name: r.n_rows
        for r in hourly_refresh(spark, files, os.path.join(out_dir, "from-files"), RUN_TS, customer_start=start).collect()
    }
    assert by_files == by_tables
    for entity in (CUSTOMERS, PRODUCTS):
        a, b = (dimension(Warehouse(spark, os.path.join(out_dir, run)), entity).read() for run in ("from-tables", "from-files"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
