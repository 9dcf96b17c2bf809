"""The fact kept by month against a full rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import month_refresh, star
from larder.plans.layers import cleaned, cleaned_deliveries
from larder.schemas import ORDER_DETAILS, ORDERS
from larder.sources.parts import PartTable
from larder.sources.stage import Stage

CONTENT = month_refresh.CONTENT


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_months_equal_a_rebuild_and_others_stay(spark, data_dir, out_dir, folder):
    stage = Stage(spark, os.path.join(data_dir, folder))
    lines = cleaned_deliveries(stage, ORDER_DETAILS)
    headers = cleaned(stage.group("order_feed").unionByName(stage.group("order_feed_corrections")), ORDERS)
    table = PartTable(spark, out_dir, star.FACT_SCHEMA)
    times = ["2024-03-01 00:00:00", "2024-04-02 11:00:00", "2024-04-02 11:30:00", "2024-08-01 00:00:00"]
    old = None
    for since, until in zip([None, *times], times):
        folders = table.folders()
        changed = set(month_refresh.refresh_fact_months(table, lines, headers, since, until))
        landed = F.col("landed_at") <= F.lit(until).cast("timestamp_ntz")
        fact = star.fact_of_cleaned(lines.filter(landed), headers.filter(landed), until).cache()
        assert _same(table.read().select(*CONTENT), fact.select(*CONTENT))
        assert {m for m, f in table.folders().items() if folders.get(m) != f} <= changed
        if old is not None:
            rows = lambda df: {r.m: (r.n, r.s) for r in df.groupBy(month_refresh.month_name().alias("m")).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*CONTENT).cast("decimal(38,0)")).alias("s")).collect()}
            a, b = rows(old), rows(fact)
            assert changed == {m for m in a.keys() | b.keys() if a.get(m) != b.get(m)}
        stamps = table.read().groupBy(month_refresh.month_name().alias("m")).agg(F.count_distinct("created_at").alias("n"), F.max("created_at").cast("string").alias("at")).collect()
        assert all(r.n == 1 and (r["at"] == until) == (r.m in changed) for r in stamps)
        old = fact


def test_summary_has_one_row_per_month(spark, small):
    got = jobs.fact_orders_month_refresh(spark, small)
    assert got.columns == ["month", "n_rows", "net_amount", "created_at"]
    rows = got.collect()
    assert len({r.month for r in rows}) == len(rows)
    assert sum(r.n_rows for r in rows) == spark.read.parquet(os.path.join(small, "order_detail_feed.parquet")).count()
