"""Histories, restated lines and incomplete orders against plain loops over the
delivered rows."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.functions.clean import date_key, lenient_date

FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.001"])


def delivered(spark, root, *tables):
    return [r for t in tables for r in spark.read.parquet(os.path.join(root, f"{t}.parquet")).collect()]


@FOLDERS
def test_current_versions_are_the_replayed_dimension(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    history = jobs.dim_customers_history(spark, root)
    replayed = jobs.dim_customers_replay(spark, root)
    current = history.filter("valid_to IS NULL").withColumnRenamed("valid_from", "updated_at").select(*replayed.columns)
    assert Counter(map(tuple, current.collect())) == Counter(map(tuple, replayed.collect()))
    versions = defaultdict(list)
    for r in history.orderBy("customer_id", "version").collect():
        versions[r.customer_id].append(r)
    assert any(len(v) > 1 for v in versions.values())
    for rows in versions.values():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        for old, new in zip(rows, rows[1:]):
            assert old.valid_to == new.valid_from and old.hash_diff != new.hash_diff


@FOLDERS
def test_restated_lines_equal_a_walk_through_the_refreshes(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    headers = spark.read.parquet(*[os.path.join(root, f"{t}.parquet") for t in ("order_feed", "order_feed_corrections")])
    by_order = defaultdict(list)
    for r in headers.withColumn("day", date_key(lenient_date(F.col("order_date")))).collect():
        by_order[r.order_id].append((r.landed_at, r.src_file, r.customer_id or "N/A" if r.customer_id != "" else "", r.day or 0))
    want = Counter()
    for line in delivered(spark, root, "order_detail_feed"):
        seen = by_order[line.order_id] if line.order_id is not None else []
        keys = lambda at: max((h for h in seen if h[0] <= at), default=(0, 0, "N/A", 0))[2:]
        before = keys(line.landed_at)
        for at in sorted({h[0] for h in seen if h[0] > line.landed_at}):
            now = keys(at)
            if now != before:
                want[at, str(line.order_id), now, before] += 1
            before = now
    got = Counter(
        (r.refreshed_at, r.order_id, (r.customer_id, r.date_key or 0), (r.old_customer_id, r.old_date_key or 0))
        for r in jobs.fact_orders_restated_by_batch(spark, root).collect()
    )
    assert want and got == want


@FOLDERS
def test_incomplete_orders_miss_one_side(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    sides = {"header": defaultdict(list), "lines": defaultdict(list)}
    for r in delivered(spark, root, "order_detail_feed"):
        sides["header"][r.order_id].append((r.landed_at, (r.unit_price or 0) * (r.quantity or 0) * (1 - (r.discount or 0))))
    for r in delivered(spark, root, "order_feed", "order_feed_corrections"):
        sides["lines"][r.order_id].append((r.landed_at, None))
    want = {}
    for missing, other in (("header", "lines"), ("lines", "header")):
        for order in sides[missing].keys() - sides[other].keys() - {None}:
            rows = sides[missing][order]
            want[order] = (missing, min(r[0] for r in rows), len(rows), None if missing == "lines" else sum(r[1] for r in rows))
    got = {r.order_id: tuple(r)[1:] for r in jobs.incomplete_orders(spark, root).collect()}
    assert want and {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    for order, row in want.items():
        assert got[order][3] == (None if row[3] is None else pytest.approx(row[3], rel=1e-6))


@FOLDERS
def test_lines_take_the_customer_version_of_their_order_date(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    versions = defaultdict(list)
    for r in jobs.dim_customers_history(spark, root).collect():
        versions[r.customer_id].append(r)
    got, known = Counter(), 0
    for r in jobs.fact_orders_customer_at_order_date(spark, root).collect():
        got[r.order_id, r.customer_id, r.product_id, r.date_key, r.quantity, r.net_amount] += 1
        old = [v for v in versions[r.customer_id] if r.date_key and int(v.valid_from.strftime("%Y%m%d")) <= r.date_key]
        then = max(old, key=lambda v: v.version, default=None)
        want = (then.company_name, then.city, then.country, then.valid_from) if then else ("N/A", "N/A", "N/A", None)
        known += then is not None
        assert (r.company_name, r.city, r.country, r.valid_from) == want
    fact = jobs.fact_orders(spark, root).select("order_id", "customer_id", "product_id", "date_key", "quantity", "net_amount")
    assert known and got == Counter(map(tuple, fact.collect()))


@FOLDERS
def test_second_product_refresh_keeps_unchanged_rows(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    first, second = "2024-01-01 00:00:00", "2024-08-01 00:00:00"
    before = {r.product_id: r for r in jobs.product_refresh_stored_layers(spark, root, (first,)).collect()}
    after = {r.product_id: r for r in jobs.product_refresh_stored_layers(spark, root, (first, second)).collect()}
    again = jobs.product_refresh_stored_layers(spark, root, (first, second, second)).collect()
    assert {r.product_id: r for r in again} == after
    assert before and before.keys() <= after.keys()
    for key, row in after.items():
        if key in before and before[key].hash_diff == row.hash_diff:
            assert row == before[key]
        else:
            assert str(row.updated_at) == second
