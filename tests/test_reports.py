"""Reports without reference SQL, against plain Python or a recomputation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import sales, star


def _feeds(spark, stage):
    return (
        spark.read.parquet(os.path.join(stage, "order_detail_feed.parquet")),
        spark.read.parquet(os.path.join(stage, "order_feed.parquet")),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_monthly_net_equals_recomputation_at_each_close(spark, data_dir, folder):
    small = os.path.join(data_dir, folder)
    got = {r.month: r for r in jobs.restated_monthly_net(spark, small).collect()}
    lines, headers = _feeds(spark, small)
    for month, row in got.items():
        y, m = divmod(month, 100)
        close = dt.datetime(y + (m == 12), 1 if m == 12 else m + 1, 1)
        early = F.col("landed_at") <= F.lit(close)
        at_close = sales.sales_by_month(star.order_lines(lines.filter(early), headers.filter(early)))
        match = at_close.filter(F.col("month") == month).collect()
        net = match[0].net_amount if match else 0.0
        n = match[0].n_lines if match else 0
        assert row.as_of_net == pytest.approx(net, rel=1e-9, abs=1e-6)
        assert row.restatement == pytest.approx(row.final_net - net, rel=1e-9, abs=1e-6)
        final_lines = sales.sales_by_month(star.order_lines(lines, headers)).filter(F.col("month") == month).first().n_lines
        assert row.late_lines == final_lines - n


def test_approx_reports_stay_within_their_bounds(spark, medium):
    lines = star.order_lines(*_feeds(spark, medium))
    est = {r.month: r.n_customers_est for r in jobs.approx_distinct_customers_per_month(spark, medium).collect()}
    exact = {
        r.month: r.n
        for r in lines.filter(F.col("date_key").isNotNull() & (F.col("customer_id") != "N/A"))
        .groupBy(sales.month_of(F.col("date_key")).alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    values = sorted(
        r.v for r in lines.filter(F.col("order_id") != "N/A").groupBy("order_id").agg(F.sum("net_amount").alias("v")).collect()
    )
    n = len(values)
    for r in jobs.order_value_quantiles_approx(spark, medium).collect():
        assert r.n_orders == n
        share = sum(1 for v in values if v <= r.value) / n
        assert abs(share - r.p) <= 0.01

    line_rows = _feeds(spark, medium)[0]
    total = line_rows.count()
    counts = {
        r.p: r.n
        for r in line_rows.select(F.coalesce(F.col("product_id").cast("string"), F.lit("N/A")).alias("p"))
        .groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    top = {r.product_id: r.line_share for r in jobs.approx_top_products(spark, medium).collect()}
    assert {p for p, c in counts.items() if c / total >= 0.01} <= set(top)
    assert all(counts[p] / total >= 0.009 and abs(s - counts[p] / total) <= 0.001 for p, s in top.items())


def test_category_reports_match_python(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    fact = jobs.fact_orders(spark, stage).collect()
    dim = {r.product_id: r for r in jobs.dim_products(spark, stage).collect()}
    per_product = {}
    for r in fact:
        per_product[r.product_id] = per_product.get(r.product_id, 0.0) + r.net_amount
    cats = {}
    for p, net in per_product.items():
        c = dim[p].category_id if p in dim else "N/A"
        cats.setdefault(c, []).append((p, net))
    got = {r.product_id: r for r in jobs.product_rank_in_category(spark, stage).collect()}
    assert set(got) == set(per_product)
    for c, members in cats.items():
        total = sum(n for _, n in members)
        levels = sorted({round(n, 2) for _, n in members}, reverse=True)
        for p, net in members:
            assert got[p].category_id == c
            assert got[p].category_rank == levels.index(round(net, 2)) + 1
            assert got[p].category_share == pytest.approx(net / total if total else None)
    by_cat = {r.category_id: r for r in jobs.sales_by_category(spark, stage).collect()}
    assert {c: len(m) for c, m in cats.items()} == {c: r.n_products for c, r in by_cat.items()}


def test_price_deviation_lines_match_python(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    dim = {r.product_id: r.unit_price for r in jobs.dim_products(spark, stage).collect()}
    want = sorted(
        (r.order_id, r.product_id, r.unit_price)
        for r in jobs.fact_orders(spark, stage).collect()
        if dim.get(r.product_id, 0) > 0 and r.unit_price > 0 and abs(r.unit_price - dim[r.product_id]) > 0.05 * dim[r.product_id]
    )
    got = sorted((r.order_id, r.product_id, r.unit_price) for r in jobs.price_deviation_lines(spark, stage).collect())
    assert got == want


def test_reorder_alerts_and_stale_stock(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    dim = jobs.dim_products(spark, stage).collect()
    want = sorted(
        r.product_id for r in dim
        if r.discontinued not in ("TRUE", "1") and r.reorder_level > 0 and r.units_in_stock + r.units_on_order <= r.reorder_level
    )
    assert sorted(r.product_id for r in jobs.reorder_alerts(spark, stage).collect()) == want
    replay = {r.product_id: r for r in jobs.dim_products_replay(spark, stage).collect()}
    for r in jobs.stale_product_stock(spark, stage).collect():
        assert replay[r.product_id].units_in_stock == r.dim_units_in_stock
        assert r.dim_updated_at <= r.latest_landed_at


def test_late_shipment_model_is_no_worse_than_guessing_and_overdue_orders_are_late(spark, medium):
    from larder.plans.orders import _with_log_freight, order_features, risk_pipeline

    lines_feed, headers = _feeds(spark, medium)
    feats = _with_log_freight(order_features(headers, star.order_lines(lines_feed, headers))).filter(
        F.col("shipped_late").isNotNull()
    )
    # A hash of the order id splits the same way on every run, whatever the row order.
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(10)) < 3
    train, test = feats.filter(~held_out), feats.filter(held_out)
    model = risk_pipeline().fit(train)
    scored = model.transform(test).withColumn("hit", (F.col("prediction") == F.col("shipped_late")).cast("double"))
    accuracy = scored.agg(F.avg("hit")).first()[0]
    late_share = test.agg(F.avg("shipped_late")).first()[0]
    assert accuracy >= max(late_share, 1 - late_share) - 0.01
    risk = jobs.late_shipment_risk(spark, medium)
    assert risk.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    overdue = F.col("required_date") < "2024-08-01"
    assert risk.filter(overdue).agg(F.min("late_probability"), F.count("*")).first()[0] == 1
    assert risk.filter(~overdue & (F.col("late_probability") == 1)).count() == 0


def test_segments_and_forecast_cover_every_customer_and_product(spark, small):
    seg = jobs.customer_segments(spark, small)
    rfm = jobs.customer_rfm(spark, small)
    assert seg.count() == rfm.count() == seg.select("customer_id").distinct().count()
    assert seg.select("segment").distinct().count() <= 4
    fc = jobs.product_demand_forecast(spark, small)
    assert fc.filter(F.col("forecast_units") < 0).count() == 0
    assert fc.groupBy("product_id").count().filter(F.col("count") != 4).count() == 0
