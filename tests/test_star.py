"""Calendar, fact and the fact's dimension checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import star


@pytest.mark.parametrize(
    "day,week,dow,name",
    [
        (dt.date(1995, 1, 1), 52, 7, "Sunday"),
        (dt.date(1996, 2, 29), 9, 4, "Thursday"),
        (dt.date(1996, 12, 30), 1, 1, "Monday"),
        (dt.date(1999, 1, 2), 53, 6, "Saturday"),
        (dt.date(2024, 12, 30), 1, 1, "Monday"),
        (dt.date(2021, 1, 3), 53, 7, "Sunday"),
    ],
)
def test_calendar_iso_weeks_and_days(spark, day, week, dow, name):
    dates = spark.createDataFrame([(day,)], "order_date date")
    row = star.calendar_from_dates(dates).first()
    assert (row.week, row.day_of_week, row.day_name, row.is_weekend) == (week, dow, name, dow >= 6)
    assert row.date_key == day.year * 10000 + day.month * 100 + day.day


def test_calendar_covers_span_without_gaps(spark, medium):
    cal = jobs.dim_calendar(spark, medium)
    bounds = cal.agg(F.min("full_date"), F.max("full_date"), F.count(F.lit(1))).first()
    assert (bounds[1] - bounds[0]).days + 1 == bounds[2] == cal.select("date_key").distinct().count()


def test_fact_keeps_every_line_once_and_handles_missing_headers(spark):
    # Made-up lines: one with a header, one whose order never got a header,
    # one without an order id; the header is delivered twice.
    lines = spark.createDataFrame(
        [(1, 10, 2.0, 3, 0.5, "l/a", dt.datetime(2024, 1, 1)), (2, 10, 1.0, None, None, "l/a", dt.datetime(2024, 1, 1)),
         (None, 11, None, 1, 0.0, "l/b", dt.datetime(2024, 1, 2))],
        "order_id bigint, product_id bigint, unit_price double, quantity int, discount float, src_file string, landed_at timestamp_ntz",
    )
    headers = spark.createDataFrame(
        [(1, "old", "2024-01-05", "h/a", dt.datetime(2024, 1, 1)), (1, "new", "01/06/2024", "h/b", dt.datetime(2024, 1, 3))],
        "order_id bigint, customer_id string, order_date string, src_file string, landed_at timestamp_ntz",
    )
    got = sorted(tuple(r) for r in star.fact_orders(lines, headers, "2024-08-01 00:00:00").drop("created_at").collect())
    assert got == [
        ("1", "new", "10", 20240106, 2.0, 3, 0.5, 6.0, 3.0),
        ("2", "N/A", "10", None, 1.0, 0, 0.0, 0.0, 0.0),
        ("N/A", "N/A", "11", None, 0.0, 1, 0.0, 0.0, 0.0),
    ]


def test_fact_orphans_match_python(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = {(r.dimension, r.key_value): r.n_rows for r in jobs.fact_orphans(spark, stage).collect()}
    fact = jobs.fact_orders(spark, stage).collect()
    customers = {r.customer_id for r in jobs.dim_customers(spark, stage).collect()}
    products = {r.product_id for r in jobs.dim_products(spark, stage).collect()}
    want = {}
    for r in fact:
        if r.customer_id not in customers:
            want[("customers", r.customer_id)] = want.get(("customers", r.customer_id), 0) + 1
        if r.product_id not in products:
            want[("products", r.product_id)] = want.get(("products", r.product_id), 0) + 1
        if r.date_key is None:
            want[("calendar", None)] = want.get(("calendar", None), 0) + 1
    assert got == want
