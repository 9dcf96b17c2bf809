"""The order stream's stores when lines and headers arrive in separate batches."""

import os

import pytest
from pyspark.sql import functions as F

from larder.plans import star
from larder.schemas import DELIVERED_SCHEMAS
from larder.streaming.orders import OrderStreamStore, _bucket, process_order_batch


FEEDS = {"line": "order_detail_feed", "header": "order_feed"}


def delivered(spark, data_dir):
    return {k: spark.read.parquet(os.path.join(data_dir, "odd", f"{t}.parquet")) for k, t in FEEDS.items()}


def batch(rows, kind):
    part = {k: F.lit(None).cast(DELIVERED_SCHEMAS[t]).alias(k) for k, t in FEEDS.items()}
    names = DELIVERED_SCHEMAS[FEEDS[kind]].fieldNames()
    part[kind] = F.struct(*names).cast(DELIVERED_SCHEMAS[FEEDS[kind]]).alias(kind)
    return rows.select(F.lit(kind).alias("kind"), part["line"], part["header"])


@pytest.mark.parametrize("first", ["line", "header"])
def test_one_sided_first_batch_gives_the_same_fact(spark, data_dir, out_dir, first):
    rows = delivered(spark, data_dir)
    store = OrderStreamStore(spark, out_dir)
    for number, kind in enumerate([first, "header" if first == "line" else "line"]):
        process_order_batch(store, batch(rows[kind], kind), number, 1000)
        assert store.fact().count() == (0 if (first, number) == ("header", 0) else rows["line"].count())
        assert store.daily().count() >= 0
    want = star.fact_orders(rows["line"], rows["header"]).drop("created_at")
    got = store.fact().drop("created_at")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_many_batches_leave_few_files_and_a_stopped_one_can_run_again(spark, data_dir, out_dir, monkeypatch):
    rows = delivered(spark, data_dir)
    store = OrderStreamStore(spark, out_dir)
    dealt = lambda n: F.pmod(F.xxhash64("order_id", "src_file"), F.lit(5)) == n
    for n in range(5):
        both = batch(rows["line"].filter(dealt(n)), "line").union(batch(rows["header"].filter(dealt(n)), "header"))
        if n == 3:
            with monkeypatch.context() as m:
                m.setattr(store.headers, "replace", lambda *a: 1 / 0)  # stops after the lines are stored
                with pytest.raises(ZeroDivisionError):
                    process_order_batch(store, both, n, 100_000)
        process_order_batch(store, both, n, 100_000)
    want = star.fact_orders(rows["line"], rows["header"]).drop("created_at")
    got = store.fact().drop("created_at")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    for table in (store.lines, store.headers, store.fact_rows, store.day_sums):
        assert all(sum(f.endswith(".parquet") for f in os.listdir(f"{table.root}/{folder}".removeprefix("file:"))) == 1 for folder in table.folders().values())


def test_order_ids_with_wide_gaps_share_few_buckets(spark):
    orders = spark.range(500).select((F.col("id") * 10**9).alias("order_id"), F.lit(0).alias("batch_id"))
    assert 50 <= orders.select(_bucket(1000)).distinct().count() <= 61


def test_a_batch_is_not_kept_in_memory(spark, data_dir, out_dir, monkeypatch):
    lines = batch(delivered(spark, data_dir)["line"], "line")
    kept = []
    persist = type(lines).persist
    monkeypatch.setattr(type(lines), "persist", lambda df, *level: (kept.append(df.columns), persist(df, *level))[1])
    store = OrderStreamStore(spark, out_dir)
    process_order_batch(store, lines, 0, 1000)
    assert store.lines.read().count() == lines.count()
    assert lines.columns not in kept
