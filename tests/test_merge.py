"""Type 1 merge: actions, laws, key checks, and the closed-form replay
against a plain hour-by-hour loop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.jobs import legacy_customer_dimension
from larder.plans import gold, layers
from larder.schemas import CUSTOMERS, PRODUCTS
from larder.sources.stage import Stage
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

SCHEMA = StructType(
    [
        StructField("k", StringType()),
        StructField("v", StringType()),
        StructField("hash_diff", StringType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)
T1 = dt.datetime(2024, 1, 1, 0, 0)
T2 = dt.datetime(2024, 1, 1, 1, 0)


def _target(spark):
    return spark.createDataFrame(
        [("a", "x", "h1", T1), ("b", "y", None, T1), ("c", "z", "h3", T1), ("d", "w", "h4", T1)], SCHEMA
    )


def _source(spark):
    return spark.createDataFrame(
        [("a", "x2", "h1"), ("b", "y2", "hb"), ("c", "z2", "h3b"), ("e", "new", "he")], "k string, v string, hash_diff string"
    )


def _python_replay(start_rows, deliveries, key, cols):
    """Merge every arrival instant in order, the slow obvious way."""
    dim = {r[key]: dict(r) for r in start_rows}
    by_instant = {}
    for r in deliveries:
        by_instant.setdefault(r["landed_at"], []).append(r)
    for instant in sorted(by_instant):
        best = {}
        for r in by_instant[instant]:
            cur = best.get(r[key])
            if cur is None or (r["src_file"], r["hash_diff"]) > (cur["src_file"], cur["hash_diff"]):
                best[r[key]] = r
        for k, r in best.items():
            old = dim.get(k)
            if old is None or (old["hash_diff"] is not None and old["hash_diff"] != r["hash_diff"]):
                dim[k] = {**{c: r[c] for c in cols}, key: k, "updated_at": instant}
    return dim


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_replay_equals_hour_by_hour_loop(spark, data_dir, folder):
    stage = Stage(spark, f"{data_dir}/{folder}")
    start = legacy_customer_dimension(stage)
    hashed = layers.hashed_deliveries(stage, CUSTOMERS)
    got = {r.customer_id: r.asDict() for r in gold.replay_dimension(start, hashed, CUSTOMERS).collect()}
    cols = CUSTOMERS.attributes + ["hash_diff"]
    expected = _python_replay([r.asDict() for r in start.collect()], [r.asDict() for r in hashed.collect()], "customer_id", cols)
    assert got.keys() == expected.keys()
    for k, row in expected.items():
        assert {c: got[k][c] for c in row} == row, k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_replay_equals_hour_by_hour_loop(spark, data_dir, folder):
    stage = Stage(spark, f"{data_dir}/{folder}")
    hashed = layers.hashed_deliveries(stage, PRODUCTS)
    got = {r.product_id: r.asDict() for r in gold.replay_dimension(None, hashed, PRODUCTS).collect()}
    cols = PRODUCTS.attributes + ["hash_diff"]
    expected = _python_replay([], [r.asDict() for r in hashed.collect()], "product_id", cols)
    assert got.keys() == expected.keys()
    for k, row in expected.items():
        assert {c: got[k][c] for c in row} == row, k


def test_as_of_uses_only_rows_landed_by_the_instant(spark, data_dir):
    stage = Stage(spark, f"{data_dir}/sf0.01")
    start = legacy_customer_dimension(stage)
    hashed = layers.hashed_deliveries(stage, CUSTOMERS)
    instant = dt.datetime(2024, 1, 1)
    got = sorted(gold.dimension_as_of(start, hashed, CUSTOMERS, instant).collect())
    early = hashed.filter(F.col("landed_at") <= F.lit(instant))
    assert got == sorted(gold.replay_dimension(start, early, CUSTOMERS).collect())
    assert all(r.updated_at <= instant for r in got)


def test_dimension_merge_from_stage_obeys_laws(spark, data_dir):
    stage = Stage(spark, f"{data_dir}/sf0.01")
    target = legacy_customer_dimension(stage)
    source = gold.merge_source(layers.hashed_deliveries(stage, CUSTOMERS), CUSTOMERS)
    merged = gold.merge_dimension(target, source, CUSTOMERS, T2).cache()
    inserted = source.join(target, "customer_id", "left_anti").count()
    assert merged.count() == target.count() + inserted
    assert merged.select("customer_id").distinct().count() == merged.count()
    again = gold.merge_dimension(merged, source, CUSTOMERS, dt.datetime(2025, 1, 1))
    assert sorted(again.collect()) == sorted(merged.collect())
    frozen = target.filter(F.col("hash_diff").isNull()).collect()
    kept = {r.customer_id: r for r in merged.collect()}
    assert all(kept[r.customer_id] == r for r in frozen)
