"""Tables in parts: what a merge reads and writes, and what a stop leaves."""

import os

import pytest
from pyspark.sql import functions as F
from larder.plans import gold, layers
from larder.schemas import PRODUCTS
from larder.sources.parts import KeyedTable, PartTable
from larder.sources.stage import Stage

RUN_TS = "2024-08-01 00:00:00"


def _rows(df):
    return sorted(map(str, df.collect()))


def _table(spark, root, entity, parts=16):
    return KeyedTable(spark, root, gold.delivered_schema(entity), entity.key, parts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("order", ["late exporter", "backwards", "at once"])
def test_products_end_the_same_in_any_order(spark, data_dir, out_dir, folder, order):
    stage = Stage(spark, os.path.join(data_dir, folder))
    hashed = layers.hashed_deliveries(stage, PRODUCTS).cache()
    old = F.col("landed_at") < F.lit("2023-02-01").cast("timestamp_ntz")
    batches = {"late exporter": [~old, old, ~old], "backwards": [F.month("landed_at") == m for m in range(12, 0, -3)] + [F.lit(True)], "at once": [F.lit(True)]}[order]
    table = _table(spark, out_dir, PRODUCTS)
    for batch in batches:
        gold.merge_deliveries(table, hashed.filter(batch), PRODUCTS, RUN_TS)
    tracked = [PRODUCTS.key, *PRODUCTS.tracked, "hash_diff"]
    assert _rows(table.read().select(*tracked)) == _rows(gold.merge_source(hashed, PRODUCTS).select(*tracked))


def test_a_stopped_write_leaves_the_table_as_it_was(spark, out_dir):
    schema = spark.createDataFrame([], "id long, grp string").schema
    table = PartTable(spark, out_dir, schema)
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], schema), F.col("grp"), ["a", "b"])
    bad = spark.createDataFrame([(4, "a"), (5, "a")], schema).withColumn("id", F.when(F.col("id") == 5, F.raise_error("stopped on purpose")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(bad, F.col("grp"), ["a"])
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace(spark.createDataFrame([(9, "b")], schema), F.col("grp"), ["a"])
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b"), (3, "b")]
    table.replace(spark.createDataFrame([(6, "a")], schema), F.col("grp"), ["a", "b"])
    assert table.read().collect() == [(6, "a")]
    table.replace(spark.createDataFrame([], schema), F.col("grp"), ["a"])
    assert table.exists() and table.read().count() == 0


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_a_part_has_few_files_however_many_tasks_write(spark, out_dir, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = spark.range(4000, numPartitions=40).withColumn("grp", (F.col("id") % 4).cast("string"))
        table = PartTable(spark, out_dir, rows.schema)
        table.replace(rows, F.col("grp"), ["0", "1", "2", "3"])
        assert table.read().count() == 4000
        assert [sum(n.endswith(".parquet") for n in os.listdir(f"{out_dir}/{f}")) for f in table.folders().values()] == [1] * 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_merging_few_deliveries_runs_few_tasks(spark, small, out_dir):
    hashed = layers.hashed_deliveries(Stage(spark, small), PRODUCTS)
    table = _table(spark, out_dir, PRODUCTS)
    sc, before = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    sc.setJobGroup("few deliveries", "")
    try:
        gold.merge_deliveries(table, hashed, PRODUCTS, RUN_TS)
        tracker = sc.statusTracker()
        stages = {s for j in tracker.getJobIdsForGroup("few deliveries") for s in tracker.getJobInfo(j).stageIds}
        tasks = [i.numCompletedTasks for i in map(tracker.getStageInfo, stages) if i]
        assert 0 < sum(tasks) < 150
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        sc.setJobGroup("", "")
    assert table.read().count() == hashed.select("product_id").distinct().count()
