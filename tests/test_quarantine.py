"""Silver loads that set unreadable rows aside."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans.quarantine import failing_fields
from larder.schemas import ENTITIES

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
TEXT_TABLES = {
    "product_feed_branch": ("products", "product_id", ("reorder_level", "unit_price", "units_in_stock", "units_on_order")),
    "order_feed_branch": ("orders", "order_id", ("freight",)),
    "order_detail_feed_branch": ("order_details", "order_id", ("discount", "quantity", "unit_price")),
}


def test_unreadable_numbers_are_named(spark):
    # Made-up stock figures: readable, NULL, and unreadable in several ways.
    values = ["12", "12.0", " 12", "12d", "NaN", "", None, "9223372036854775807", "9223372036854775808", "1e3"]
    rows = spark.createDataFrame([(str(i), v, "1.5" if i else "x") for i, v in enumerate(values)], "product_id string, units_in_stock string, unit_price string")
    got = [r[0] for r in rows.orderBy(F.col("product_id").cast("int")).select(failing_fields(rows, ENTITIES["products"])).collect()]
    bad = ["units_in_stock"]
    assert got == [["unit_price"], [], bad, bad, bad, bad, [], [], bad, []]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_quarantine_holds_exactly_the_unreadable_rows(spark, data_dir, folder):
    stage = os.path.join(data_dir, folder)
    want = Counter()
    for table, (entity, key, fields) in TEXT_TABLES.items():
        for r in spark.read.parquet(os.path.join(stage, f"{table}.parquet")).collect():
            failed = [f for f in fields if r[f] is not None and not NUMBER.fullmatch(r[f])]
            if failed:
                want[entity, r.src_file, r.landed_at, None if r[key] is None else str(r[key]), ",".join(failed)] += 1
    assert want
    assert Counter(tuple(r) for r in jobs.silver_quarantine(spark, stage).collect()) == want
