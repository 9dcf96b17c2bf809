"""Audits over an exporter folder whose files disagree on a column's type."""

import datetime as dt

from larder import jobs


def test_audits_read_files_of_both_types(spark, out_dir):
    # Made-up lines: one file with whole quantities, one with quantities as text.
    at = dt.datetime(2024, 5, 1)
    schema = "order_id bigint, product_id bigint, unit_price double, quantity {}, discount double, src_file string, landed_at timestamp_ntz"
    files = {"a": ([(1, 1, 2.0, 3, 0.0, "order_details/a", at)] * 2, "int"), "b": ([(1, 1, 2.0, "3", 0.0, "order_details/b", at), (2, None, 1.0, "x", 0.0, "order_details/b", at)], "string")}
    for name, (rows, quantity) in files.items():
        spark.createDataFrame(rows, schema.format(quantity)).coalesce(1).write.parquet(f"{out_dir}/order_details/{name}")
    assert {(r.src_file, r.n_rows) for r in jobs.stage_file_inventory(spark, out_dir).collect()} == {("order_details/a", 2), ("order_details/b", 2)}
    assert [tuple(r) for r in jobs.strict_cast_failures(spark, out_dir).collect()] == [("order_details", "order_details/b", "quantity", "x")]
    repeats = {r.table_name: r for r in jobs.duplicate_delivery_report(spark, out_dir).collect()}["order_detail_feed"]
    assert (repeats.n_rows, repeats.n_distinct_rows, repeats.same_file_repeats, repeats.cross_file_repeats) == (4, 3, 1, 0)
    filled = {r.column_name: r.n_defaulted for r in jobs.default_fill_audit(spark, out_dir).collect() if r.table_name == "silver_order_details"}
    assert filled["product_id"] == 1 and filled["quantity"] == 0
    freshness = {r.entity: r for r in jobs.data_freshness(spark, out_dir).collect()}
    assert freshness["order_details"].n_files == 2
