"""Bronze and silver loads, hashes and stage audits, against plain Python
over the same rows."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import audits, layers
from larder.schemas import CUSTOMERS, ENTITIES, PRODUCTS
from larder.sources.stage import Stage


def _feed(spark, stage, name):
    return spark.read.parquet(os.path.join(stage, f"{name}.parquet"))


@pytest.mark.parametrize("entity", sorted(ENTITIES))
def test_bronze_and_silver_keep_one_row_per_delivered_row(spark, small, entity):
    spec = ENTITIES[entity]
    n = sum(_feed(spark, small, f).count() for f in spec.feeds)
    bronze = getattr(jobs, f"bronze_{entity}")(spark, small)
    silver = getattr(jobs, f"silver_{entity}")(spark, small)
    assert bronze.count() == n == silver.count()
    assert silver.columns == spec.silver_schema().fieldNames()
    assert dict(silver.dtypes)["created_at"] == "timestamp_ntz"


def test_bronze_keeps_delivered_types_of_both_product_exporters(spark, small):
    bronze = jobs.bronze_products(spark, small)
    kinds = {
        (r.f.startswith("products_legacy/"), r.t)
        for r in bronze.select(F.col("filename").alias("f"), F.schema_of_variant(F.variant_get("raw", "$.unit_price", "variant")).alias("t")).collect()
        if r.t != "VOID"
    }
    assert (True, "STRING") in kinds and (False, "DOUBLE") in kinds


def test_silver_customers_matches_python_cleaning(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = sorted(tuple(r)[:-1] for r in jobs.silver_customers(spark, stage).collect())
    rows = _feed(spark, stage, "customer_feed").collect()
    want = sorted(tuple("N/A" if r[c] is None else r[c].upper() for c in CUSTOMERS.field_names) for r in rows)
    assert got == want


def _md5(values):
    return hashlib.md5("|".join("" if v is None else v for v in values).encode("utf-8")).hexdigest()


def test_customer_hash_matches_python_md5(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = sorted((r.src_file, r.customer_id, r.hash_diff) for r in jobs.customer_hash_diff(spark, stage).collect())
    want = []
    for r in _feed(spark, stage, "customer_feed").collect():
        clean = {c: ("N/A" if r[c] is None else r[c].upper()) for c in CUSTOMERS.field_names}
        want.append((r.src_file, clean["customer_id"], _md5([clean[c] for c in CUSTOMERS.tracked])))
    assert got == sorted(want)


def test_product_hash_ignores_stock_fields(spark, medium):
    rows = layers.hashed_deliveries(Stage(spark, medium), PRODUCTS).collect()
    for r in rows:
        price = repr(float(r.unit_price))
        assert r.hash_diff == _md5([r.product_name, r.supplier_id, r.category_id, price, r.discontinued])


def test_key_violations_match_python_counts(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = {(r.table_name, r.key_value): (r.n_rows, r.n_versions) for r in jobs.key_violations(spark, stage).collect()}
    hashed = {
        "customers": layers.hashed_deliveries(Stage(spark, stage), CUSTOMERS).select("customer_id", "hash_diff").collect(),
        "products": layers.hashed_deliveries(Stage(spark, stage), PRODUCTS).select("product_id", "hash_diff").collect(),
    }
    want = {}
    for table, rows in hashed.items():
        groups = {}
        for key, h in rows:
            groups.setdefault(key, []).append(h)
        for key, hs in groups.items():
            if len(hs) > 1:
                want[(table, key)] = (len(hs), len(set(hs)))
    assert got == want


def test_change_actions_match_python(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = {r.customer_id: (r.action, r.target_hash, r.source_hash) for r in jobs.customer_change_actions(spark, stage).collect()}
    target = {r.customer_id: r.hash_diff for r in _feed(spark, stage, "customer_dim_legacy").collect()}
    latest = {}
    for r in layers.hashed_deliveries(Stage(spark, stage), CUSTOMERS).collect():
        order = (r.landed_at, r.src_file, r.hash_diff)
        if r.customer_id not in latest or order > latest[r.customer_id][0]:
            latest[r.customer_id] = (order, r.hash_diff)
    want = {}
    for k in set(target) | set(latest):
        t, s = target.get(k), latest[k][1] if k in latest else None
        if k not in target:
            a = "insert"
        elif k not in latest:
            a = "retained"
        elif t is not None and t != s:
            a = "update"
        else:
            a = "unchanged"
        want[k] = (a, t, s)
    assert got == want


def test_silver_load_fails_on_text_that_is_no_number(spark, small, out_dir):
    # Made-up legacy product row whose price is not a number.
    bad = spark.createDataFrame(
        [("1", "x", "1", "1", "box", "twelve", "1", "0", "0", "0", "products_legacy/f.parquet", "2023-01-01 00:00:00")],
        "product_id string, product_name string, supplier_id string, category_id string, quantity_per_unit string, "
        "unit_price string, units_in_stock string, units_on_order string, reorder_level string, discontinued string, "
        "src_file string, landed_at string",
    ).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    bad.write.parquet(os.path.join(out_dir, "product_feed_legacy.parquet"))
    _feed(spark, small, "product_feed").limit(0).write.parquet(os.path.join(out_dir, "product_feed.parquet"))
    for name in ("customer_feed", "order_feed", "order_detail_feed"):
        _feed(spark, small, name).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    with pytest.raises(Exception):
        jobs.silver_products(spark, out_dir).collect()
    failures = jobs.strict_cast_failures(spark, out_dir).collect()
    assert [(r.entity, r.field, r.raw_value) for r in failures] == [("products", "unit_price", "twelve")]
    clean, rejected = audits.quarantine_split(spark.read.parquet(os.path.join(out_dir, "product_feed_legacy.parquet")), "products")
    assert clean.count() == 0 and rejected.count() == 1


def test_default_fill_audit_counts_nulls(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = {(r.table_name, r.column_name): (r.n_defaulted, r.n_rows) for r in jobs.default_fill_audit(spark, stage).collect()}
    for entity in ENTITIES.values():
        groups = [_feed(spark, stage, f) for f in entity.feeds]
        total = sum(g.count() for g in groups)
        for name, rule in entity.fields:
            if rule == "date":
                assert (f"silver_{entity.name}", name) not in got
                continue
            nulls = sum(g.filter(F.col(name).isNull()).count() for g in groups)
            assert got[(f"silver_{entity.name}", name)] == (nulls, total)


def test_products_schema_drift(spark, small):
    got = {(r.field, r.delivered_type): (r.n_rows, r.n_files) for r in jobs.products_schema_drift(spark, small).collect()}
    new, old = _feed(spark, small, "product_feed"), _feed(spark, small, "product_feed_legacy")
    assert got[("unit_price", "double")] == (
        new.filter(F.col("unit_price").isNotNull()).count(),
        new.select("src_file").distinct().count(),
    )
    assert got[("unit_price", "string")][0] == old.filter(F.col("unit_price").isNotNull()).count()
    assert got[("product_name", "string")][0] == new.filter(F.col("product_name").isNotNull()).count() + old.filter(
        F.col("product_name").isNotNull()
    ).count()


@pytest.mark.parametrize("entity", sorted(ENTITIES))
def test_silver_from_bronze_equals_cleaning_the_delivered_columns(spark, data_dir, entity):
    stage = Stage(spark, os.path.join(data_dir, "odd"))
    spec = ENTITIES[entity]
    via_variant = layers.silver(layers.bronze(stage, spec, "2024-08-01 00:00:00"), spec).drop("created_at")
    typed = layers.cleaned_deliveries(stage, spec).drop("src_file", "landed_at")
    assert via_variant.count() == typed.count()
    assert via_variant.exceptAll(typed).count() == 0 and typed.exceptAll(via_variant).count() == 0


@pytest.mark.parametrize("entity", sorted(ENTITIES))
def test_bronze_round_trips_every_delivered_value(spark, data_dir, entity):
    stage = Stage(spark, os.path.join(data_dir, "odd"))
    spec = ENTITIES[entity]
    bronze = layers.bronze(stage, spec, "2024-08-01 00:00:00")
    for group_name in spec.feeds:
        group = stage.group(group_name)
        fields = [c for c in group.columns if c not in ("src_file", "landed_at")]
        prefix = group.select("src_file").first()[0].split("/")[0] + "/"
        mine = bronze.filter(F.col("filename").startswith(prefix)).select(
            "filename", *[F.variant_get("raw", f"$['{c}']", group.schema[c].dataType.simpleString()).alias(c) for c in fields]
        )
        want = group.select(F.col("src_file").alias("filename"), *fields)
        assert sorted(mine.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_order_header_conflicts_match_python(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = {r.order_id: (r.n_rows, r.n_versions, r.differing_fields) for r in jobs.order_header_conflicts(spark, stage).collect()}
    rows = _feed(spark, stage, "order_feed").filter(F.col("order_id").isNotNull()).collect()
    fields = [c for c in rows[0].__fields__ if c not in ("order_id", "src_file", "landed_at")]
    groups = {}
    for r in rows:
        groups.setdefault(r.order_id, []).append(tuple(r[f] for f in fields))
    want = {}
    for oid, versions in groups.items():
        distinct = set(versions)
        if len(distinct) > 1:
            differing = [f for i, f in enumerate(fields) if len({v[i] for v in distinct}) > 1]
            want[oid] = (len(versions), len(distinct), differing)
    assert got == want


def test_customer_attribute_changes_match_python(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = sorted(tuple(r) for r in jobs.customer_attribute_changes(spark, stage).collect())
    target = {r.customer_id: r for r in _feed(spark, stage, "customer_dim_legacy").collect()}
    updates = {r.customer_id: r for r in jobs.customer_updates(spark, stage).collect()}
    want = sorted(
        (k, a, target[k][a], new[a])
        for k, new in updates.items()
        for a in CUSTOMERS.attributes
        if target[k][a] != new[a]
    )
    assert got == want


def test_file_stage_takes_lineage_from_file_metadata(spark, out_dir):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from larder.sources.stage import FileStage, open_stage

    # Made-up delivery files without file or arrival columns, as an exporter
    # would land them; the products folder exists but is empty.
    rows = [
        ("customers/2024/01/a.parquet", {"customer_id": ["ab1", None], "city": ["Lyon", "Köln"]}),
        ("customers/2024/02/b.parquet", {"customer_id": ["AB1"], "city": [None]}),
    ]
    for rel, cols in rows:
        path = os.path.join(out_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(pa.table(cols, schema=pa.schema([("customer_id", pa.string()), ("city", pa.string())])), path)
        stamp = dt.datetime(2024, 1, 1).timestamp()
        os.utime(path, (stamp, stamp))
    os.makedirs(os.path.join(out_dir, "products"))
    stage = open_stage(spark, out_dir)
    assert isinstance(stage, FileStage)
    bronze = layers.bronze(stage, CUSTOMERS, "2024-08-01 00:00:00")
    assert sorted(r.filename for r in bronze.collect()) == sorted(["customers/2024/01/a.parquet"] * 2 + ["customers/2024/02/b.parquet"])
    silver = {(r.customer_id, r.city, r.company_name) for r in layers.silver(bronze, CUSTOMERS).collect()}
    assert silver == {("AB1", "LYON", "N/A"), ("N/A", "KÖLN", "N/A"), ("AB1", "N/A", "N/A")}
    assert stage.group("customer_feed").select("landed_at").distinct().count() == 1
    assert layers.bronze(stage, PRODUCTS).count() == 0
    with pytest.raises(FileNotFoundError):
        FileStage(spark, os.path.join(out_dir, "missing"))


def test_file_stage_lands_files_whose_types_clash(spark, out_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from larder.sources.stage import open_stage

    # Made-up exporter files: the second delivers the price as text and adds a column.
    folder = os.path.join(out_dir, "products", "2024")
    os.makedirs(folder)
    pq.write_table(pa.table({"product_id": pa.array([1, 2], pa.int64()), "unit_price": pa.array([1.5, None])}),
                   os.path.join(folder, "a.parquet"))
    pq.write_table(pa.table({"product_id": pa.array([3], pa.int64()), "unit_price": ["7"], "note": ["x"]}),
                   os.path.join(folder, "b.parquet"))
    stage = open_stage(spark, out_dir)
    bronze = layers.bronze(stage, PRODUCTS, "2024-08-01 00:00:00")
    assert bronze.count() == 3
    silver = {r.product_id: r.unit_price for r in layers.silver(bronze, PRODUCTS).collect()}
    assert silver == {"1": 1.5, "2": 0.0, "3": 7.0}
    types = {r.t for r in bronze.select(F.schema_of_variant(F.variant_get("raw", "$.unit_price", "variant")).alias("t")).collect()}
    assert {"DOUBLE", "STRING"} <= types
