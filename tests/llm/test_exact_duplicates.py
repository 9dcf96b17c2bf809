"""Exact duplicates against grouping by text in plain Python and in SQL."""

import hashlib
import os
import re

import duckdb

from larder.llm import duplicates

DOCS = "doc_id long, text string, size string, start long"  # with names the operator uses itself


def expected(rows):
    groups = {}
    for n, (i, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, n, i))
    out = []
    for bare, members in groups.items():
        best = min(members)
        out += [(m[4], best[4], len(members), m[3] == best[3], hashlib.sha256(bare.encode()).hexdigest()) for m in members]
    return out


def test_groups_equal_those_of_plain_python(spark):
    long = "word " * 300_000
    rows = [
        (1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, "é x"), (7, "é x"), (8, "éx"), (None, "a  b  "), (2, "ab"), (2, "ab"),
        (9, "same start " * 20 + "1"), (10, "same start " * 20 + "2"), (11, "same start " * 20 + "1 "), (12, long), (13, long[:-1]), (14, long + "x"),
    ] + [(100 + i, "copy") for i in range(60)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    key = lambda r: tuple((x is not None, x) for x in r)
    for hash_all in (True, False):
        got = [tuple(r) for r in duplicates.exact_duplicates(docs, hash_all).collect()]
        same = lambda found: sorted((r if hash_all or r[2] > 1 else (*r[:4], None) for r in found), key=key)
        # One of several repeated rows stays, no matter which.
        assert same(got) == same(expected(rows))


def test_an_empty_table_has_no_duplicates(spark):
    assert duplicates.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_delivered_documents_equal_the_sql(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        path = os.path.join(data_dir, scale, "documents.parquet")
        docs = spark.read.parquet(path)
        if docs.count() != docs.select("doc_id").distinct().count():
            continue
        with duckdb.connect() as db:
            db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
            rows = db.sql(duplicates.EXACT_DUPLICATES_SQL).fetchall()
        assert sorted(rows) == sorted(tuple(r) for r in duplicates.exact_duplicates(docs, hash_all=True).collect())
