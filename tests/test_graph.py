"""Connected components against union-find."""

import os

from pyspark.sql import functions as F

from larder import jobs
from larder.operators.graph import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for node, token in edges:
        by_token.setdefault(token, []).append(node)
    for members in by_token.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_long_chain_and_isolated_nodes(spark):
    nodes = [f"n{i:03d}" for i in range(60)]
    # A chain n000 - n001 - ... - n039 through shared tokens, listed backwards,
    # plus twenty nodes without tokens.
    edges = [(f"n{i:03d}", f"t{i}") for i in range(40)] + [(f"n{i + 1:03d}", f"t{i}") for i in range(39)]
    edges.reverse()
    got = {
        r.node: r.component
        for r in connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                      spark.createDataFrame(edges, "node string, token string")).collect()
    }
    want = _union_find(nodes, edges)
    assert got == {n: c for n, (c, _) in want.items()}


def test_identity_clusters_match_union_find(spark, data_dir):
    stage = os.path.join(data_dir, "odd")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, stage).collect()}
    rows = spark.read.parquet(os.path.join(stage, "customer_feed.parquet")).filter(F.col("customer_id").isNotNull()).collect()
    nodes = sorted({r.customer_id.upper() for r in rows})
    edges = set()
    for r in rows:
        for number in (r.phone, r.fax):
            digits = "".join(ch for ch in (number or "") if ch in "0123456789")
            if digits:
                edges.add((r.customer_id.upper(), digits))
    assert got == _union_find(nodes, sorted(edges))


def test_long_chain_in_the_worst_order(spark):
    """Links 0-999-1-998-...: neighbours are far apart by name."""
    order = [x for i in range(500) for x in (i, 999 - i)]
    links = spark.createDataFrame([(x, t) for t in range(999) for x in order[t : t + 2]], "node long, token long")
    got = connected_components(spark.range(1001).withColumnRenamed("id", "node"), links)
    assert {(r["component"], r["count"]) for r in got.groupBy("component").count().collect()} == {(0, 1000), (1000, 1)}
