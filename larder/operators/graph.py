"""Connected components of a graph, and of a bipartite node-token graph.

Every round moves links towards smaller labels in two ways: each node hands
its larger neighbours to its smallest neighbour, then does the same for its
smaller neighbours and itself.  Trees of any shape, chains in the worst order
included, flatten to stars in a logarithmic number of rounds.  Links are
written to the shared folder after each half round, so plans stay short and a
lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import fresh_folder


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_folder(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of ``u`` (the larger ones, or the smaller ones and ``u``
    itself) with the smallest node among ``u`` and its neighbours."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else links
    least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("least"))
    moved = both.join(least, "u")
    if larger:
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", F.col("least").alias("v")))
    return _stored(moved.filter("u <> v").distinct())


def linked_components(links: DataFrame) -> DataFrame:
    """``links(u, v)`` -> ``(node, component)`` for every linked node; the
    component is its smallest node.  Links to itself or to null do not count."""
    state = _stored(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    mark = None
    while True:
        # Each node's sum of hashes changes when any link does.
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        state = _to_smallest(_to_smallest(state, larger=True), larger=False)
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(state.select("v", "v").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(node, token)`` -> ``(node, component)``: nodes
    that share a token are linked, also through others.  The component is its
    smallest node; nodes without edges are their own component."""
    first = edges.groupBy("token").agg(F.min("node").alias("v"))
    links = edges.join(first, "token").select(F.col("node").alias("u"), "v")
    found = linked_components(links)
    return nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
