"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are quantised to integers, sorted by falling length and packed into
blocks.  The longest vectors are scored first; a query's k-th score among
them is a floor that its final k-th score cannot fall below.  By
Cauchy-Schwarz a block whose longest vector times the query's length stays
under the floor cannot matter and is never joined.  Inside a block, vectors
and queries are rotated by the singular vectors of a sample, so the first few
coordinates hold most of the product and the lengths of the rest bound what
is missing; only vectors that may still reach the floor are scored in full,
in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import saved

SLACK = 1e-6  # relative room for rounding in the bounds
BLOCK = "block long, longest double, shortest double, ids binary, vectors binary, width int"
SCORED = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id, v, norm`` with every component as floor(scale * x).  Vectors that
    are null, empty or hold a null or non-finite component are left out."""
    x = F.col(vector)
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    whole = F.transform(x, lambda e: F.floor(F.lit(float(scale)) * e.cast("double")).cast("long"))
    return (
        vectors.filter(x.isNotNull() & (F.size(x) > 0) & finite & F.col(key).isNotNull())
        .select(F.col(key).cast("long").alias("id"), whole.alias("v"))
        .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, e: a + e.cast("double") * e)))
    )


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat, width = column.flatten().to_numpy(zero_copy_only=False), int(lengths.max())
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def _packed(rows_per_block: int):
    def pack(batches):
        part = None
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_block):
                part = batch.slice(at, rows_per_block)
                m, norms = _matrix(part.column(1)), part.column(2).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number], pa.int64()), "longest": [float(norms.max())], "shortest": [float(norms.min())],
                    "ids": pa.array([part.column(0).to_numpy().astype(np.int64).tobytes()], pa.binary()),
                    "vectors": pa.array([m.astype(np.int64).tobytes()], pa.binary()), "width": pa.array([m.shape[1]], pa.int32()),
                })
                number += 1

    return pack


def rotation(vectors: DataFrame, sample_rows: int) -> np.ndarray:
    """Right singular vectors of at most ``sample_rows`` vectors.  Any rotation
    gives the same results; a fitting one only prunes more."""
    rows = [r.v for r in vectors.select("v").limit(sample_rows).collect()]
    width = max((len(r) for r in rows), default=1)
    return np.linalg.svd(np.array([r + [0] * (width - len(r)) for r in rows] or [[0.0]], dtype=float), full_matrices=True)[2].T


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number products, by floating point where that is exact."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _scored(turn: np.ndarray, head: int, k: int):
    def wide(data: bytes, width: int, to: int) -> np.ndarray:
        m = np.frombuffer(data, np.int64).reshape(-1, width)
        return m if width == to else np.pad(m, ((0, 0), (0, to - width)))

    def score(batches):
        for batch in batches:
            for r in batch.to_pylist():
                to = max(r["q_width"], r["width"])
                q, v = wide(r["q_vectors"], r["q_width"], to), wide(r["vectors"], r["width"], to)
                qid, vid = np.frombuffer(r["q_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                floor = np.array(r["floors"]) if r["floors"] else np.full(len(qid), -np.inf)
                if to == len(turn) and r["floors"]:
                    tq, tv = q @ turn, v @ turn
                    rest = np.linalg.norm(tq[:, head:], axis=1)[:, None] * np.linalg.norm(tv[:, head:], axis=1)
                    bound = tq[:, :head] @ tv[:, :head].T + rest
                    room = SLACK * (1 + np.linalg.norm(tq, axis=1)[:, None] * np.linalg.norm(tv, axis=1))
                    open_ = (bound + room >= floor[:, None]).any(axis=0)
                    v, vid = v[open_], vid[open_]
                s = _exact(q, v)
                for i, own in enumerate(qid):
                    keep = np.flatnonzero((s[i] >= floor[i]) & (vid != own))
                    if len(keep) > k:
                        keep = keep[np.lexsort((vid[keep], -s[i][keep]))[:k]]
                    if len(keep):
                        yield pa.RecordBatch.from_pydict({"query_id": np.full(len(keep), own), "vec_id": vid[keep], "score": s[i][keep]})

    def joined(batches):
        rows = 0
        held: list[pa.RecordBatch] = []
        for b in score(batches):
            held.append(b)
            rows += b.num_rows
            if rows > 10_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    scale: int = 256,
    block_rows: int = 2048,
    query_rows: int = 256,
    head: int = 24,
    sample_rows: int = 2048,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query:
    ``query_id, rank, vec_id, score``.

    A query is never its own result.  Ties go to the smaller id; where fewer
    than ``k`` others exist, all are returned.  Vectors that are null or hold
    a null or non-finite component take no part; shorter vectors count as
    filled up with zeros.  Ids must be unique among ``vectors``.
    """
    spark = vectors.sparkSession
    whole = saved(quantised(vectors, key, vector, scale), "vectors")
    asked = quantised(queries, key, vector, scale)
    turn = rotation(whole, sample_rows)
    by_norm = whole.repartitionByRange(F.col("norm").desc(), F.col("id")).sortWithinPartitions(F.col("norm").desc(), "id")
    blocks = saved(by_norm.mapInArrow(_packed(block_rows), BLOCK), "vector-blocks")
    q = asked.mapInArrow(_packed(query_rows), BLOCK).select(
        F.col("block").alias("q_block"), F.col("longest").alias("q_longest"), F.col("ids").alias("q_ids"),
        F.col("vectors").alias("q_vectors"), F.col("width").alias("q_width"),
    )
    q = saved(q, "query-blocks")

    # The blocks that hold the longest vectors, enough for k results beside the query itself.
    first = blocks.select("block", "longest", (F.octet_length("ids") / 8).alias("n")).orderBy(F.col("longest").desc(), "block").limit(k + 1).collect()
    seeds, have = [], 0
    for row in first:
        if have <= k:
            seeds.append(row["block"])
            have += row["n"]
    seen = F.col("block").isin(seeds)
    start = q.join(F.broadcast(blocks.filter(seen)), F.lit(True)).withColumn("floors", F.lit(None).cast("array<double>"))
    seeded = saved(start.mapInArrow(_scored(turn, head, k), SCORED), "seed-scores")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    floors = (
        seeded.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k)
        .select("query_id", F.col("score").cast("double").alias("floor"))
    )
    # One row per query block, its floors in the order of its ids.
    places = spark.createDataFrame([], "q_block long, place int, query_id long")
    places = q.select("q_block", "q_ids").mapInArrow(_places, places.schema)
    floors = (
        places.join(floors, "query_id", "left")
        .groupBy("q_block")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))).alias("f"))
        .select("q_block", F.col("f.floor").alias("floors"))
    )
    q = saved(q.join(floors, "q_block").withColumn("lowest", F.array_min("floors")), "query-blocks-with-floors")

    # Each block of vectors meets the query blocks that it can still change.
    reach = blocks.filter(~seen).select("block", "longest")
    open_ = q.select("q_block", "q_longest", "lowest").join(
        reach, F.col("q_longest") * F.col("longest") * (1 + SLACK) + SLACK >= F.col("lowest")
    ).select("q_block", "block")
    rest = blocks.join(open_, "block").join(q, "q_block").mapInArrow(_scored(turn, head, k), SCORED)
    return (
        seeded.unionByName(rest)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )


def _places(batches):
    for batch in batches:
        for r in batch.to_pylist():
            ids = np.frombuffer(r["q_ids"], np.int64)
            yield pa.RecordBatch.from_pydict({
                "q_block": np.full(len(ids), r["q_block"]), "place": np.arange(len(ids), dtype=np.int32), "query_id": ids,
            })
