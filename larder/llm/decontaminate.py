"""Finding benchmark passages in documents by a prefix-filtered join.

Each benchmark item is cut into windows of consecutive words.  A window
occurs in a document only where all its short shingles do, so its rarest one
is enough to look for.  Documents are joined with windows on that shingle;
places where the window would begin before the text or end after it fall away
at once, and the others are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.bits import hash_filter, may_hold
from larder.llm.storage import saved
from larder.llm.words import lists, shingles, words

SHINGLE = 3


def _windows(size: int):
    """Windows of each item, each with its shingles; texts are whole items."""

    def cut(batches):
        for batch in batches:
            for w in words(batch.column(1)):
                bounds = w.offsets
                out: dict[str, list] = {"item_id": [], "window": [], "n": [], "at": [], "h": []}
                found = {k: dict(zip(*(x.tolist() for x in shingles(w, k)))) for k in range(1, min(SHINGLE, size) + 1)}
                for r in range(w.rows):
                    a, b = bounds[r], bounds[r + 1]
                    n = min(size, b - a)
                    k = min(SHINGLE, n)
                    for s in range(a, b - n + 1) if n else ():
                        text = w.text(s, s + n)
                        for at in range(n - k + 1):
                            for name, x in zip(out, (batch.column(0)[w.first + r].as_py(), text, n, at, np.uint64(found[k][s + at]).astype(np.int64))):
                                out[name].append(x)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["item_id"], batch.schema.field(0).type), pa.array(out["window"], pa.string()), *(pa.array(out[c], pa.int32()) for c in ("n", "at")), pa.array(out["h"], pa.int64())],
                    names=list(out),
                )

    return cut


def _counted(wanted: np.ndarray, sizes: list[int]):
    """How often each wanted shingle occurs, by part of a batch."""

    def count(batches):
        for batch in batches:
            for w in words(batch.column(0)):
                found = [h for k in sizes for h in [shingles(w, k)[1]]]
                h = np.concatenate(found)
                h, n = np.unique(h[may_hold(wanted, h)], return_counts=True)
                yield pa.RecordBatch.from_pydict({"h": h.view(np.int64), "n": n})

    return count


def _matched(wanted: np.ndarray, sizes: list[int], size: int):
    """Per document its number of words and the places of wanted shingles, each
    with the words around it that a window could cover."""

    def match(batches):
        for batch in batches:
            for w in words(batch.column(1)):
                bounds = w.offsets
                at, h = [np.concatenate(x) for x in zip(*(shingles(w, k) for k in sizes))]
                keep = may_hold(wanted, h)
                at, h = at[keep], h[keep]
                order = np.argsort(w.row[at], kind="stable")
                at, h, row = at[order], h[order], w.row[at][order]
                low, high = np.maximum(at - size + 1, bounds[row]), np.minimum(at + size, bounds[row + 1])
                around = [w.text(a, b) for a, b in zip(low, high)]
                place = pa.StructArray.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array((at - bounds[row]).astype(np.int64)), pa.array((at - low).astype(np.int32)), pa.array(around, pa.string())],
                    names=["h", "pos", "lead", "around"],
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(w.first, w.rows), pa.array(w.counts.astype(np.int64)), lists(place, np.bincount(row, minlength=w.rows))],
                    names=["doc_id", "n_words", "places"],
                )

    return match


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit`` (words inside an occurrence of a
    window), ``n_items``, ``items_sha256`` (of the ids of items with occurring
    windows, sorted as text and joined by commas) and ``contaminated``.

    A null or empty text has no words and no hits.  An item of fewer words than
    ``window`` is one window; an empty one is none.  Repeated rows are kept, and
    each is judged by its own text.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    item = items.schema["item_id"].dataType.simpleString()
    cut = saved(items.select("item_id", "text").mapInArrow(_windows(window), f"item_id {item}, window string, n int, at int, h long"), "benchmark-windows")
    sizes = [r[0] for r in cut.select(F.least("n", F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    counts = docs.select("text").mapInArrow(_counted(hash_filter(cut, "h"), sizes), "h long, n long").groupBy("h").agg(F.sum("n").alias("seen"))
    # A window with a shingle that no document has cannot occur.
    rarest = (
        cut.select("window", "n", "at", "h").distinct().join(saved(counts, "shingle-counts"), "h", "left")
        .groupBy("window", "n").agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "h", "at")).alias("r"))
        .filter("r.seen > 0").select("window", "n", "r.h", "r.at")
    )
    rarest = saved(rarest, "rarest-shingles")
    # Rows are numbered, so that repeated ids stay apart.
    read = docs.select("doc_id", "text").mapInArrow(_matched(hash_filter(rarest, "h"), sizes, window), f"doc_id {key}, n_words long, places array<struct<h:long,pos:long,lead:int,around:string>>")
    read = saved(read.withColumn("row", F.monotonically_increasing_id()), "shingle-places")
    begins = F.col("pos") - F.col("at")
    found = (
        read.select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*")
        .join(rarest, "h")
        .filter((begins >= 0) & (begins + F.col("n") <= F.col("n_words")))
        .filter(F.array_join(F.slice(F.split("around", " "), F.col("lead") - F.col("at") + 1, F.col("n")), " ") == F.col("window"))
        .select("row", begins.alias("start"), (begins + F.col("n")).alias("end"), "window")
    )
    found = saved(found, "window-places")
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    hit = found.withColumn("new", new).groupBy("row").agg(F.sum("new").cast("long").alias("n_hit"))
    names = (
        found.select("row", "window").distinct().join(cut.select("window", "item_id").distinct(), "window")
        .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("names"))
    )
    hits = F.coalesce("n_hit", F.lit(0))
    return (
        read.select("row", "doc_id", "n_words").join(hit.join(names, "row"), "row", "left")
        .select(
            "doc_id", "n_words", hits.cast("long").alias("n_hit"), F.coalesce(F.size("names"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("names", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
        )
    )
