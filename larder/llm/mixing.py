"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  A histogram of words by source and hash
bucket shows in which bucket a source's budget ends; only that bucket is
looked at document by document.  What comes out is one row per source with a
cut, so taking the mix is a filter: nothing is sorted, and a larger budget
always takes a superset of what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 62


def size_in_words(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix_hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - HASH_BITS)


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """``totals(source, source_size)`` -> the same with ``target``.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    divide ``share`` times all words.  No target exceeds ``cap`` times its
    source; the excess goes to the others by weight.  Filling in the order in
    which sources reach their cap gives that division directly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    return (
        totals.withColumn("weight", weight)
        .withColumn("full_at", cap * F.col("source_size") / F.col("weight"))
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("wanted") - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least(cap * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), cap * F.col("source_size"))))
        .select("source", "source_size", "target")
    )


def mix_cuts(
    sized: DataFrame,
    key: str = "doc_id",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    cap: float = 2.0,
    bucket_bits: int = 12,
) -> DataFrame:
    """``sized(key, source, size)`` -> one row per source: ``source``,
    ``source_size``, ``target``, ``copies`` (taken of every document) and the
    cut (``cut_hash``, ``cut_key``) up to which one more copy is taken.

    Rows with the same key stand or fall together.  The table must be stored:
    it is read for the histogram and for the boundary buckets.
    """
    bucket = F.shiftright("h", HASH_BITS - bucket_bits)
    hashed = sized.select("source", F.col(key).alias("key"), "size", mix_hash(key).alias("h")).withColumn("bucket", bucket)
    histogram = saved(hashed.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-histogram")
    totals = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, share, cap).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    targets = saved(targets.withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")), "mix-targets")

    upto = Window.partitionBy("source").orderBy("bucket")
    boundary = (
        histogram.withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .join(targets.select(F.col("source").alias("s"), "budget"), F.col("source").eqNullSafe(F.col("s")))
        .filter((F.col("before") < F.col("budget")) & (F.col("before") + F.col("words") >= F.col("budget")))
        .select("s", F.col("bucket").alias("b"), "before", "budget")
    )
    inside = Window.partitionBy("source").orderBy("h", "key")
    cuts = (
        hashed.join(boundary, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .groupBy("source", "h", "key", "before", "budget")
        .agg(F.sum("size").alias("size"))
        .withColumn("end", F.col("before") + F.sum("size").over(inside))
        # The document on the line is taken when that comes nearer to the budget.
        .filter(F.col("end") - F.col("size") / 2 <= F.col("budget"))
        .groupBy("source")
        .agg(F.max(F.struct("h", "key")).alias("cut"))
        .select(F.col("source").alias("s"), "cut")
    )
    # Where no document of the boundary bucket is taken, the buckets before it still are.
    floor = boundary.select("s", F.shiftleft(F.col("b"), HASH_BITS - bucket_bits).alias("from_hash"))
    return saved(
        targets.join(floor, F.col("source").eqNullSafe(floor["s"]), "left").drop("s")
        .join(cuts, F.col("source").eqNullSafe(cuts["s"]), "left")
        .select(
            "source", "source_size", "target", "copies",
            F.coalesce(F.col("cut.h"), F.col("from_hash") - 1, F.lit(-1)).alias("cut_hash"),
            F.col("cut.key").alias("cut_key"),
        ),
        "mix-cuts",
    )


def with_copies(docs: DataFrame, cuts: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``times``, how often the
    mix takes the document (0 to the cap)."""
    cuts = cuts.withColumnRenamed("source", "cut_source")
    h = mix_hash(key)
    more = (h < F.col("cut_hash")) | ((h == F.col("cut_hash")) & (F.col("cut_key").isNull() | F.col(key).isNull() | (F.col(key) <= F.col("cut_key"))))
    return (
        docs.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .withColumn("times", (F.col("copies") + F.coalesce(more, F.lit(False)).cast("long")).cast("long"))
        .select(*[docs[c] for c in docs.columns], "source_size", "target", "times")
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """Words taken per document: ``doc_id, size, source_size, target, taken,
    source``.  Null texts have size 0, a null source is a source of its own,
    an empty table gives an empty result."""
    sized = saved(docs.select("doc_id", "source", size_in_words().alias("size")), "mix-sizes")
    mixed = with_copies(sized, mix_cuts(sized, **settings))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as it is taken."""
    sized = saved(docs.select("doc_id", "source", size_in_words().alias("size")), "mix-sizes")
    mixed = with_copies(docs, mix_cuts(sized, **settings)).filter("times > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select(*docs.columns, "copy")
