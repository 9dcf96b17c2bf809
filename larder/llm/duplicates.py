"""Exact duplicates, found by refining groups of texts.

Texts are grouped by their length and, within one length, by a hash of their
first characters.  Only texts that still share a group are hashed whole, and
only they are moved to be grouped again.  White space does not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import saved

FIRST_LETTERS = 64
PLACES = 1 << 20  # most rows of the list of groups that goes to every task
LARGE_SHARE = 10_000  # a group with more than one in so many rows is large


def _measured(docs: DataFrame) -> DataFrame:
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", "")
    rows = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"), bare.alias("bare"))
    return rows.withColumns({"size": F.octet_length("bare"), "start": F.xxhash64(F.substring("bare", 1, FIRST_LETTERS))})


def exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows are equal when their texts are once white space is deleted; a null
    text counts as empty.  Of equal rows the one with the longest original text
    stays, then that with the smallest ``doc_id`` (null ids last); of repeated
    rows that agree in both, one.  ``text_sha256`` is the hash of the text
    without white space; it is null for texts that were told apart earlier,
    unless ``hash_all`` asks for it.  Texts are read whole whatever their
    length; other columns of ``docs`` are not looked at.
    """
    place = F.xxhash64("size", "start").bitwiseAND(PLACES - 1).alias("place")
    groups = _measured(docs).groupBy("size", "start").agg(F.count("*").alias("n")).filter("n > 1")
    # At most PLACES numbers.  Groups that share a place only cost a hash more.
    shared = saved(groups.select(place).distinct(), "shared-starts").withColumn("shared", F.lit(True))

    rows = _measured(docs).withColumn("place", place).join(F.broadcast(shared), "place", "left")
    rows = rows.withColumn("shared", F.coalesce("shared", F.lit(False)))
    needed = F.lit(True) if hash_all else F.col("shared")
    rows = saved(
        rows.select("doc_id", "chars", "shared", F.when(needed, F.sha2("bare", 256)).alias("text_sha256"), F.monotonically_increasing_id().alias("row")),
        "hashed-texts",
    )
    best = F.min(F.struct((-F.col("chars")).alias("fewer"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    equal = rows.filter("shared").groupBy("text_sha256").agg(F.count("*").alias("group_size"), best.alias("best")).filter("group_size > 1")
    equal = saved(equal.select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")), "equal-texts")

    # Fewer than LARGE_SHARE groups can be large; their rows stay where they are.
    is_large = F.col("group_size") * LARGE_SHARE > rows.count()
    large = F.broadcast(equal.filter(is_large))
    others = rows.filter("shared").join(large, "text_sha256", "left_anti").join(equal.filter(~is_large), "text_sha256", "left")
    alone = {"group_size": F.lit(1).cast("long"), "keep_id": F.col("doc_id"), "keep_row": F.col("row")}
    found = (
        rows.filter("shared").join(large, "text_sha256")
        .unionByName(others.withColumns({c: F.when(F.col("group_size").isNull(), v).otherwise(F.col(c)) for c, v in alone.items()}))
        .unionByName(rows.filter("not shared").withColumns(alone))
    )
    return found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


# Reference SQL (DuckDB dialect) over ``documents`` with unique ids.
EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
), ranked AS (
  SELECT doc_id, text_sha256, count(*) OVER (PARTITION BY text_sha256) AS group_size,
         first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id
  FROM hashed
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM ranked
"""
