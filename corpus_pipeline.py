"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns documents
again; ``run`` stores every stage's output in the shared folder, so a failed
run loses no finished stage's work to recomputation and each stage plans with
true table sizes.  The last stage returns the mix: documents as often as the
mix takes them, numbered by ``copy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontaminate import benchmark_hits
from larder.llm.jaccard import near_duplicates
from larder.llm.mixing import mixed_documents
from larder.llm.sampling import fixed_sample, remainder
from larder.llm.storage import saved, sent_if_small, small_batches
from larder.llm.templates import without_boilerplate
from larder.llm.toxicity import toxicity


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number for each row in ``_row``.  Ids may be
    missing or shared by different texts, so documents are rejected by row."""
    small_batches(docs.sparkSession)
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def _by_row(numbered: DataFrame) -> DataFrame:
    """The documents with their row numbers as ``doc_id``."""
    return numbered.drop("doc_id").withColumnRenamed("_row", "doc_id")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but those whose row number is a ``doc_id`` of ``rejected``."""
    rows = saved(rejected.select(F.col("doc_id").alias("_row")).distinct(), "rejected")
    return numbered.join(sent_if_small(rows), "_row", "left_anti").select(*[c for c in numbered.columns if c != "_row"])


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and all others in one, so that no name of theirs
    meets one that an operator adds."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("_others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> list[Column]:
    return [F.col(c) if c in packed.columns else F.col("_others")[c].alias(c) for c in columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity score does not reject.  The labels of one
    document in three, told by its id, are never learned from."""
    numbered = _numbered(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null").filter(remainder("doc_id", 3) != 1)
    labels = fixed_sample(labels.select("doc_id", "toxic"), "doc_id", 20_000).join(numbered.select("doc_id", "_row"), "doc_id")
    scored = toxicity(_by_row(numbered), saved(labels.select(F.col("_row").alias("doc_id"), "toxic"), "row-labels"), held=None)
    return _without(numbered, scored.filter("predicted = 1"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that recur across documents."""
    small_batches(spark)
    packed = _packed(docs, "text")
    cleaned = without_boilerplate(packed).select(*_unpacked(packed, docs.columns))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id.  Of
    rows without words but with the same id and text, one."""
    numbered = _numbered(docs)
    found = saved(near_duplicates(_by_row(numbered)), "near-duplicates")
    others = found.filter("component_id <> doc_id").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("grp"))
    members = others.union(others.select("grp", "grp").distinct()).join(numbered.select("_row", "doc_id"), "_row")
    first = members.groupBy("grp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))["_row"].alias("first"))
    copies = members.join(first, "grp").filter("_row <> first").select(F.col("_row").alias("doc_id"))

    # Prints are taken before the join, so that no text is moved.
    prints = numbered.filter("doc_id is not null").select("_row", "doc_id", F.xxhash64("text", F.col("text").isNull()).alias("print"))
    wordless = prints.join(found.filter("n_shingles = 0").select(F.col("doc_id").alias("_row")), "_row")
    once = wordless.groupBy("doc_id", "print").agg(F.min("_row").alias("first"))
    repeated = wordless.join(once, ["doc_id", "print"]).filter("_row <> first").select(F.col("_row").alias("doc_id"))
    return _without(numbered, copies.union(repeated))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    numbered = _numbered(docs)
    return _without(numbered, benchmark_hits(_by_row(numbered), spark.read.parquet(f"{folder}/benchmark.parquet")).filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks,
    numbered by ``copy``."""
    packed = _packed(docs, "doc_id", "source", "text")
    return mixed_documents(packed).select(*_unpacked(packed, [c for c in docs.columns if c != "copy"]), "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
