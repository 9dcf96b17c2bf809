"""Runnable corpus jobs: ``(spark, folder)`` -> DataFrame.

``folder`` holds the tables ``documents``, ``pages``, ``benchmark``,
``embeddings`` and ``labels`` as Parquet.  Each job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import content, decontaminate, duplicates, jaccard, language, licenses, mixing, phrases, search, templates, topk, toxicity, warc
from larder.llm.storage import small_batches
from larder.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and list what the
    archives hold: length and digest of each payload, and which pages repeat
    another's payload."""
    path = fresh_folder(spark, "archives")
    warc.write_warc(_table(spark, folder, "pages"), path, written_at="2024-01-01T00:00:00Z")
    return warc.archived_pages(warc.read_warc(spark, path)).drop("payload", "url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus
    takes, with sources weighing 3, 1, 2 in turn and no document taken more
    than twice."""
    return mixing.mix(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many
    of their words that concerns, and which items."""
    return decontaminate.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document states or nearly quotes."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose three-word shingles overlap by nine tenths."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), k=3, num=90, den=100)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document."""
    return language.languages(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return content.main_texts(_table(spark, folder, "pages"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = templates.without_boilerplate(_table(spark, folder, "documents"))
    return docs.select("doc_id", "text", "lines", "dropped_lines")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def typical_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays."""
    return duplicates.exact_duplicates(_table(spark, folder, "documents"), hash_all=True)
