"""Order lines and headers as streams: bronze lines, the fact, daily revenue.

Lines and headers arrive independently; a header may land weeks after its
lines, and a re-sent header replaces an earlier one.  The order stream keeps
four tables in parts, one for each *bucket* of order ids: delivered lines,
delivered headers, the fact rows of every order in the bucket and the bucket's
sums per order day.

Each micro-batch adds its lines and headers to the parts they belong to and
rebuilds the fact and daily sums of only these, from everything stored for
them: a late header therefore re-dates lines written long before.  A part is
written whole each time, so it never consists of many small files however many
batches it has seen.  Rows remember their batch, and a replayed batch replaces
its own, so no line is lost or repeated.  Buckets are ranges of numeric order
ids, so a batch of recent orders touches few of them; ``bucket_width`` sets
their size.  Ranges far apart share a bucket, so that ids with wide gaps do not
lead to countless small parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from larder.plans import star
from larder.schemas import DELIVERED_SCHEMAS, FACT_SCHEMA
from larder.sources.bronze import pack_group
from larder.sources.parts import PartTable
from larder.streaming.sources import adaptive, run_available, stage_stream

DAILY_SCHEMA = (
    StructType().add("date_key", "long").add("n_lines", "long").add("gross_amount", "double").add("net_amount", "double")
)
MOST_BUCKETS = 61  # a prime, so that ranges at even distances spread over all of them
BATCHES_TOGETHER = 64  # whose lines without an order id share a bucket


def stream_bronze_order_details(
    spark: SparkSession, stage_root: str, table_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append every newly landed order-line file to the bronze table.

    ``created_at`` is the processing time of the micro-batch that landed the
    row.  The file sink's own log commits each batch exactly once.
    """
    rows = pack_group(stage_stream(spark, stage_root, "order_detail_feed", max_files))
    run_available(rows.writeStream.format("parquet").option("path", table_root).outputMode("append"), checkpoint, spark)
    return spark.read.parquet(table_root)


def _bucket(width: int) -> Column:
    """The bucket of a stored row.  Lines without an order id never meet a
    header; those of some batches together form a bucket of their own."""
    if isinstance(DELIVERED_SCHEMAS["order_feed"]["order_id"].dataType, IntegralType):
        b = F.pmod(F.floor(F.col("order_id") / F.lit(width)).cast("bigint"), F.lit(MOST_BUCKETS))
    else:
        b = F.pmod(F.xxhash64("order_id"), F.lit(min(width, MOST_BUCKETS))).cast("bigint")
    return F.coalesce(b, -1 - F.floor(F.col("batch_id") / F.lit(BATCHES_TOGETHER))).cast("string")


class OrderStreamStore:
    """The tables the order stream keeps its state and results in."""

    def __init__(self, spark: SparkSession, root: str):
        def table(name: str, schema: StructType) -> PartTable:
            return PartTable(spark, f"{root.rstrip('/')}/{name}", schema)

        delivered = {n: StructType([*DELIVERED_SCHEMAS[n].fields]).add("batch_id", "long") for n in ("order_detail_feed", "order_feed")}
        self.lines = table("lines", delivered["order_detail_feed"])
        self.headers = table("headers", delivered["order_feed"])
        self.fact_rows = table("fact", FACT_SCHEMA)
        self.day_sums = table("daily", DAILY_SCHEMA)

    def fact(self) -> DataFrame:
        return self.fact_rows.read()

    def daily(self) -> DataFrame:
        sums = ["n_lines", "gross_amount", "net_amount"]
        return (
            self.day_sums.read()
            .groupBy("date_key")
            .agg(*[F.sum(c).alias(c) for c in sums])
            .select("date_key", F.col("n_lines").cast("bigint"), "gross_amount", "net_amount")
        )


def process_order_batch(store: OrderStreamStore, batch: DataFrame, batch_id: int, bucket_width: int) -> None:
    """Store one micro-batch of lines and headers and rebuild touched buckets."""
    # Not kept in memory: lines and headers come from different files, and each write reads only its own.
    bucket = _bucket(bucket_width)
    lines = batch.filter(F.col("kind") == "line").select("line.*", F.lit(batch_id).cast("long").alias("batch_id"))
    headers = batch.filter(F.col("kind") == "header").select("header.*", F.lit(batch_id).cast("long").alias("batch_id"))
    headers = headers.filter(F.col("order_id").isNotNull())
    touched = [r[0] for r in lines.select(bucket).union(headers.select(bucket)).distinct().collect()]
    if touched:
        for table, rows in ((store.lines, lines), (store.headers, headers)):
            # If this batch was stopped and runs again, it may have stored rows before.
            table.replace(table.read(touched).filter(F.col("batch_id") != batch_id).unionByName(rows), bucket, touched)
        all_lines = store.lines.read(touched).withColumn("bucket", bucket)
        fact = star.order_lines(all_lines, store.headers.read(touched), keep=("bucket",))
        fact = fact.withColumn("created_at", F.localtimestamp()).select(*FACT_SCHEMA.fieldNames(), "bucket").persist()
        store.fact_rows.replace(fact, F.col("bucket"), touched)
        daily = (
            fact.filter(F.col("date_key").isNotNull())
            .groupBy("bucket", "date_key")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("gross_amount").alias("gross_amount"), F.sum("net_amount").alias("net_amount"))
        )
        store.day_sums.replace(daily, F.col("bucket"), touched)
        fact.unpersist()


def run_order_stream(
    spark: SparkSession, stage_root: str, store_root: str, checkpoint: str, bucket_width: int = 100_000, max_files: int | None = None
) -> OrderStreamStore:
    """Process every order-line and header file landed so far."""
    store = OrderStreamStore(spark, store_root)
    line_type = DELIVERED_SCHEMAS["order_detail_feed"]
    header_type = DELIVERED_SCHEMAS["order_feed"]
    lines = stage_stream(spark, stage_root, "order_detail_feed", max_files).select(
        F.lit("line").alias("kind"),
        F.struct(*[F.col(c) for c in line_type.fieldNames()]).alias("line"),
        F.lit(None).cast(header_type).alias("header"),
    )
    headers = stage_stream(spark, stage_root, "order_feed", max_files).select(
        F.lit("header").alias("kind"),
        F.lit(None).cast(line_type).alias("line"),
        F.struct(*[F.col(c) for c in header_type.fieldNames()]).alias("header"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_order_batch(store, adaptive(batch, spark), batch_id, bucket_width)

    run_available(lines.unionByName(headers).writeStream.foreachBatch(each_batch), checkpoint, spark)
    return store


def stream_fact_orders(spark, stage_root, store_root, checkpoint, bucket_width=100_000, max_files=None) -> DataFrame:
    """The order-line fact after every landed line and header file."""
    return run_order_stream(spark, stage_root, store_root, checkpoint, bucket_width, max_files).fact()


def stream_daily_revenue(spark, stage_root, store_root, checkpoint, bucket_width=100_000, max_files=None) -> DataFrame:
    """Lines, gross and net per order day after every landed file."""
    return run_order_stream(spark, stage_root, store_root, checkpoint, bucket_width, max_files).daily()
