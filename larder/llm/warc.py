"""Web archives (WARC): writing pages as records, and reading archives back.

A WARC file is a chain: each record names its length, so it names where the
next one starts.  Readers that start in the middle of a file can only search
for the text that opens a record, and a page may hold that text itself.  The
reader therefore lets every task list the places that look like a record, each
with the place where its successor would start, and then follows the chain
from the start of the file by pointer jumping.  Only places on the chain are
records; look-alikes inside a payload are not reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import saved

CRLF = "\r\n"
BLANK = CRLF * 2
MAGIC = "WARC/1."
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base32: 40 bits, ten hexadecimal digits, are eight letters."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def page_roles(pages: DataFrame, key: str = "page_id", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Pages whose payload an earlier page (smaller id) has too: ``key``, the
    payload's ``_digest`` and ``refers_to``, that page.  Payloads under
    ``least_bytes`` are not compared."""
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    digests = saved(
        pages.select(F.col(key).alias("page"), sha1_base32(body).alias("digest"), F.octet_length(body).alias("bytes")).filter(F.col("bytes") >= least_bytes),
        "payload-digests",
    )
    first = digests.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeats = digests.join(first, "digest").filter("page <> refers_to")
    return saved(repeats.select(F.col("page").alias(key), F.col("digest").alias("_digest"), "refers_to").distinct(), "payload-repeats")


def write_warc(pages: DataFrame, path: str, written_at: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> None:
    """One record per page, in as many files as ``pages`` has partitions.

    A page that repeats another's payload becomes a ``revisit`` record without
    the payload, with its length and digest and the page that has it.  Every row
    makes a record, also where rows share an id: of those with equal payloads too,
    each is what one alone would be.  A null payload is an empty one, and so is a
    null key.  ``written_at`` is the date
    of the records.
    """
    repeats = page_roles(pages, key, payload, least_bytes)
    body = F.coalesce(F.col(payload), F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    line = lambda label, value: F.concat(F.lit(f"{label}: "), value, F.lit(CRLF))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + CRLF), line("Content-Type", F.lit("text/html; charset=utf-8")), line("Content-Length", F.octet_length(body).cast("string")), F.lit(CRLF)
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(body))
    record = F.concat(
        F.lit(f"{MAGIC}0{CRLF}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", name(F.col(key))),
        F.when(revisit, line("WARC-Refers-To", name(F.col("refers_to")))).otherwise(F.lit("")),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]+", "%0D%0A")),
        line("WARC-Date", F.lit(written_at)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF), block,
    )
    rows = pages.select(key, url, payload, sha1_base32(body.cast("binary")).alias("_digest"))
    rows.join(repeats, [key, "_digest"], "left").select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """The archive cut at every place that looks like the start of a record:
    file, order within it, the header and the rest as they stand there."""
    cut = spark.read.option("lineSep", BLANK + MAGIC).text(path)
    head = F.substring_index("value", BLANK, 1)
    return (
        cut.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("n"))
        .withColumn("head", head)
        .withColumn("bytes", F.octet_length("value").cast("long"))
        .withColumn("length", F.regexp_extract("head", r"(?i)\r\nContent-Length:\s*(\d+)", 1).try_cast("long"))
    )


def _reached(links: DataFrame) -> DataFrame:
    """``links(file, at, next)`` -> the ``file, at`` on the chain from each
    file's start.  Each round doubles how far every pointer leads."""
    state = saved(links.withColumn("on", F.col("at") == 0), "warc-chain")
    while True:
        jump = state.select("file", F.col("at").alias("next"), F.col("next").alias("over"))
        hit = state.filter("on").select("file", F.col("next").alias("at")).distinct().withColumn("hit", F.lit(True))
        step = state.join(jump, ["file", "next"], "left").join(hit, ["file", "at"], "left")
        after = saved(step.select("file", "at", F.col("over").alias("next"), (F.col("on") | F.coalesce("hit", F.lit(False))).alias("on")), "warc-chain")
        if after.filter("on").count() == state.filter("on").count():
            return after.filter("on").select("file", "at")
        state = after


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: ``file, at`` (offset),
    ``head`` (its header lines) and ``block`` (its content, binary).

    Text inside a content that looks like a record is left there.  A file whose
    chain does not lead to its end is damaged, and reading it fails.
    """
    in_file = Window.partitionBy("file").orderBy("split", "n")
    gap = len(BLANK + MAGIC)
    first = F.row_number().over(in_file) == 1
    seen = _candidates(spark, path).select("file", "split", "n", "bytes", "length", F.octet_length("head").alias("head_bytes"))
    # The first piece of a file begins with the opening text, which later pieces have lost to the cut.
    places = (
        seen.withColumn("text_at", F.coalesce(F.sum(F.col("bytes") + gap).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("at", F.when(first, F.lit(0)).otherwise(F.col("text_at") - len(MAGIC)))
        .withColumn("next", F.col("text_at") + F.col("head_bytes") + F.col("length") + 2 * len(BLANK))
        .withColumn("follows", F.lead("at").over(in_file))
        .withColumn("plain", F.coalesce(F.col("next") == F.col("follows"), F.col("follows").isNull()))
        .withColumn("run", F.coalesce(F.sum(F.when(F.col("plain"), 0).otherwise(1)).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    places = saved(places, "warc-places")
    # Places that simply follow each other form a run.  The chain enters a run where a
    # link from elsewhere leads, and leaves it at the run's end.
    ends = places.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
    entries = ends.select("file", F.col("next").alias("at")).union(places.select("file", F.lit(0).cast("long")).distinct()).distinct()
    entries = places.select("file", "run", "at").join(entries, ["file", "at"])
    on = _reached(entries.join(ends, ["file", "run"]).select("file", "at", "next"))
    entered = entries.join(on, ["file", "at"]).groupBy("file", "run").agg(F.min("at").alias("from"))
    # The blank lines behind the last record may be missing; nothing else may.
    led = ends.join(entered, ["file", "run"]).groupBy("file").agg(F.max("next").alias("led"))
    sizes = places.groupBy("file").agg(F.max(F.col("text_at") + F.col("bytes")).alias("size"))
    whole_file = F.coalesce(F.col("led").between(F.col("size"), F.col("size") + len(BLANK)), F.lit(False))
    if broken := sizes.join(led, "file", "left").filter(~whole_file).first():
        raise ValueError(f"{broken['file']}: no record begins at byte {broken['led'] or 0} of {broken['size']}, where one should")
    real = places.join(entered, ["file", "run"], "left").withColumn("real", F.coalesce(F.col("at") >= F.col("from"), F.lit(False)))
    owner = F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(in_file)
    # Pieces of records that hold a look-alike; commonly there are none, and the table is empty.
    parts = saved(
        real.withColumn("owner", owner)
        .withColumn("pieces", F.count("*").over(Window.partitionBy("file", "owner")))
        .filter("pieces > 1 or not real")
        .select("file", "split", "n", "owner", "at"),
        "warc-parts",
    )
    texts = _candidates(spark, path)
    body = lambda value, head, length: F.substring(value.cast("binary"), F.octet_length(head) + len(BLANK) + 1, length.cast("int"))
    whole = texts.join(parts, ["file", "split", "n"], "left_anti").filter("length is not null").select(
        "file", "head", body(F.col("value"), F.col("head"), F.col("length")).alias("block"), "length"
    )
    pieces = texts.join(parts, ["file", "split", "n"]).groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("at", "value", "head", "length"))).alias("p"))
    text = F.array_join("p.value", BLANK + MAGIC)
    mended = pieces.select("file", F.col("p")[0]["head"].alias("head"), body(text, F.col("p")[0]["head"], F.col("p")[0]["length"]).alias("block"), F.col("p")[0]["length"].alias("length"))
    short = F.raise_error(F.concat(F.lit("archive changed or cut off while reading: "), F.col("file")))
    return whole.unionByName(mended).select("file", "head", F.when(F.octet_length("block") == F.col("length"), F.col("block")).otherwise(short).alias("block"))


def header(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}:\s*([^\r\n]*)", 1), F.lit(""))


def archived_pages(records: DataFrame) -> DataFrame:
    """The page each record stands for.  ``payload`` is null for revisits, whose
    length and digest are those stated for the full payload."""
    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    page = lambda name: F.regexp_extract(header(name), r"<urn:page:(.*)>", 1).try_cast("long")
    kind = header("WARC-Type")
    payload = F.when(kind == "response", F.substring(F.col("block"), F.octet_length(http) + len(BLANK) + 1, 2**31 - 1))
    stated = F.regexp_extract(http, r"(?i)\r\nContent-Length:\s*(\d+)", 1).try_cast("long")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("long"), stated).alias("payload_bytes"),
        F.coalesce(sha1_base32(payload), F.regexp_extract(header("WARC-Payload-Digest"), "sha1:(.*)", 1)).alias("payload_digest"),
        kind.alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        header("WARC-Target-URI").alias("url"),
        payload.alias("payload"),
    )
