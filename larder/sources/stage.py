"""The stage: where exporters land delivered files.

A stage root holds one Parquet table per exporter (a *file group*); every
row carries the stage-relative path of the file it arrived in and that
file's arrival time.  An entity is made of one or more file groups — the
products entity has two exporters whose column types clash — so each group
is read on its own, with the schema its files declare, never a merged one.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from pyspark.sql import functions as F

from larder.schemas import ARRIVAL_COLUMN, DELIVERED_SCHEMAS, DELIVERY_COLUMNS, ENTITIES, FILE_COLUMN, STAGE_FOLDERS, Entity
from larder.sources.tables import path_exists


class Stage:
    """A stage root and the file groups under it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, group: str) -> str:
        return f"{self.root}/{group}.parquet"

    def group(self, name: str) -> DataFrame:
        """One file group, read with the schema its own files declare."""
        return self.spark.read.parquet(self.path(name))

    def groups(self, entity: str | Entity) -> list[DataFrame]:
        """Every file group of an entity, each with its own schema."""
        spec = ENTITIES[entity] if isinstance(entity, str) else entity
        return [g for name in spec.feeds for g in self.feed_groups(name)]

    def feed_groups(self, name: str) -> list[DataFrame]:
        """One exporter's rows, as one table per schema."""
        return [self.group(name)]

    def table(self, name: str) -> DataFrame:
        """Any other table kept at the stage root, such as an inherited dimension."""
        return self.spark.read.parquet(self.path(name))


class FileStage(Stage):
    """A stage laid out as delivery files: one folder per exporter
    (``customers``, ``products``, ``products_legacy``, ``orders``,
    ``order_details``) holding Parquet files at any depth.

    Rows that do not carry their file name and arrival time get them from
    Spark's file metadata: the path relative to the stage root and the
    file's modification time.  An exporter folder without files reads as an
    empty table with the exporter's declared schema; a missing stage root is
    an error.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        if not path_exists(spark, self.root):
            raise FileNotFoundError(f"stage root {self.root} does not exist")

    def path(self, group: str) -> str:
        return f"{self.root}/{STAGE_FOLDERS.get(group, group)}"

    def group(self, name: str) -> DataFrame:
        """One exporter's files as one table.  Files may add or lack columns
        (merged schema); files whose column types clash need ``groups``."""
        folder = self.path(name)
        if not _has_files(self.spark, folder):
            return self.spark.createDataFrame([], DELIVERED_SCHEMAS[name])
        df = self.spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(folder)
        return self._with_lineage(df)

    def feed_groups(self, name: str) -> list[DataFrame]:
        """One exporter's files, as one table per schema.

        An exporter whose files disagree on a column's type is split into
        groups of files with one schema each, read and returned separately,
        so packing them never needs a common type.  Tasks read the schemas;
        this is only done when the merged read fails.
        """
        try:
            return [self.group(name)]
        except Exception as exc:
            if "CANNOT_MERGE_SCHEMAS" not in str(exc):
                raise
            return self._schema_groups(name)

    def _schema_groups(self, name: str) -> list[DataFrame]:
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.path(name))
        groups = files.select("path", "content").mapInArrow(_schemas(), "path string, schema string").groupBy("schema").agg(F.sort_array(F.collect_list("path")).alias("paths"))
        return [self._with_lineage(self.spark.read.parquet(*g["paths"])) for g in groups.orderBy("schema").collect()]

    def _with_lineage(self, df: DataFrame) -> DataFrame:
        if FILE_COLUMN not in df.columns:
            df = df.withColumn(FILE_COLUMN, file_lineage_from_metadata(self.root))
        if ARRIVAL_COLUMN not in df.columns:
            df = df.withColumn(ARRIVAL_COLUMN, F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
        return df

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")


def _schemas():
    """Path and schema of Parquet files given whole, which suits the small files
    of hourly deliveries."""

    def schemas(batches):
        for batch in batches:
            found = [pq.read_schema(pa.BufferReader(c.as_buffer())).remove_metadata().to_string() for c in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["path", "schema"])

    return schemas


def _has_files(spark: SparkSession, folder: str) -> bool:
    if not path_exists(spark, folder):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.listFiles(hpath, True).hasNext())


def file_lineage_from_metadata(root: str) -> Column:
    """The path of each row's file relative to ``root``."""
    path = F.col("_metadata.file_path")
    prefix = root.rstrip("/")
    local = prefix.removeprefix("file:")
    rel = F.regexp_replace(path, "^(file:)?" + re.escape(local) + "/", "")
    return rel


def business_columns(df: DataFrame) -> list[str]:
    """The delivered fields of a file group: all but file name and arrival time."""
    return [c for c in df.columns if c not in DELIVERY_COLUMNS]


def open_stage(spark: SparkSession, root: str) -> Stage:
    """The stage at ``root``: one table per exporter when the customer
    exporter's table is there, else folders of delivery files."""
    if path_exists(spark, f"{root.rstrip('/')}/customer_feed.parquet"):
        return Stage(spark, root)
    return FileStage(spark, root)
