"""Writing layers: whole-table refreshes and dimension snapshots.

Bronze, silver, calendar and fact can always be rebuilt from the stage, so
they are overwritten in place.  A dimension is the only state carried from
run to run, and a merge reads the old dimension while writing the new one,
so it is never written in place: each run writes a new numbered snapshot
folder, and readers take the highest one that finished (has ``_SUCCESS``).
A failed run leaves the previous snapshot as the current one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_PREFIX = "v"


def conform_to_schema(df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Fit rows to a declared table: absent columns take their default, then
    every column is cast to its declared type, in declared order."""
    defaults = defaults or {}
    missing = {name: expr for name, expr in defaults.items() if name not in df.columns}
    if missing:
        df = df.withColumns(missing)
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table without rows, which the planner knows to be empty."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).limit(0)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


class Warehouse:
    """A folder holding one Parquet folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a table with ``df`` and return the written table.

        ``df`` must not read the table it replaces; layers that merge into
        their own previous state use :class:`SnapshotStore`.
        """
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def snapshots(self, name: str, schema: StructType) -> "SnapshotStore":
        return SnapshotStore(self.spark, self.path(name), schema)


class SnapshotStore:
    """A dimension kept as numbered, write-once snapshot folders."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _numbers(self, finished_only: bool) -> list[int]:
        out = []
        for name in list_folders(self.spark, self.root):
            if not (name.startswith(SNAPSHOT_PREFIX) and name[len(SNAPSHOT_PREFIX):].isdigit()):
                continue
            if finished_only and not path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                continue
            out.append(int(name[len(SNAPSHOT_PREFIX):]))
        return sorted(out)

    def _folder(self, number: int) -> str:
        return f"{self.root}/{SNAPSHOT_PREFIX}{number:06d}"

    def current_path(self) -> str | None:
        done = self._numbers(finished_only=True)
        return self._folder(done[-1]) if done else None

    def current(self) -> DataFrame:
        """The latest finished snapshot; an empty table if there is none."""
        path = self.current_path()
        if path is None:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next snapshot and return it as written."""
        numbers = self._numbers(finished_only=False)
        path = self._folder((numbers[-1] + 1) if numbers else 1)
        conform_to_schema(df, self.schema).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)
