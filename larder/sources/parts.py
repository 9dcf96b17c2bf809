"""Tables kept in parts, of which a write replaces only some.

Every write puts its parts into a folder of their own and then publishes a new
list of parts, a small table with one row per part.  Readers follow the latest
finished list, so a write that stops half-way leaves the table as it was, and
parts that a write does not name are neither read nor written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.sources.tables import SnapshotStore, conform_to_schema, empty_table, list_folders

PART = "part"
LIST_SCHEMA = StructType([StructField(PART, StringType()), StructField("folder", StringType())])


def _gathered(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` dealt to tasks by part, so that a part has few files.

    Adaptive execution also splits a part too large for one task.  Without it
    Spark ignores that hint, and every task would write a file for every part.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", PART)
    return rows.repartition(max(1, parts), PART)


def _part_list(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The list of parts as one constant, which needs no Python process to be written."""
    listed = F.from_json(F.lit(json.dumps(folders)), "map<string, string>")
    return spark.range(0, 1, 1, 1).select(F.explode(listed).alias(*LIST_SCHEMA.fieldNames()))


class PartTable:
    """A table whose rows are told apart by the name of their part."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.lists = SnapshotStore(spark, f"{self.root}/lists", LIST_SCHEMA)

    def exists(self) -> bool:
        return self.lists.current_path() is not None

    def folders(self) -> dict[str, str]:
        """The folder of every part that has rows."""
        return {r[PART]: r["folder"] for r in self.lists.current().collect()}

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """The current rows, or those of the parts named."""
        folders = self.folders()
        chosen = folders.values() if only is None else [folders[p] for p in set(only) if p in folders]
        paths = [f"{self.root}/{f}" for f in sorted(chosen)]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, part: Column, replaced: Iterable[str]) -> None:
        """Replace the parts named with ``rows``, which belong to no others.
        A part left without rows goes.  One writer at a time."""
        replaced = set(replaced)
        written = f"rows/{uuid.uuid4().hex[:12]}"
        fitted = conform_to_schema(rows.withColumn("_part", part), StructType([*self.schema.fields, StructField("_part", StringType())]))
        _gathered(fitted.withColumnRenamed("_part", PART), len(replaced)).write.partitionBy(PART).parquet(f"{self.root}/{written}")
        new = {f.removeprefix(f"{PART}="): f"{written}/{f}" for f in list_folders(self.spark, f"{self.root}/{written}") if f.startswith(f"{PART}=")}
        if not set(new) <= replaced:
            raise ValueError(f"rows of parts that are not to be replaced: {sorted(set(new) - replaced)[:5]}")
        kept = {p: f for p, f in self.folders().items() if p not in replaced}
        self.lists.commit(_part_list(self.spark, kept | new))


class KeyedTable(PartTable):
    """A table with one row per key, dealt into parts by a hash of the key.

    The number of parts is fixed when the table is first written.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, parts: int = 16):
        super().__init__(spark, root, schema)
        self.key = key
        stored = next(iter(self.folders()), None) if self.exists() else None
        self.parts = int(stored.split("-of-")[1]) if stored else parts

    def part(self) -> Column:
        return F.concat(F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.parts)).cast("string"), F.lit(f"-of-{self.parts}"))

    def names(self) -> list[str]:
        return [f"{i}-of-{self.parts}" for i in range(self.parts)]

    def parts_of(self, rows: DataFrame) -> list[str | None]:
        """The parts to which the keys of ``rows`` belong; None for a NULL key."""
        return [r[0] for r in rows.select(F.when(F.col(self.key).isNotNull(), self.part())).distinct().collect()]

    def fill(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self.replace(rows, self.part(), self.names())
