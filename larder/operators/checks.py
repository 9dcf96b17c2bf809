"""Key checks for merge sources and the fact's dimension dependencies."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, table_name: str, version_col: str = "hash_diff") -> DataFrame:
    """Keys occurring more than once, with row count and distinct versions.

    A NULL key counts as one key.  Counting is a grouped aggregate with a
    map-side partial step, so a very frequent key is reduced before the
    shuffle.
    """
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version_col).alias("n_versions"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "n_rows", "n_versions")
    )


def fact_orphans(fact: DataFrame, dimensions: Mapping[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """For each ``name -> (fact_key, dimension, dim_key)``: fact keys with no
    equal dimension key, with their fact rows; NULL counts as such a key.

    The fact is read once: its keys are counted together, one row per key and
    task before the shuffle, so frequent keys cost no more than others.
    """
    def keyed(name: str, key: str) -> Column:
        return F.struct(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key_value"))

    keys = fact.select(F.inline(F.array(*[keyed(name, key) for name, (key, _, _) in dimensions.items()])))
    counts = keys.groupBy("dimension", "key_value").agg(F.count(F.lit(1)).alias("n_rows"))
    known = [dim.select(keyed(name, key).alias("k")).select("k.*") for name, (_, dim, key) in dimensions.items()]
    return counts.join(reduce(DataFrame.union, known).distinct(), ["dimension", "key_value"], "left_anti")
