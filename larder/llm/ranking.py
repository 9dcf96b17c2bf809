"""Keeping the first rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, group: str, order: Sequence[Column], k: int, parts: int = 64) -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, numbered by ``rank``.

    Each group is dealt into ``parts`` that are cut to ``k`` rows on their own,
    so a group holding most rows is not sorted in one task.
    """
    dealt = df.withColumn("part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    cut = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))).filter(F.col("rank") <= k)
    whole = Window.partitionBy(group).orderBy(*order)
    return cut.drop("part").withColumn("rank", F.row_number().over(whole)).filter(F.col("rank") <= k)
