"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, parts: int) -> Column:
    """crc32 of the key as text, modulo ``parts``: the fold of a row."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def fixed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
