"""Keep one row per key: the latest by an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order_by`` tuple.

    Rows equal on the whole ordering are then told apart by ``values`` in
    the given order (greatest first), so the pick never depends on task
    order.  Written as a grouped maximum of one struct rather than a
    window, so each task reduces its own rows before the shuffle and a key
    holding a large share of the input costs no more than any other; the
    shuffle carries each column once.  ``count_as`` adds the number of input
    rows per key.
    """
    keys = list(keys)
    order_by = list(order_by)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    extra = [c for c in values if c not in order_by]
    latest = F.max(F.struct(*[F.col(f"`{c}`") for c in order_by + extra]))
    aggs = [latest.alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_latest")[c].alias(c) for c in values], *([count_as] if count_as else []))
