"""As-of lookup: the version of a key that was valid at an instant.

Instants and versions are sorted together and the last version is carried
forward, so a key with many of both costs their sum, not their product.  Each
key is split by span of time; what a span begins with is handed on from the
spans before it, so a very frequent key is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(instants: DataFrame, versions: DataFrame, key: str, at: str, since: str, span: str = "quarter") -> DataFrame:
    """Each row of ``instants(key, at)`` with the last row of ``versions`` whose
    ``since`` lies before ``at``, as struct ``version``; NULL where there is none.

    ``instants`` must be distinct; both times are timestamps.  Versions that
    began at the same time are told apart by their other columns.
    """
    version = F.struct(since, *[c for c in versions.columns if c not in (key, since)])
    events = versions.select(key, F.col(since).alias("_at"), version.alias("_version")).unionByName(
        instants.select(key, F.col(at).alias("_at")), allowMissingColumns=True
    ).withColumn("_span", F.date_trunc(span, "_at"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    begins = events.groupBy(key, "_span").agg(F.max("_version").alias("_last")).select(
        key, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_first")
    )
    # At one instant the lookup comes first: a version counts only after it began.
    inside = Window.partitionBy(key, "_span").orderBy("_at", F.col("_version").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    carried = events.withColumn("_carried", F.last("_version", ignorenulls=True).over(inside))
    return carried.filter("_version is null").join(begins, [key, "_span"]).select(
        key, F.col("_at").alias(at), F.coalesce("_carried", "_first").alias("version")
    )
