"""Bronze: each delivered row kept unchanged as one semi-structured value."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.schemas import FILE_COLUMN
from larder.sources.stage import business_columns


def variant_pack(cols: Sequence[str]) -> Column:
    """Pack the named columns of a row into one variant object.

    Each field keeps its name (case-sensitive), its value and its type.
    """
    return F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in cols]))


def file_lineage(file_column: str = FILE_COLUMN) -> Column:
    """The stage-relative path of the file each row arrived in."""
    return F.col(file_column)


def load_timestamp(run_ts: datetime | str | None = None) -> Column:
    """The load time: a fixed run time when given, else the session-local clock."""
    if run_ts is None:
        return F.localtimestamp()
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def pack_group(group: DataFrame, run_ts=None, keep: Sequence[str] = ()) -> DataFrame:
    """One file group as bronze rows: ``raw``, ``filename``, ``created_at``.

    ``keep`` names delivered columns to carry along beside the bronze ones.
    """
    return group.select(
        variant_pack(business_columns(group)).alias("raw"),
        file_lineage().alias("filename"),
        load_timestamp(run_ts).alias("created_at"),
        *[F.col(c) for c in keep],
    )


def land(groups: Sequence[DataFrame], run_ts=None, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze rows of an entity: every row of every file group, types kept.

    Groups are packed one by one, so clashing column types never meet in a
    schema; the packed rows share one schema and are simply unioned.
    """
    packed = [pack_group(g, run_ts, keep) for g in groups]
    out = packed[0]
    for p in packed[1:]:
        out = out.unionByName(p)
    return out
