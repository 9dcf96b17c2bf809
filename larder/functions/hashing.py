"""Change-detection hash of a dimension row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEPARATOR = "|"


def number_text(c: Column) -> Column:
    """A double as its shortest round-trip text (18.0, 12.85, 1.0E7)."""
    return c.cast("string")


def delimited_concat(cols: Sequence[Column], sep: str = HASH_SEPARATOR) -> Column:
    """Join values with ``sep``, a NULL entering as empty text so positions hold.

    A separator inside a value is not escaped.
    """
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def hash_diff(cols: Sequence[Column]) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of ``delimited_concat(cols)``."""
    return F.md5(delimited_concat(cols))
