"""A filter of fixed size for sets of hashes.

Tasks that look for rare things in much text need to know roughly what to
look for.  The filter says for each 64-bit hash whether it may belong to the
set.  It holds a million bytes however large the set is; a fuller filter only
lets more through to the exact join behind it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23
PAGE_BITS = 15  # a bitmap of Spark holds 2**15 places


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The packed bits of the upper ``BITS`` bits of the hashes in ``column``."""
    place = F.shiftrightunsigned(F.col(column), 64 - BITS)
    pages = (
        hashes.groupBy(F.shiftright(place, PAGE_BITS).alias("page"))
        .agg(F.bitmap_construct_agg(place.bitwiseAND((1 << PAGE_BITS) - 1)).alias("bits"))
        .collect()
    )
    out = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for p in pages:
        at = p["page"] * (1 << PAGE_BITS) // 8
        out[at : at + len(p["bits"])] = np.frombuffer(bytes(p["bits"]), np.uint8)
    return out


def may_hold(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITS)
    return (filter_[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
