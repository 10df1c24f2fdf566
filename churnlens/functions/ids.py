"""Deterministic surrogate keys.

Ids never come from ``monotonically_increasing_id`` or a global row number, which change
with partitioning and retries. They are derived from the natural key instead, so a rerun
gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def hashed_id(*cols: Column | str) -> Column:
    """A positive 60-bit id from the md5 of the natural key.

    The key parts are joined with a separator that cannot appear in ordinary text;
    NULL parts read as the empty string.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    digest = F.md5(F.concat_ws("\u0001", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def position_id(partition: Column | str, offset: Column | str) -> Column:
    """Unique id of a topic message: partition in the high bits, offset in the low 40."""
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.shiftleft(p.cast("long"), 40) + o.cast("long")
