"""Joining large tables with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SENT = 2_000_000  # rows; at some 50 to 100 bytes each, up to 200 MB on every executor


def sent_if_small(df: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """``df``, to be sent to every executor in a join if it has at most ``most`` rows.

    With more rows Spark shuffles both sides instead. ``df`` is counted, so it should be a stored table.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
