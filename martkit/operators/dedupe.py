"""Keeping one row per key.

Feeds deliver the same record several times. The latest delivery of each key is picked with a
grouped ``max`` over a struct that leads with the ordering column: the aggregate is partial
(combined map-side before the shuffle), so a key delivered a million times costs one row per
task in the exchange, and ties break on the remaining columns, which keeps the choice
repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col`` (columns keep their order)."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    picked = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]]).select(*df.columns)


def latest_with_history(df: DataFrame, keys: list[str], order_col: str, count_name: str, first_name: str) -> DataFrame:
    """``latest_by_key`` plus the number of distinct ``order_col`` values and the smallest one."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest"),
        F.count_distinct(order_col).cast("int").alias(count_name),
        F.min(order_col).alias(first_name),
    )
    return grouped.select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]], count_name, first_name
    ).select(*df.columns, count_name, first_name)
