"""Loads into partitioned tables that rewrite only the partitions they change.

The strategies of ``operators.loads`` work out a table's next state. Applied to the partitions that a batch
touches, they give the next state of these partitions alone, which then replace the stored ones. Files of all other
partitions stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.loads import _keys
from martkit.operators.storage import overwrite_partitions
from martkit.session import stored


def _within(partition: str, values: list) -> Column:
    return F.col(partition).isin([v for v in values if v is not None]) | (F.lit(None in values) & F.col(partition).isNull())


def partitions_of(rows: DataFrame, partition: str) -> list:
    """The partitions that ``rows`` lie in; at most as many as the table has, or will have."""
    return [r[0] for r in rows.select(partition).distinct().collect()]


def partitions_with_keys(table: DataFrame, batch: DataFrame, unique_key: str | list[str], partition: str) -> list:
    """The partitions that hold a key of the batch, or that its rows belong to."""
    keys = _keys(unique_key)
    held = table.select(partition, *keys).join(batch.select(*keys), keys, "left_semi")
    return partitions_of(held.select(partition).union(batch.select(partition)), partition)


def update_partitions(
    spark: SparkSession, table: str, partition: str, values: list, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace the partitions ``values`` of ``table`` by ``step`` of their rows; returns the table.

    ``step`` may add rows to these partitions only. Its result is complete before any partition is replaced, so a
    stopped run can be repeated. Partitions left without rows are dropped.
    """
    target = spark.table(table)
    state = stored(step(target.where(_within(partition, values))).select(*target.columns))
    filled = partitions_of(state, partition)
    if stray := set(filled) - set(values):
        raise ValueError(f"rows for partitions that are not being replaced: {sorted(map(str, stray))[:5]}")
    overwrite_partitions(state.hint("rebalance", partition), table)  # splits large partitions between tasks
    for value in set(values) - set(filled):
        literal = "null" if value is None else f"'{value}'"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition} = {literal})")
    spark.catalog.refreshTable(table)
    return spark.table(table)
