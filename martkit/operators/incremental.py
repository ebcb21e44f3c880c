"""One entry point for keeping a stored table up to date: rebuild, merge or delete and insert.

The way is chosen by the state of the catalog: a missing target, a view in its place or a full refresh
means a rebuild; otherwise the batch is reconciled with the stored schema and loaded by the configured
strategy. Whatever the way, managed columns get defaults and identity values for inserted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.loads import (
    ManagedColumn,
    _keys,
    add_managed_columns,
    assign_identity,
    delete_insert,
    drop_managed_columns,
    evolve_schema,
    merge_upsert,
)
from martkit.operators.storage import described, replace_table, replace_view, table_exists

STRATEGIES = ("merge", "delete+insert")


def with_managed(
    rows: DataFrame, managed: list[ManagedColumn], order_by: list[str], after: int = 0
) -> DataFrame:
    """``rows`` as they are inserted: with defaults, and identity values after ``after`` in ``order_by`` order."""
    out = add_managed_columns(rows, managed)
    for m in managed:
        if m.identity:
            out = assign_identity(out, m.name, order_by, after).withColumn(m.name, F.col(m.name).cast(m.data_type))
    return out.select(*rows.columns, *[m.name for m in managed])


def _largest_identity(target: DataFrame, managed: list[ManagedColumn]) -> int:
    names = [m.name for m in managed if m.identity and m.name in target.columns]
    return (target.agg(F.max(names[0])).first()[0] or 0) if names else 0


def incremental_load(
    source: DataFrame,
    table: str,
    unique_key: str | list[str] | None,
    strategy: str = "merge",
    on_schema_change: str = "ignore",
    full_refresh: bool = False,
    managed: list[ManagedColumn] | None = None,
    null_safe: bool = False,
    cluster_by: list[str] | None = None,
    descriptions: dict[str, str] | None = None,
) -> DataFrame:
    """Bring ``table`` up to date with ``source`` and return it.

    ``merge`` updates rows whose key is in the source if a value changed, and inserts the others (see
    ``merge_upsert``); ``delete+insert`` replaces all rows of a key by the source's. Without a key both append.
    An unknown strategy or schema mode raises ``ValueError`` before any data is read. Stored types too narrow for
    the source are widened; new source columns are added with ``append_new_columns`` and left out with
    ``ignore``. Identity values run from 1 after a rebuild, and otherwise go on after the largest one; rows that
    stay keep theirs. ``source`` may read ``table``: the next state is complete before it replaces the old one.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}: expected one of {', '.join(STRATEGIES)}")
    if on_schema_change not in ("ignore", "append_new_columns"):
        raise ValueError("on_schema_change must be 'ignore' or 'append_new_columns'")
    spark: SparkSession = source.sparkSession
    managed, keys = managed or [], _keys(unique_key)
    order_by = keys or source.columns
    exists = table_exists(spark, table)
    view = exists and spark.catalog.getTable(table).tableType == "VIEW"
    if full_refresh or view or not exists:
        rebuilt = with_managed(source, managed, order_by)
        if view:
            return replace_view(described(rebuilt, descriptions), table, cluster_by)
        return replace_table(described(rebuilt, descriptions), table, cluster_by=cluster_by)

    target = spark.table(table)
    stored_managed = [m for m in managed if m.name in target.columns]
    business, batch = evolve_schema(drop_managed_columns(target, stored_managed), source, on_schema_change)
    aligned = target.select(
        *[F.col(c).cast(t).alias(c) if c in target.columns else F.lit(None).cast(t).alias(c) for c, t in business.dtypes],
        *[m.name for m in stored_managed],
        *[F.lit(None).cast(m.data_type).alias(m.name) for m in managed if m not in stored_managed],
    )
    after = _largest_identity(target, managed)
    if strategy == "merge" and keys:
        updated = [c for c in batch.columns if c in source.columns and c not in keys]
        state = merge_upsert(
            aligned, batch, keys, updated, null_safe, managed=managed, identity_order=order_by, identity_after=after
        )
    else:
        inserted = with_managed(batch, managed, order_by, after)
        state = delete_insert(aligned, inserted, keys)
    return replace_table(described(state, descriptions), table, cluster_by=cluster_by)
