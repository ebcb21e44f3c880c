"""Tables that grow by new versions of changed rows instead of being rewritten.

A version table is partitioned by the period whose run wrote the rows. A run adds one partition with the rows
that are new or changed, so it writes as much as changed, not as much as is stored. Running a period again
replaces its own partition. Readers take the latest version of each key; compaction drops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.partitions import partitions_of, update_partitions
from martkit.operators.storage import overwrite_partitions, table_exists, write_table


def changed_versions(states: DataFrame, key: list[str], period: str, values: list[str]) -> DataFrame:
    """The rows of ``states`` (one for each key and period) that differ from the key's row before; NULL equals NULL."""
    before = F.lag(F.struct(*values)).over(Window.partitionBy(*key).orderBy(period))
    return states.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*values))).drop("_before")


def latest_versions(versions: DataFrame, key: list[str], period: str) -> DataFrame:
    """The latest version of each key."""
    values = [c for c in versions.columns if c not in key]
    last = versions.groupBy(*key).agg(F.max_by(F.struct(*values), period).alias("_last"))
    return last.select(*key, "_last.*").select(*versions.columns)


def put_periods(rows: DataFrame, table: str, period: str, cluster_by: list[str] | None = None) -> None:
    """Write each period of ``rows`` as its own partition of ``table``; partitions of other periods stay as they are.

    Large periods are split between tasks, and files are sorted by ``cluster_by``. Columns that the table lacks are
    added to it, NULL in its older rows; columns that ``rows`` lack are NULL in the new ones.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c != period]
    if exists := table_exists(spark, table):
        have = spark.table(table).schema
        if added := [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in have.names]:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
            spark.catalog.refreshTable(table)
        rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in have if f.name not in rows.columns})
        columns = [c for c in spark.table(table).columns if c != period]
    dealt = rows.select(*columns, period).hint("rebalance", period).sortWithinPartitions(period, *cluster_by or [])
    if exists:
        overwrite_partitions(dealt, table)
    else:
        write_table(dealt, table, partition_by=[period])
        if cluster_by:
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('clustering_key' = '{','.join(cluster_by)}')")


def compact(spark: SparkSession, table: str, key: list[str], period: str, latest_by: str | None = None) -> DataFrame:
    """Drop all but the latest version of each key; what readers of the latest versions see stays the same.

    The latest version is that with the greatest ``latest_by``, by default the period. Only partitions that hold
    superseded versions are rewritten.
    """
    order = latest_by or period
    versions = spark.table(table)
    last = versions.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.max(order).alias("_last"))
    same = F.col(order).eqNullSafe(F.col("_last"))
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    superseded = partitions_of(versions.join(last, same, "left_anti"), period)
    return update_partitions(spark, table, period, superseded, lambda rows: rows.join(last, same, "left_semi"))
