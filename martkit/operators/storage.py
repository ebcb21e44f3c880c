"""Storing results as catalog tables: full rebuilds, clustered writes and in-place replacement.

Plain Parquet tables cannot be overwritten while they are being read, so a table is replaced by
writing the next state to a staging table, dropping the old table and renaming the staging table
into its place. Readers must re-read the table by name afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def clustered(df: DataFrame, cluster_by: list[str], num_files: int | None = None) -> DataFrame:
    """Lay ``df`` out for skipping on ``cluster_by``: range-partitioned files, each sorted.

    Each output file covers one key range, so Parquet min/max statistics let a later filter on
    the key skip unrelated files; NULL keys sort last.
    """
    keys = [F.col(c).asc_nulls_last() for c in cluster_by]
    if num_files is None:
        return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return df.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)


def create_schema(spark: SparkSession, name: str) -> None:
    """``CREATE SCHEMA IF NOT EXISTS``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}")


def described(df: DataFrame, descriptions: dict[str, str] | None) -> DataFrame:
    """``df`` with a description on some columns, which tables written from it keep as column comments."""
    known = descriptions or {}
    if missing := [c for c in known if c not in df.columns]:
        raise ValueError(f"described columns are missing: {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`").alias(c, metadata={"comment": known[c]}) if c in known else f"`{c}`" for c in df.columns])


def column_descriptions(spark: SparkSession, table: str) -> dict[str, str]:
    """The stored description of each column that has one."""
    return {c.name: c.description for c in spark.catalog.listColumns(table) if c.description}


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "overwrite",
    cluster_by: list[str] | None = None,
    partition_by: list[str] | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Write ``df`` as catalog table ``table`` and return the stored table.

    ``cluster_by`` writes rows range-partitioned and sorted on those columns and records the
    key as table property ``clustering_key``.
    """
    spark = _spark(df)
    data = clustered(df, cluster_by) if cluster_by else df
    writer = data.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    if cluster_by:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('clustering_key' = '{','.join(cluster_by)}')")
    if comment:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '{comment}')")
    return spark.table(table)


def replace_table(
    df: DataFrame,
    table: str,
    cluster_by: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace ``table`` by ``df``, which may read ``table`` itself; returns the new table.

    The next state is written to ``<table>__next``; then the old table becomes ``<table>__old``, the
    next one takes its name, and the old one is dropped. ``recover_table`` finishes a replacement
    that was stopped at any of these steps.
    """
    spark = _spark(df)
    staging, old = f"{table}__next", f"{table}__old"
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    write_table(df, staging, "overwrite", cluster_by=cluster_by, partition_by=partition_by)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
        if any(c.isPartition for c in spark.catalog.listColumns(old)):
            # A renamed table's partitions still name their former folders, which the next table takes over.
            spark.sql(f"MSCK REPAIR TABLE {old} SYNC PARTITIONS")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
    spark.sql(f"DROP TABLE IF EXISTS {old}")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_view(df: DataFrame, view: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Put a table with the rows of ``df``, which may read the view, in the place of a view."""
    spark, staging = _spark(df), f"{view}__next"
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    write_table(df, staging, cluster_by=cluster_by)
    spark.sql(f"DROP VIEW {view}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {view}")
    return spark.table(view)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for; all others keep their files."""
    spark, mode = _spark(df), "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)
    spark.catalog.refreshTable(table)


def recover_table(spark: SparkSession, table: str) -> None:
    """Finish a replacement of ``table`` that was stopped midway.

    The old table is only renamed once the next one is complete, so if ``table`` is missing and both
    others exist, the next one takes its place.
    """
    staging, old = f"{table}__next", f"{table}__old"
    if not spark.catalog.tableExists(old):
        return
    if not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {staging if spark.catalog.tableExists(staging) else old} RENAME TO {table}")
    spark.sql(f"DROP TABLE IF EXISTS {old}")


def table_exists(spark: SparkSession, table: str) -> bool:
    """True if ``table`` is a table or view in the catalog, after any stopped replacement is finished."""
    recover_table(spark, table)
    return spark.catalog.tableExists(table)


def clustering_key(spark: SparkSession, table: str) -> list[str]:
    """The clustering key recorded by ``write_table``, or ``[]``."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    value = props.get("clustering_key", "")
    return [c for c in value.split(",") if c]
