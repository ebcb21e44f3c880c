"""Session helpers: a configured local session for tests and tools, and shared storage folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "martkit") -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, which on a cluster is shared storage."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse is set, so that checkpoints
    always land on storage every executor sees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured.rstrip("/") if configured else f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_database(spark: SparkSession, prefix: str = "martkit") -> str:
    """Create a fresh database for one run's stored tables and return its name.

    Each run gets its own folder under the warehouse, so tables left by earlier runs never
    collide with the new ones and nothing needs deleting.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{warehouse_root(spark)}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder, free of its lineage.

    Later steps read the files, so a lost executor costs only its own tasks. The files stay until the
    folder is cleaned, like Spark's own checkpoints.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
