"""Reading the shop's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the Parquet tables in ``folder``, sorted; the folder may be on any storage that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in files]
    return sorted(n.removesuffix(".parquet") for n in names if n.endswith(".parquet"))
