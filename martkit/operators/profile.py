"""Column profiles: row, null, blank and exact distinct counts of every column in one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

_LONG = 64  # bytes; longer values are counted by their digest


def _value(column: Column, kind) -> Column:
    """The value as text, equal exactly for equal values."""
    if isinstance(kind, (DoubleType, FloatType)):
        column = column + F.lit(0.0).cast(kind)  # -0.0 becomes 0.0
    text = column.cast("string")
    return F.when(F.octet_length(text) > _LONG, F.sha2(text, 256)).otherwise(text)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row for each column: ``table_name, column_name, row_count, null_count, blank_count, distinct_count``.

    Each row becomes one (column, value) pair for each column. Pairs are counted, then values; so a value that most
    rows share is combined before the shuffle. Blank means empty or only spaces and tabs, and is NULL for columns
    that aren't text. An empty table has its columns, with zeros. Columns must be of types that cast to text.
    """
    fields = df.schema.fields
    pairs = []
    for k, f in enumerate(fields):
        value = F.col(f"`{f.name}`")
        blank = F.coalesce(F.rlike(value, F.lit(r"\A[ \t]*\z")), F.lit(False)) if isinstance(f.dataType, StringType) else F.lit(False)
        pairs.append(F.struct(F.lit(k).alias("at"), _value(value, f.dataType).alias("value"), blank.alias("blank")))
    values = df.select(F.inline(F.array(*pairs))).groupBy("at", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("at").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    names = [(k, f.name, isinstance(f.dataType, StringType)) for k, f in enumerate(fields)]
    every = df.sparkSession.createDataFrame(names, "at int, column_name string, is_text boolean")
    count = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return every.join(counts, "at", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        count("row_count").alias("row_count"),
        count("null_count").alias("null_count"),
        F.when(F.col("is_text"), count("blank_count")).alias("blank_count"),
        count("distinct_count").alias("distinct_count"),
    )
