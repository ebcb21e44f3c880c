"""Generated tables: integer series and calendars, built with ``spark.range`` (no arrays)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import dateadd, datediff


def generate_series(spark: SparkSession, upper_bound: int, column: str = "generated_number") -> DataFrame:
    """``1..upper_bound`` in one bigint column; a bound below 1 is an error."""
    if upper_bound is None or int(upper_bound) <= 0:
        raise ValueError("generate_series needs an upper bound of at least 1")
    return spark.range(1, int(upper_bound) + 1).select(F.col("id").alias(column))


def date_spine(spark: SparkSession, datepart: str, start_date, end_date, column: str | None = None) -> DataFrame:
    """``start + i`` parts for ``i`` in ``0..n-1``, ``n`` = boundaries from start to end (end excluded).

    Dates in, dates out for day and larger parts; timestamps for smaller parts.
    """
    column = column or f"date_{datepart.lower()}"
    bounds = spark.range(1).select(
        datediff(F.lit(start_date), F.lit(end_date), datepart).alias("n")
    ).first()
    n = bounds["n"]
    if n is None or n <= 0:
        raise ValueError("date_spine needs an end after the start")
    value = dateadd(datepart, F.col("id"), F.lit(start_date))
    if datepart.lower() in ("day", "week", "month", "quarter", "year"):
        value = value.cast("date")
    return spark.range(n).select(value.alias(column))
