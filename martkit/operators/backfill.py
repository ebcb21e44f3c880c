"""Resumable backfill by period: one committed slice per period after the target's high-water mark.

The slice filter is applied to the model's *input*, before any aggregate, so that every slice
is aggregated on its own. A slice covers ``start + i*p < ts <= start + (i+1)*p`` (and
``ts < stop``): the open lower edge makes resuming from the target's latest timestamp safe, and
each upper edge is computed from the start, so month slices never drift.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import dateadd, datediff
from martkit.operators.storage import replace_table, table_exists, write_table


def period_boundaries(
    spark: SparkSession,
    target: DataFrame | None,
    timestamp_field: str,
    start_date,
    stop_date=None,
    period: str = "week",
) -> DataFrame:
    """One row ``start_timestamp, stop_timestamp, num_periods`` for a backfill.

    ``start_timestamp`` is the target's latest ``timestamp_field`` (or ``start_date`` when the
    target is empty or missing); ``stop_timestamp`` is ``stop_date`` minus one millisecond (now,
    without one); ``num_periods`` is the number of period boundaries between them plus one,
    weeks starting on Sunday.
    """
    start_lit = F.lit(start_date).cast("timestamp_ntz")
    if target is None:
        base = spark.range(1).select(start_lit.alias("start_timestamp"))
    else:
        base = target.agg(F.max(F.col(timestamp_field).cast("timestamp_ntz")).alias("_hwm")).select(
            F.coalesce("_hwm", start_lit).alias("start_timestamp")
        )
    stop = (
        dateadd("millisecond", -1, F.lit(stop_date).cast("timestamp_ntz"))
        if stop_date
        else F.localtimestamp()
    )
    with_stop = base.withColumn("stop_timestamp", stop)
    return with_stop.withColumn(
        "num_periods", datediff("start_timestamp", "stop_timestamp", period) + F.lit(1)
    )


def period_filter(timestamp_field: str, start: dt.datetime, i: int, period: str, stop: dt.datetime) -> Column:
    """Rows of slice ``i``: ``start + i*p < ts <= start + (i+1)*p`` and ``ts < stop``."""
    ts = F.col(timestamp_field).cast("timestamp_ntz")
    lower = dateadd(period, i, F.lit(start))
    upper = dateadd(period, i + 1, F.lit(start))
    return (ts > lower) & (ts <= upper) & (ts < F.lit(stop))


@dataclass
class SliceResult:
    """Outcome of one committed slice."""

    index: int
    lower: dt.datetime
    upper: dt.datetime
    rows_inserted: int


SLICE_COLUMNS = "index int, lower timestamp_ntz, upper timestamp_ntz, rows_inserted bigint"


def insert_by_period(
    spark: SparkSession,
    source: DataFrame,
    model: Callable[[DataFrame], DataFrame],
    target_table: str,
    timestamp_field: str,
    start_date,
    stop_date=None,
    period: str = "week",
    full_refresh: bool = False,
    target_timestamp_field: str | None = None,
    max_slices: int | None = None,
    slices_table: str | None = None,
    slice_column: str | None = None,
) -> list[SliceResult]:
    """Backfill ``target_table`` with ``model(source restricted to one slice)``, slice by slice.

    Each slice is appended and committed on its own; its inserted rows are counted during the
    write itself (an ``Observation``), so a slice costs one job. A rerun resumes after the target's latest ``target_timestamp_field`` (default
    ``timestamp_field``). ``full_refresh`` empties the target first. ``max_slices`` stops after
    that many slices, leaving the rest for a later run. ``slices_table`` names a table to which the slices
    of this run are added when it ends or fails, each with its edges and inserted rows. With ``slice_column``
    each row keeps the start of the slice that inserted it. Rows and their count (``slice_counts``) are then committed
    together and agree wherever a run is killed.
    """
    target_ts = target_timestamp_field or timestamp_field
    if full_refresh and table_exists(spark, target_table):
        replace_table(spark.table(target_table).limit(0), target_table)
    target = spark.table(target_table) if table_exists(spark, target_table) else None
    bounds = period_boundaries(spark, target, target_ts, start_date, stop_date, period).first()
    start, stop, n = bounds["start_timestamp"], bounds["stop_timestamp"], int(bounds["num_periods"])
    edges = (
        spark.range(max(n, 0))
        .select("id", dateadd(period, F.col("id"), F.lit(start)).alias("lo"), dateadd(period, F.col("id") + 1, F.lit(start)).alias("hi"))
        .orderBy("id")
        .collect()
    )
    results: list[SliceResult] = []
    try:
        _insert_slices(spark, edges, source, model, target_table, timestamp_field, start, stop, period, max_slices, results, slice_column)
    finally:
        if slices_table and results:
            rows = spark.createDataFrame([astuple(r) for r in results], SLICE_COLUMNS)
            rows.coalesce(1).write.mode("append").format("parquet").saveAsTable(slices_table)
    return results


def _insert_slices(spark, edges, source, model, target_table, timestamp_field, start, stop, period, max_slices, results, slice_column) -> None:
    for edge in edges:
        if max_slices is not None and len(results) >= max_slices:
            break
        i = int(edge["id"])
        counter = Observation(f"slice_{i}")
        rows = model(source.where(period_filter(timestamp_field, start, i, period, stop)))
        if slice_column:
            rows = rows.withColumn(slice_column, F.lit(edge["lo"]).cast("timestamp_ntz"))
        rows = rows.observe(counter, F.count(F.lit(1)).alias("rows"))
        if not table_exists(spark, target_table):
            write_table(rows, target_table)
        else:
            rows.select(*spark.table(target_table).columns).write.mode("append").insertInto(target_table)
        results.append(SliceResult(i, edge["lo"], edge["hi"], int(counter.get["rows"])))


def slice_counts(table: DataFrame, slice_column: str) -> DataFrame:
    """The rows that each slice inserted, read from the rows themselves; slices without rows are absent."""
    return table.groupBy(slice_column).agg(F.count(F.lit(1)).alias("rows_inserted"))
