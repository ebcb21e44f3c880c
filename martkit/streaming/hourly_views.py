"""Hourly page-view counts from the page-view feed read as a stream.

Hits are counted in one-hour windows of ``viewed_at``. The watermark trails the latest
``viewed_at`` by 30 days plus the window, so hits up to 30 days late still count, and state
for older hours is dropped. Repeats of a ``view_id`` are removed within the watermark. Each
micro-batch adds its updated windows to a version table, so it writes as much as it changed. Counts of
an hour only grow, so readers take the greatest; a replayed batch writes the same counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.streaming.sources import file_stream
from martkit.streaming.versions import add_versions, create_versions

PAGE_VIEW_SCHEMA = (
    "view_id bigint, customer_id bigint, viewed_at timestamp_ntz, received_at timestamp_ntz, "
    "url string, referrer string, lat double, lon double"
)
HOURLY_VIEWS_SCHEMA = "hour_start timestamp_ntz, views bigint"


def hourly_counts(views: DataFrame, lateness: str = "30 days 1 hour") -> DataFrame:
    """Streaming aggregate ``hour_start, views`` over distinct ``view_id`` per hour."""
    timed = views.withColumn("_t", F.col("viewed_at").cast("timestamp"))
    deduped = timed.withWatermark("_t", lateness).dropDuplicatesWithinWatermark(["view_id"])
    return deduped.groupBy(F.window("_t", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("views")).select(
        F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "views"
    )


def start_hourly_views(
    spark: SparkSession,
    source_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the stream from Parquet files at ``source_path``; returns the query.

    ``table`` is a view of each hour's count; its versions are in ``<table>_versions``.
    """
    create_versions(spark, table, HOURLY_VIEWS_SCHEMA, ["hour_start"], "views")
    reader = file_stream(spark, source_path, PAGE_VIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = hourly_counts(reader.load())
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(add_versions(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
