"""Streaming jobs over files written by the test, stopped and restarted on one checkpoint."""

from __future__ import annotations

import datetime as dt
import tempfile
from martkit.session import checkpoint_root, run_database
from martkit.streaming.hourly_views import start_hourly_views

ORDERS = "id bigint, user_id bigint, order_date date, status string, _loaded_at timestamp_ntz"


def _order_batches():
    d = dt.date(2020, 1, 1)
    t = dt.datetime(2020, 1, 1)
    first = [(1, 10, d, "placed", t), (2, 11, d, "placed", t), (2, 11, d, "placed", t)]
    second = [(1, 10, d, "shipped", t + dt.timedelta(days=1)), (3, None, None, None, t)]
    third = [(1, 10, d, "placed", t), (2, 11, d, "completed", t + dt.timedelta(days=2))]
    return [first, second, third]


VIEWS = (
    "view_id bigint, customer_id bigint, viewed_at timestamp_ntz, received_at timestamp_ntz, "
    "url string, referrer string, lat double, lon double"
)


def test_hourly_views_late_and_repeated_hits(spark):
    folder = tempfile.mkdtemp(prefix="views-stream-")
    db = run_database(spark, "test")
    table, ckpt = f"{db}.hourly", f"{checkpoint_root(spark)}/{db}/hourly"
    h = dt.datetime(2020, 3, 1, 10)
    first = [(1, None, h, h, "u", None, None, None), (2, None, h + dt.timedelta(minutes=5), h, "u", None, None, None)]
    later = [
        (3, None, h + dt.timedelta(days=20), h + dt.timedelta(days=20), "u", None, None, None),
        (1, None, h, h + dt.timedelta(days=20), "u", None, None, None),
        (4, None, h + dt.timedelta(minutes=30), h + dt.timedelta(days=20), "u", None, None, None),
    ]
    spark.createDataFrame(first, VIEWS).coalesce(1).write.parquet(f"{folder}/p0")
    start_hourly_views(spark, f"{folder}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame(later, VIEWS).coalesce(1).write.parquet(f"{folder}/p1")
    start_hourly_views(spark, f"{folder}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r["hour_start"]: r["views"] for r in spark.table(table).collect()}
    assert got == {h: 3, h + dt.timedelta(days=20): 1}
