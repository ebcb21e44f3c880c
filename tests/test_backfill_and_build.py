"""Backfill slices, stop and resume; the nightly build failing at a step and resuming."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators.backfill import insert_by_period, period_boundaries, slice_counts
from martkit.operators import history
from martkit.plans import nightly
from martkit.plans.loads import daily_order_totals
from martkit.session import run_database


def _orders(spark):
    rows = [(dt.date(2018, 1, 1) + dt.timedelta(days=3 * i), 1.0 * i) for i in range(60)]
    rows.append((dt.date(2017, 12, 31), 5.0))
    return spark.createDataFrame(rows, "order_date date, amount double")


def test_period_boundaries_weeks_from_sunday(spark):
    r = period_boundaries(spark, None, "order_date", "2017-12-31", "2018-01-14", "week").first()
    assert r["start_timestamp"] == dt.datetime(2017, 12, 31)
    assert r["stop_timestamp"] == dt.datetime(2018, 1, 13, 23, 59, 59, 999000)
    assert r["num_periods"] == 2


def test_backfill_stop_resume_and_refresh(spark):
    db = run_database(spark, "test")
    table = f"{db}.daily"
    src = _orders(spark)
    first = insert_by_period(spark, src, daily_order_totals, table, "order_date", "2017-12-31", "2018-07-01", "week", max_slices=4, slices_table=f"{db}.slices")
    assert spark.table(f"{db}.slices").count() == 4
    assert len(first) == 4 and sum(s.rows_inserted for s in first) == spark.table(table).count()
    rest = insert_by_period(spark, src, daily_order_totals, table, "order_date", "2017-12-31", "2018-07-01", "week")
    assert rest and rest[0].lower >= first[-1].lower
    full = daily_order_totals(src.where((F.col("order_date") > "2017-12-31") & (F.col("order_date") < "2018-07-01")))
    got = sorted(tuple(r) for r in spark.table(table).collect())
    assert got == sorted(tuple(r) for r in full.collect())
    assert spark.table(table).groupBy("order_date").count().where("count > 1").count() == 0
    insert_by_period(spark, src, daily_order_totals, table, "order_date", "2017-12-31", "2018-02-01", "week", full_refresh=True)
    assert spark.table(table).agg(F.max("order_date")).first()[0] < dt.date(2018, 2, 1)


def test_rows_and_slice_counts_agree_after_a_kill(spark):
    table, src = f"{run_database(spark, 'test')}.daily", _orders(spark)
    span = ("order_date", "2017-12-31", "2018-04-01", "week")
    calls = []

    def dies_in_the_third_slice(rows):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return daily_order_totals(rows)

    with pytest.raises(KeyboardInterrupt):
        insert_by_period(spark, src, dies_in_the_third_slice, table, *span, slice_column="slice")
    for _ in range(2):
        stored = spark.table(table)
        counts = {r["slice"]: r["rows_inserted"] for r in slice_counts(stored, "slice").collect()}
        assert sum(counts.values()) == stored.count()
        assert all(lo < dt.datetime.combine(r["order_date"], dt.time()) <= lo + dt.timedelta(7) for r in stored.collect() for lo in [r["slice"]])
        results = insert_by_period(spark, src, daily_order_totals, table, *span, slice_column="slice")
    assert sum(r.rows_inserted for r in results) == 0 and len(counts) > 2


def test_nightly_build_resumes_from_failed_step(spark, small_dir):
    db = run_database(spark, "test")
    with pytest.raises(RuntimeError):
        nightly.build(spark, small_dir, db, fail_at="model.shop.customers")
    events = spark.table(f"{db}.run_events")
    stopped = events.select("invoke_id").first()[0]
    assert not spark.catalog.tableExists(f"{db}.customers")
    nightly.build(spark, small_dir, db, restart_of=stopped)
    events = spark.table(f"{db}.run_events")
    resumed = {r["step_id"] for r in events.where(F.col("restart_id") == stopped).collect() if r["step_id"]}
    assert "model.shop.stg_orders" not in resumed and "model.shop.customers" in resumed
    heads = history.run_headers(events).collect()
    assert len(heads) == 1 and heads[0]["status"] == "success"
    report = spark.table(f"{db}.quality_report")
    assert report.count() == 20
