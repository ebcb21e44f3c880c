"""Stopped table replacements, nested step attempts, resumed run logs and long store lists."""

from __future__ import annotations

import math

import pytest

from martkit.operators import history
from martkit.operators.storage import replace_table, table_exists, write_table
from martkit.plans.geo import nearest_store
from martkit.session import run_database


@pytest.mark.parametrize("stop_at", [0, 1, 2])
def test_replacement_stopped_at_any_step_loses_nothing(spark, stop_at):
    table = f"{run_database(spark, 'stop')}.t"
    write_table(spark.range(3), table)
    write_table(spark.range(5), f"{table}__next")
    steps = [f"ALTER TABLE {table} RENAME TO {table}__old", f"ALTER TABLE {table}__next RENAME TO {table}"]
    for step in steps[:stop_at]:
        spark.sql(step)
    assert table_exists(spark, table)
    assert spark.table(table).count() == (3 if stop_at == 0 else 5)
    assert replace_table(spark.table(table).limit(2), table).count() == 2


def _events(spark, events):
    rows = [
        (k, "run", None, "u", "s", event, f"2020-01-01 00:00:{k:02d}", status, None)
        for k, (event, status) in enumerate(events)
    ]
    df = spark.createDataFrame(rows, history.RunLog.SCHEMA.replace("timestamp_ntz", "string"))
    return df.withColumn("ts", df["ts"].cast("timestamp_ntz"))


def test_exits_close_the_latest_open_version(spark):
    events = [("exit", "success"), ("entry", "entry"), ("entry", "entry"), ("exit", "error"), ("exit", "success"), ("exit", "error"), ("entry", "entry")]
    got = {r.version_id: (r.status, r.step_end and r.step_end.second) for r in history.step_attempts(_events(spark, events)).collect()}
    assert got == {1: ("success", 4), 2: ("error", 3), 3: ("entry", None)}


def test_circular_restarts_are_an_error(spark):
    rows = [(1, "a", "b"), (2, "b", "a"), (3, "c", None)]
    with pytest.raises(ValueError, match="circle"):
        history.resolve_runs(spark.createDataFrame(rows, "event_id bigint, invoke_id string, restart_id string"))


def test_resumed_logs_never_repeat_event_ids(spark):
    table = f"{run_database(spark, 'log')}.run_events"
    for _ in range(2):
        log = history.RunLog(spark, table, "u")
        log.end_run(log.start_run(), "success")
    assert spark.table(table).select("event_id").distinct().count() == 4


def test_nearest_of_three_thousand_stores(spark):
    stores = [(k, -88.0 + (k * 37 % 176), -180.0 + k * 0.1199) for k in range(3000)]
    views = [(k, 7.3 * k - 85, 15.1 * k - 179.5) for k in range(24)] + [(99, 10.0, 179.99)]
    got = nearest_store(
        spark.createDataFrame(views, "view_id bigint, lat double, lon double"),
        spark.createDataFrame(stores, "store_id bigint, lat double, lon double"),
    )

    def point(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)

    want = {v: min(stores, key=lambda s: math.dist(point(s[1], s[2]), point(lat, lon)))[0] for v, lat, lon in views}
    assert {r.view_id: r.store_id for r in got.collect()} == want


def test_partitioned_table_is_replaced_whole(spark):
    table = f"{run_database(spark, 'test')}.t"
    for rows in ([(1, "x"), (2, "y")], [(3, "x"), (4, None)], [(5, "x")]):
        got = replace_table(spark.createDataFrame(rows, "k int, part string"), table, partition_by=["part"])
        assert sorted(map(tuple, got.collect())) == rows
