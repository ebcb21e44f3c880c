"""Run history from a made-up event log with retries, a stop and a chain of restarts."""

from __future__ import annotations

import datetime as dt

from martkit.operators import history
from martkit.plans import history as plans
from martkit.session import run_database

SCHEMA = (
    "event_id bigint, invoke_id string, restart_id string, user_id string, step_id string, "
    "event string, ts timestamp_ntz, status string, metadata string"
)


def _t(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, minute)


def _events(spark):
    # made-up build runs for the test
    rows = [
        (1, "a", None, "ann", None, "run_start", _t(0), "started", "{}"),
        (2, "a", None, "ann", "m1", "entry", _t(1), "entry", None),
        (3, "a", None, "ann", "m1", "exit", _t(1), "success", "ok"),
        (4, "a", None, "ann", "m2", "entry", _t(2), "entry", None),
        (5, "a", None, "ann", "m2", "exit", _t(3), "error", "boom"),
        (6, "a", None, "ann", "m2", "entry", _t(4), "entry", None),
        (7, "a", None, "ann", "m2", "exit", _t(5), "success", "ok"),
        (8, "a", None, "ann", None, "run_end", _t(6), "success", "[]"),
        (8, "a", None, "ann", None, "run_end", _t(6), "success", "[]"),
        (20, "b1", None, "bob", None, "run_start", _t(10), "started", "{}"),
        (21, "b1", None, "bob", "m1", "entry", _t(11), "entry", None),
        (22, "b2", "b1", "bob", None, "run_start", _t(20), "started", "{}"),
        (23, "b2", "b1", "bob", "m1", "entry", _t(21), "entry", None),
        (24, "b2", "b1", "bob", "m1", "exit", _t(22), "success", "ok"),
        (25, "b3", "b2", "bob", None, "run_start", _t(30), "started", "{}"),
        (26, "b3", "b2", "bob", "m2", "exit", _t(31), "success", "orphan exit"),
        (27, "b3", "b2", "bob", "m2", "entry", _t(32), "entry", None),
        (28, "b3", "b2", "bob", None, "run_end", _t(33), "error", "[]"),
        (40, "c", None, "cy", None, "run_start", _t(40), "started", "{}"),
        (41, "c", None, "cy", "m1", "entry", _t(41), "entry", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_step_attempts_number_retries_and_restarts(spark):
    att = {(r["invoke_id"], r["step_id"], r["version_id"]): r for r in history.step_attempts(_events(spark)).collect()}
    assert set(att) == {("a", "m1", 1), ("a", "m2", 1), ("a", "m2", 2), ("b1", "m1", 1), ("b1", "m1", 2), ("b1", "m2", 1), ("c", "m1", 1)}
    assert att[("a", "m2", 1)]["status"] == "error" and att[("a", "m2", 2)]["status"] == "success"
    assert att[("b1", "m1", 1)]["status"] == "entry" and att[("b1", "m1", 1)]["step_end"] is None
    assert att[("b1", "m1", 2)]["step_end"] == _t(22)
    assert att[("b1", "m2", 1)]["status"] == "entry"
    assert att[("a", "m1", 1)]["step_end"] == _t(1)


def test_run_headers_and_closeout(spark):
    events = _events(spark)
    heads = {r["invoke_id"]: r for r in history.run_headers(events).collect()}
    assert set(heads) == {"a", "b1", "c"}
    assert heads["a"]["status"] == "success" and heads["a"]["run_end"] == _t(6)
    assert heads["b1"]["status"] == "fail" and heads["b1"]["run_end"] == _t(33)
    assert heads["c"]["status"] == "started" and heads["c"]["run_end"] is None
    assert sorted(r["run_id"] for r in heads.values()) == [1, 2, 3] and heads["a"]["run_id"] == 1
    close = {(r["invoke_id"], r["step_id"]): r for r in history.run_closeout(history.step_attempts(events)).collect()}
    assert close[("a", "m2")]["attempts"] == 2 and close[("a", "m2")]["final_status"] == "success"
    assert close[("b1", "m1")]["final_version"] == 2 and close[("b1", "m2")]["run_failed"] is True
    assert close[("a", "m1")]["run_failed"] is False


def test_entries_without_a_step_id_are_a_step(spark):
    # made-up events: the last attempt of the step without an id fails
    rows = [
        (1, "a", None, "ann", None, "run_start", _t(0), "started", "{}"),
        (2, "a", None, "ann", None, "entry", _t(1), "entry", None),
        (3, "a", None, "ann", None, "exit", _t(2), "error", "boom"),
        (4, "a", None, "ann", "m1", "entry", _t(1), "entry", None),
        (5, "a", None, "ann", "m1", "exit", _t(4), "success", None),
        (6, "a", None, "ann", None, "run_end", _t(6), "success", "[]"),
    ]
    events = spark.createDataFrame(rows, SCHEMA)
    assert {(r["step_id"], r["status"]) for r in history.step_attempts(events).collect()} == {(None, "error"), ("m1", "success")}
    assert history.run_headers(events).first()["status"] == "fail"
    log = run_database(spark, "test")
    header, details, resolved = f"{log}.header", f"{log}.details", history.with_runs(events)
    plans.open_run_log(resolved, header, details)
    assert {(r["status"], r["step_end"]) for r in spark.table(details).collect()} == {("entry", None)}
    assert [(r["status"], r["run_end"]) for r in spark.table(header).collect()] == [("started", None)]
    for _ in range(2):
        closeout = plans.close_run_log(resolved, header, details)
        assert {(r["step_id"], r["final_status"], r["run_failed"]) for r in closeout.collect()} == {(None, "error", True), ("m1", "success", True)}
        assert {(r["step_id"], r["status"], r["step_metadata"]) for r in spark.table(details).collect()} == {(None, "error", "boom"), ("m1", "success", None)}
        assert [(r["status"], r["run_end"]) for r in spark.table(header).collect()] == [("fail", _t(6))]


def test_timeline_of_a_restarted_run(spark):
    attempts = history.attempts_by_invocation(history.with_runs(_events(spark)))
    lines = [tuple(r)[1:6] + (r["gap_seconds"], r["restarted"]) for r in history.step_timeline(attempts).where("invoke_id = 'b1'").orderBy("position").collect()]
    assert lines == [
        (1, "m1", 1, "b1", _t(11), None, False),
        (2, "m1", 2, "b2", _t(21), 600.0, True),
        (3, "m2", 1, "b3", _t(32), 600.0, True),
    ]


def test_summaries_by_step_and_user(spark):
    attempts = history.step_attempts(_events(spark))
    steps = {r["step_id"]: tuple(r)[1:] for r in history.step_durations(attempts).collect()}
    assert steps == {"m1": (4, 0, 2, 30.0, 60.0), "m2": (3, 1, 1, 60.0, 60.0)}
    users = {r["user_id"]: tuple(r)[2:] for r in history.failure_rate_by_user(history.run_headers(_events(spark))).collect()}
    assert users == {"ann": (1, 0, 0), "bob": (1, 1, 0), "cy": (1, 0, 1)}
