"""Run history: header and step-attempt tables derived from an event log of build runs.

Input is an event table ``(event_id, invoke_id, restart_id, user_id, step_id, event, ts, status,
metadata)`` of any size. A run is an invocation without ``restart_id``; an invocation that
resumes an unfinished one belongs to the run it resumes, followed through chains of restarts.
Everything is grouped work: partial aggregates per run and step, a window per run and step to
number attempts, and joins of per-run summaries.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import datediff
from martkit.operators.ordering import add_dense_ids
from martkit.session import checkpoint_root


def dedupe_events(events: DataFrame) -> DataFrame:
    """Exact repeats collapse: rows with the same ``event_id`` are copies."""
    return events.dropDuplicates(["event_id"])


def resolve_runs(events: DataFrame) -> DataFrame:
    """``(invoke_id, run_invoke_id)``: the invocation that started each invocation's run.

    Restart links are followed by pointer jumping, doubling the chain length covered per round,
    so a chain of length L takes about log2(L) joins. Each round's links are materialised with
    ``checkpoint`` to keep the plan short. Raises ``ValueError`` if invocations restart each other in
    a circle, which no chain of their number can explain.
    """
    checkpoint_root(events.sparkSession)
    links = (
        events.groupBy("invoke_id")
        .agg(F.max("restart_id").alias("parent"))
        .select("invoke_id", F.coalesce("parent", "invoke_id").alias("root"))
    )
    resumed = links.where(F.col("invoke_id") != F.col("root")).select(F.col("invoke_id").alias("root"))
    rounds = links.count().bit_length() + 1
    while True:
        hop = links.select(F.col("invoke_id").alias("_via"), F.col("root").alias("_next"))
        stepped = links.join(hop, links["root"] == hop["_via"], "left").select(
            "invoke_id", F.coalesce("_next", "root").alias("root")
        )
        stepped = stepped.checkpoint()
        moving = stepped.join(links.withColumnRenamed("root", "_old"), "invoke_id").where(
            F.col("root") != F.col("_old")
        )
        done = moving.limit(1).count() == 0
        links = stepped
        if done and links.join(resumed, "root", "left_semi").limit(1).count() == 0:
            break
        if done or not rounds:
            raise ValueError("restart links form a circle")
        rounds -= 1
    return links.select("invoke_id", F.col("root").alias("run_invoke_id"))


def with_runs(events: DataFrame) -> DataFrame:
    """Deduplicated events with ``run_invoke_id``, the invocation that started each event's run.

    Resolving restart chains runs jobs; compute this once and pass it to the builders below.
    """
    clean = dedupe_events(events)
    runs = resolve_runs(clean)
    return clean.join(runs, "invoke_id", "left")



def step_attempts(events: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """One row per run, step and attempt: ``invoke_id, step_id, version_id, step_start, step_end,
    status, step_metadata``.

    Within a run and step, events are ordered by ``ts`` with an entry before an exit at the same
    time. Each entry opens the next version; an exit closes the latest version still open, and an
    exit with no open version is ignored. A version never closed has ``status = 'entry'``.
    ``invoke_id`` is the run's first invocation. Entries and exits without a step id count as one step.
    """
    e = resolved if resolved is not None else with_runs(events)
    return attempts_by_invocation(e).drop("invocation_id")


def attempts_by_invocation(e: DataFrame) -> DataFrame:
    """``step_attempts`` of events resolved by ``with_runs``, with the invocation that opened each attempt."""
    e = e.where(F.col("event").isin("entry", "exit"))
    order_columns = ["ts", F.when(F.col("event") == "entry", 0).otherwise(1), "event_id"]
    order = Window.partitionBy("run_invoke_id", "step_id").orderBy(*order_columns)
    entry = F.col("event") == "entry"
    open_ = F.sum(F.when(entry, 1).otherwise(-1)).over(order)
    numbered = e.withColumns({"version_id": F.sum(F.when(entry, 1).otherwise(0)).over(order).cast("int"), "_open": open_})
    # An exit that brings the balance to a new low has nothing to close; the lows so far are set off.
    low = F.least(F.lit(0), F.min("_open").over(order))
    numbered = numbered.withColumn("_low", low)
    before = F.coalesce(F.lag("_low").over(order), F.lit(0))
    numbered = numbered.withColumn("_idle", ~entry & (F.col("_low") < before)).where("not _idle")
    # An entry and its exit are neighbours among the events at the same depth of open versions.
    depth = F.col("_open") - F.col("_low") + F.when(entry, 0).otherwise(1)
    numbered = numbered.withColumn("_depth", depth)
    level = Window.partitionBy("run_invoke_id", "step_id", "_depth").orderBy(*order_columns)
    closing = F.lead(F.struct("event", "ts", "status", "metadata")).over(level)
    attempts = numbered.withColumn("_x", closing).where(entry)
    closed = F.col("_x.event") == "exit"
    return attempts.select(
        F.col("run_invoke_id").alias("invoke_id"),
        "step_id",
        "version_id",
        F.col("ts").alias("step_start"),
        F.when(closed, F.col("_x.ts")).alias("step_end"),
        F.when(closed, F.col("_x.status")).otherwise(F.lit("entry")).alias("status"),
        F.when(closed, F.col("_x.metadata")).alias("step_metadata"),
        F.col("invoke_id").alias("invocation_id"),
    )


def step_timeline(attempts: DataFrame) -> DataFrame:
    """The attempts of each run in order of their start, each with the idle time since the one before.

    Takes ``attempts_by_invocation``. ``gap_seconds`` runs from the last known time of the attempt before and is negative
    if the two overlap; ``restarted`` marks attempts opened by another invocation than the one before.
    """
    run = Window.partitionBy("invoke_id").orderBy("step_start", F.col("step_id").asc_nulls_last(), "version_id")
    before = F.lag(F.struct(F.coalesce("step_end", "step_start").alias("until"), "invocation_id")).over(run)
    micros = datediff(F.col("_before.until"), F.col("step_start"), "microsecond").cast("double")
    return attempts.withColumns({"position": F.row_number().over(run), "_before": before}).select(
        "invoke_id",
        "position",
        "step_id",
        "version_id",
        "invocation_id",
        "step_start",
        "step_end",
        "status",
        (micros / F.lit(1_000_000.0)).alias("gap_seconds"),
        F.coalesce(F.col("_before.invocation_id") != F.col("invocation_id"), F.lit(False)).alias("restarted"),
    )


def run_closeout(attempts: DataFrame) -> DataFrame:
    """Per run and step: attempts, final version and its result, and whether the run failed.

    ``run_failed`` is true on every row of a run in which some step's final status is not
    ``success``.
    """
    per_step = attempts.groupBy("invoke_id", "step_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.struct("version_id", "status", "step_start", "step_end")).alias("_last"),
    )
    steps = per_step.select(
        "invoke_id",
        "step_id",
        "attempts",
        F.col("_last.version_id").alias("final_version"),
        F.col("_last.status").alias("final_status"),
        F.col("_last.step_start").alias("step_start"),
        F.col("_last.step_end").alias("step_end"),
    )
    failed = steps.groupBy("invoke_id").agg(F.bool_or(F.col("final_status") != "success").alias("run_failed"))
    return steps.join(failed, "invoke_id")


def run_headers(events: DataFrame, attempts: DataFrame | None = None, resolved: DataFrame | None = None) -> DataFrame:
    """One row per run: ``run_id, invoke_id, user_id, run_start, run_end, status, run_metadata``.

    ``user_id``, ``run_metadata`` and ``run_start`` come from the run's earliest ``run_start``
    event; ``run_end`` is the latest ``run_end`` over the run and its restarts. Status is
    ``started`` without a ``run_end``, else ``fail`` if some step's final attempt did not end in
    ``success``, else ``success``. ``run_id`` numbers runs ``1..n`` by start time.
    """
    e = resolved if resolved is not None else with_runs(events)
    attempts = attempts if attempts is not None else step_attempts(events, e)
    starts = (
        e.where(F.col("event") == "run_start")
        .groupBy("run_invoke_id")
        .agg(F.min(F.struct("ts", "event_id", "user_id", "metadata")).alias("_s"))
    )
    ends = _run_ends(e).withColumnRenamed("invoke_id", "run_invoke_id")
    failed = (
        run_closeout(attempts)
        .groupBy("invoke_id")
        .agg(F.bool_or("run_failed").alias("_failed"))
        .withColumnRenamed("invoke_id", "run_invoke_id")
    )
    header = (
        starts.join(ends, "run_invoke_id", "left")
        .join(failed, "run_invoke_id", "left")
        .select(
            F.col("run_invoke_id").alias("invoke_id"),
            F.col("_s.user_id").alias("user_id"),
            F.col("_s.ts").alias("run_start"),
            "run_end",
            F.when(F.col("run_end").isNull(), F.lit("started"))
            .when(F.coalesce("_failed", F.lit(False)), F.lit("fail"))
            .otherwise(F.lit("success"))
            .alias("status"),
            F.col("_s.metadata").alias("run_metadata"),
        )
    )
    numbered = add_dense_ids(header, ["run_start", "invoke_id"], "run_id")
    return numbered.select("run_id", "invoke_id", "user_id", "run_start", "run_end", "status", "run_metadata")


def open_headers(headers: DataFrame) -> DataFrame:
    """Run headers as they are when the runs start: without an end, in state ``started``."""
    return headers.withColumns({"run_end": F.lit(None).cast("timestamp_ntz"), "status": F.lit("started")})


def open_attempts(attempts: DataFrame) -> DataFrame:
    """Step attempts as they are when each is entered: without an end or result, in state ``entry``."""
    nothing = {"step_end": F.lit(None).cast("timestamp_ntz"), "step_metadata": F.lit(None).cast("string")}
    return attempts.withColumns({**nothing, "status": F.lit("entry")})


def run_ends_of(e: DataFrame) -> DataFrame:
    """``run_ends`` over events already resolved by ``with_runs``."""
    return _run_ends(e)


def _run_ends(e: DataFrame) -> DataFrame:
    return (
        e.where(F.col("event") == "run_end")
        .groupBy("run_invoke_id")
        .agg(F.max("ts").alias("run_end"))
        .withColumnRenamed("run_invoke_id", "invoke_id")
    )


def step_durations(attempts: DataFrame) -> DataFrame:
    """Per step: attempts, failed and open attempts, mean and longest closed duration in seconds."""
    seconds = datediff("step_start", "step_end", "microsecond").cast("double") / F.lit(1_000_000.0)
    return attempts.groupBy("step_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "error").alias("failed"),
        F.count_if(F.col("step_end").isNull()).alias("open_attempts"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def failure_rate_by_user(headers: DataFrame) -> DataFrame:
    """Per account and month of ``run_start``: runs, failed runs and runs that never finished."""
    return headers.groupBy("user_id", F.trunc(F.to_date("run_start"), "month").alias("run_month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count_if(F.col("status") == "started").alias("unfinished"),
    )


class RunLog:
    """Records run and step events of a job into an event table shaped like ``run_events``.

    Events are buffered on the driver and appended when a run ends (or, for a job of many short
    runs, when the caller flushes), so the log costs one small write per flush. The headers and details above derive from
    the table.
    """

    SCHEMA = (
        "event_id bigint, invoke_id string, restart_id string, user_id string, step_id string, "
        "event string, ts timestamp_ntz, status string, metadata string"
    )

    def __init__(self, spark, table: str, user_id: str, restart_id: str | None = None):
        self.spark = spark
        self.table = table
        self.user_id = user_id
        self.restart_id = restart_id
        self._pending: list[tuple] = []
        self._last_id = 0

    def _event(self, invoke_id: str, step_id, event: str, status: str, metadata: str | None = None) -> None:
        # Ids follow the clock, so that those of a resumed job never repeat those of the job it resumes.
        self._last_id = max(self._last_id + 1, time.time_ns())
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._pending.append((self._last_id, invoke_id, self.restart_id, self.user_id, step_id, event, now, status, metadata))

    def start_run(self, metadata: str | None = None) -> str:
        invoke_id = uuid.uuid4().hex
        self._event(invoke_id, None, "run_start", "started", metadata)
        return invoke_id

    def enter(self, invoke_id: str, step_id: str) -> None:
        self._event(invoke_id, step_id, "entry", "entry")

    def exit(self, invoke_id: str, step_id: str, status: str, metadata: str | None = None) -> None:
        self._event(invoke_id, step_id, "exit", status, metadata)

    def end_run(self, invoke_id: str, status: str, metadata: str | None = None, flush: bool = True) -> None:
        self._event(invoke_id, None, "run_end", status, metadata)
        if flush:
            self.flush()

    def flush(self) -> None:
        if not self._pending:
            return
        batch = self.spark.createDataFrame(self._pending, self.SCHEMA)
        if self.spark.catalog.tableExists(self.table):
            batch.write.mode("append").insertInto(self.table)
        else:
            batch.write.format("parquet").saveAsTable(self.table)
        self._pending = []

    def events(self):
        return self.spark.table(self.table)
