"""Run-history jobs over the build-run event log: headers, attempts, close-out and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import history
from martkit.operators.loads import merge_upsert
from martkit.operators.storage import replace_table, write_table
from martkit.session import run_database, stored
from martkit.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_events")


def step_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Run log details: one row per run, step and attempt, stored as ``run_log_details``."""
    database = run_database(spark, "runlog")
    return write_table(history.step_attempts(_events(spark, folder)), f"{database}.run_log_details")


def run_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Run log header: one row per run, stored as ``run_log_header``."""
    database = run_database(spark, "runlog")
    events = _events(spark, folder)
    resolved = stored(history.with_runs(events))
    details = write_table(history.step_attempts(events, resolved), f"{database}.run_log_details")
    return write_table(history.run_headers(events, details, resolved), f"{database}.run_log_header")


def run_closeout(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and step, the final attempt, from a run log that is stored open and then closed."""
    database = run_database(spark, "runlog")
    resolved = stored(history.with_runs(_events(spark, folder)))
    details, header = f"{database}.run_log_details", f"{database}.run_log_header"
    open_run_log(resolved, header, details)
    return close_run_log(resolved, header, details)


def open_run_log(resolved: DataFrame, header: str, details: str) -> None:
    """Store the log as it is while runs go on: headers ``started``, and every attempt at its ``entry``.

    ``resolved`` is the event log with runs resolved (``history.with_runs``).
    """
    attempts = history.step_attempts(resolved, resolved)
    write_table(history.open_attempts(attempts), details)
    write_table(history.open_headers(history.run_headers(resolved, attempts, resolved)), header)


def close_run_log(resolved: DataFrame, header: str, details: str) -> DataFrame:
    """Merge the results of steps and runs into the stored log; returns the close-out of each run and step.

    Attempts that ended get their end, status and metadata. Runs that ended get the end time and ``success``, or ``fail``
    if some step's last attempt did not succeed; others stay ``started``. Closing again changes nothing.
    """
    spark = resolved.sparkSession
    results = history.step_attempts(resolved, resolved).where("step_end is not null")
    # A step without an id can't match by "=", so it gets a key of its own for the merge.
    keyed = lambda df: df.withColumn("_step", F.concat(F.lit("="), F.coalesce("step_id", F.lit("")), F.isnull("step_id").cast("string")))
    closed = merge_upsert(keyed(spark.table(details)), keyed(results), ["invoke_id", "_step", "version_id"], null_safe=True)
    attempts = replace_table(closed.drop("_step"), details)

    closeout = write_table(history.run_closeout(attempts), f"{details}_closeout")
    failed = closeout.groupBy("invoke_id").agg(F.bool_or("run_failed").alias("_failed"))
    status = F.when(F.coalesce("_failed", F.lit(False)), "fail").otherwise("success").alias("status")
    ends = history.run_ends_of(resolved).join(failed, "invoke_id", "left").select("invoke_id", "run_end", status)
    replace_table(merge_upsert(spark.table(header), ends, "invoke_id", null_safe=True), header)
    return closeout


def run_step_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, all step attempts in order with the idle time before each, to find slow restarts."""
    return history.step_timeline(history.attempts_by_invocation(history.with_runs(_events(spark, folder))))


def step_duration_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per model step: attempts, failures, open attempts, mean and longest closed duration."""
    return history.step_durations(history.step_attempts(_events(spark, folder)))


def run_failure_rate_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and month: runs started, failed and never finished."""
    events = _events(spark, folder)
    return history.failure_rate_by_user(history.run_headers(events, resolved=stored(history.with_runs(events))))
