"""The nightly build: seed load, staging, marts and declared checks, with run logging and resume.

Every step is logged to the run-event table as an entry and an exit. When a step fails, its
exit records ``error`` and the run stops without a ``run_end``. A later build started with
``restart_of`` set to that run's invocation resumes it: steps whose latest attempt succeeded
are skipped, and the run continues from the failed step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import history
from martkit.operators.history import RunLog
from martkit.operators.storage import replace_table, table_exists, write_table
from martkit.plans.marts import build_customers_mart, build_orders_mart
from martkit.plans.loads import store_customers_mart
from martkit.plans.quality import declared_violations, quality_report
from martkit.plans.staging import staged_customers, staged_orders, staged_payments
from martkit.session import run_database
from martkit.sources.seeds import RAW_SCHEMAS, read_feed, seed_tables

STEPS = [
    "seed.raw_shop",
    "model.shop.stg_customers",
    "model.shop.stg_orders",
    "model.shop.stg_payments",
    "model.shop.customers",
    "model.shop.orders",
    "test.shop.declared_checks",
]


def _store(df: DataFrame, table: str, cluster_by: list[str] | None = None) -> DataFrame:
    spark = df.sparkSession
    if table_exists(spark, table):
        return replace_table(df, table, cluster_by=cluster_by)
    return write_table(df, table, cluster_by=cluster_by)


def _step_actions(spark: SparkSession, folder: str, db: str) -> dict[str, Callable[[], None]]:
    def t(name: str) -> DataFrame:
        return spark.table(f"{db}.{name}")

    def seed():
        feeds = {n: read_feed(spark, f"{folder.rstrip('/')}/{n}.parquet", s, n) for n, s in RAW_SCHEMAS.items()}
        _store(seed_tables(spark, feeds, db), f"{db}.seed_counts")

    def checks_step():
        models = {name: t(name) for name in ("stg_customers", "stg_orders", "stg_payments", "customers", "orders")}
        kept = _store(declared_violations(models), f"{db}.check_violations")
        _store(quality_report(spark, kept), f"{db}.quality_report")

    return {
        "seed.raw_shop": seed,
        "model.shop.stg_customers": lambda: _store(staged_customers(t("raw_customers")), f"{db}.stg_customers"),
        "model.shop.stg_orders": lambda: _store(staged_orders(t("raw_orders")), f"{db}.stg_orders"),
        "model.shop.stg_payments": lambda: _store(staged_payments(t("raw_payments")), f"{db}.stg_payments"),
        "model.shop.customers": lambda: store_customers_mart(
            build_customers_mart(t("stg_customers"), t("stg_orders"), t("stg_payments")), f"{db}.customers"
        ),
        "model.shop.orders": lambda: _store(
            build_orders_mart(t("stg_orders"), t("stg_payments")), f"{db}.orders", cluster_by=["order_id"]
        ),
        "test.shop.declared_checks": checks_step,
    }


def completed_steps(events: DataFrame, run_invoke_id: str) -> set[str]:
    """Steps of a run whose latest attempt ended in ``success``."""
    closeout = history.run_closeout(history.step_attempts(events))
    done = closeout.where((F.col("invoke_id") == run_invoke_id) & (F.col("final_status") == "success"))
    return {r["step_id"] for r in done.select("step_id").collect()}


def build(
    spark: SparkSession,
    folder: str,
    database: str,
    user_id: str = "nightly",
    restart_of: str | None = None,
    fail_at: str | None = None,
) -> str:
    """Run the build into ``database``; returns the invocation id.

    ``restart_of`` resumes a stopped run; ``fail_at`` makes that step raise (for drills).
    """
    log_table = f"{database}.run_events"
    log = RunLog(spark, log_table, user_id, restart_id=restart_of)
    skip: set[str] = set()
    if restart_of and table_exists(spark, log_table):
        runs = history.resolve_runs(spark.table(log_table))
        root = runs.where(F.col("invoke_id") == restart_of).select("run_invoke_id").first()
        skip = completed_steps(spark.table(log_table), root[0] if root else restart_of)
    invoke = log.start_run('{"tool": "martkit"}')
    actions = _step_actions(spark, folder, database)
    for step in STEPS:
        if step in skip:
            continue
        log.enter(invoke, step)
        try:
            if step == fail_at:
                raise RuntimeError(f"step {step} failed")
            actions[step]()
        except Exception as exc:
            log.exit(invoke, step, "error", str(exc))
            log.flush()
            raise
        log.exit(invoke, step, "success")
    log.end_run(invoke, "success")
    return invoke


def nightly_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole nightly build once into a fresh database; returns the run log header."""
    database = run_database(spark, "nightly")
    build(spark, folder, database)
    events = spark.table(f"{database}.run_events")
    return history.run_headers(events)
