"""The order mart closed day by day or month by month, with late payments and states re-opening earlier orders.

The mart is kept as a version table: closing a day or month adds the orders that are new or changed by what
arrived in it. Periods that wait to be closed, be it one or a thousand, are worked out in one job, because an
order's states and running payment totals by time of arrival give its mart row at the end of every period.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.dedupe import latest_by_key
from martkit.operators.history import RunLog
from martkit.operators.ordering import add_dense_ids
from martkit.operators.storage import table_exists
from martkit.operators.versions import changed_versions, latest_versions, put_periods
from martkit.plans.marts import ORDER_MART_COLUMNS, ORDERS_MART_CTE, PAYMENT_METHODS
from martkit.plans.staging import MONEY, cents_to_money
from martkit.session import run_database
from martkit.sources.tables import read_table

#: Table property: all arrivals up to the end of this day are in the table.
CLOSED_UNTIL = "closed_until"
NEVER = dt.date(1900, 1, 1)
#: The day on which the feeds began.
FIRST_DAY = dt.date(2018, 1, 1)

_AMOUNTS = [f"{m}_amount" for m in PAYMENT_METHODS] + ["amount"]


def _period_end(every: str, closed: dt.date, until: dt.date) -> Column:
    """The last day of the period in which a row arrived.

    A month that is closed in parts has a period for each part, so that ``closed`` and ``until`` always end one.
    The first month takes in what arrived before it.
    """
    day = F.to_date("_loaded_at")
    if every == "day":
        return day
    if every != "month":
        raise ValueError(f"orders are closed every day or month, not every {every}")
    return F.when(day <= F.lit(closed), F.lit(closed)).otherwise(F.least(F.last_day(F.greatest(day, F.lit(FIRST_DAY))), F.lit(until)))


def mart_by_period(raw_orders: DataFrame, raw_payments: DataFrame, period_end: Column) -> DataFrame:
    """The order mart's row of each order at the end of each period (``updated_on``) in which it changed."""
    day = period_end.alias("updated_on")
    state = F.struct(F.col("user_id").alias("customer_id"), "order_date", "status")
    states = raw_orders.groupBy(F.col("id").alias("order_id"), day).agg(F.max_by(state, "_loaded_at").alias("state"))

    # A payment that is delivered again counts from its first delivery.
    once = latest_by_key(raw_payments.select("id", "order_id", "payment_method", "amount", "_loaded_at"), ["id"], "_loaded_at")
    money = cents_to_money("amount")
    paid = [F.sum(F.when(F.col("payment_method") == m, money).otherwise(0)).cast(MONEY).alias(f"{m}_amount") for m in PAYMENT_METHODS]
    paid = once.where("order_id is not null").groupBy("order_id", day).agg(*paid, F.sum(money).cast(MONEY).alias("amount"))

    upto = Window.partitionBy("order_id").orderBy("updated_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = states.join(paid, ["order_id", "updated_on"], "full_outer").select(
        "order_id",
        "updated_on",
        F.last("state", ignorenulls=True).over(upto).alias("state"),
        *[F.sum(a).over(upto).cast(MONEY).alias(a) for a in _AMOUNTS],
    )
    rows = known.where("state is not null").select("order_id", "state.*", *_AMOUNTS, "updated_on")
    return changed_versions(rows, ["order_id"], "updated_on", ORDER_MART_COLUMNS[1:])


def _touched(raw: DataFrame, key: str, after: dt.date, until: dt.date) -> DataFrame:
    day = F.to_date("_loaded_at")
    return raw.where((day > F.lit(after)) & (day <= F.lit(until)) & F.col(key).isNotNull()).select(F.col(key).alias("order_id"))


def closed_until(spark: SparkSession, table: str) -> dt.date:
    """The last day that ``table`` has closed, or ``NEVER``."""
    if not table_exists(spark, table):
        return NEVER
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return dt.date.fromisoformat(properties[CLOSED_UNTIL]) if CLOSED_UNTIL in properties else NEVER


def close_days(
    spark: SparkSession, raw_orders: DataFrame, raw_payments: DataFrame, table: str, until: dt.date, log: RunLog | None = None, every: str = "day"
) -> None:
    """Close all open days up to ``until``: one partition for each day or month, with its new and changed orders.

    Days that are closed already stay as they are, so ``until`` should be a day whose arrivals are complete. After
    a stop between the write and its mark, the same days are written again; partitions that only the stopped run
    had are dropped. New orders get identity values after those of earlier periods.
    """
    closed = closed_until(spark, table)
    if until <= closed:
        return
    end = F.to_date("_loaded_at") <= F.lit(until)
    seen_o, seen_p = raw_orders.where(end), raw_payments.where(end)
    largest = 0
    if closed > NEVER:  # only the history of orders that something arrived for
        touched = _touched(raw_orders, "id", closed, until).union(_touched(raw_payments, "order_id", closed, until)).distinct()
        seen_o = seen_o.join(touched.withColumnRenamed("order_id", "id"), "id", "left_semi")
        seen_p = seen_p.join(touched, "order_id", "left_semi")
        largest = spark.table(table).where(F.col("updated_on") <= F.lit(closed)).agg(F.max("id")).first()[0] or 0
    versions = mart_by_period(seen_o, seen_p, _period_end(every, closed, until))
    versions = versions.withColumn("inserted_on", F.min("updated_on").over(Window.partitionBy("order_id")))
    after = F.lit(closed)
    new = versions.where((F.col("updated_on") == F.col("inserted_on")) & (F.col("inserted_on") > after))
    ids = add_dense_ids(new.select("inserted_on", "order_id"), ["inserted_on", "order_id"], "id", start=largest).drop("inserted_on")
    if largest:
        ids = ids.union(spark.table(table).where(F.col("updated_on") <= after).join(touched, "order_id", "left_semi").select("order_id", "id").distinct())
    rows = versions.where(F.col("updated_on") > after).join(ids, "order_id")
    put_periods(rows.select(*ORDER_MART_COLUMNS, "inserted_on", "id", "updated_on"), table, "updated_on", ["order_id"])
    _drop_unfinished(spark, table, every, closed, until)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{CLOSED_UNTIL}' = '{until}')")
    if log:
        _log_periods(log, spark.table(table).where(F.col("updated_on") > after))


def _drop_unfinished(spark: SparkSession, table: str, every: str, closed: dt.date, until: dt.date) -> None:
    """Drop what a stopped run wrote for periods that end on other days than those of this run."""
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        end = dt.date.fromisoformat(row[0].split("=")[1])
        inner = every == "day" or (end + dt.timedelta(days=1)).day == 1
        if end > until or (closed < end < until and not inner):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (updated_on = '{end}')")


def _log_periods(log: RunLog, written: DataFrame) -> None:
    """One run for each period that changed the mart, with the rows that it wrote."""
    for r in written.groupBy("updated_on").count().orderBy("updated_on").collect():
        invoke = log.start_run(json.dumps({"until": str(r["updated_on"])}))
        log.enter(invoke, "model.shop.orders")
        log.exit(invoke, "model.shop.orders", "success", json.dumps({"rows": r["count"]}))
        log.end_run(invoke, "success", flush=False)
    log.flush()


def last_arrival(raw_orders: DataFrame, raw_payments: DataFrame) -> dt.date:
    """The last day on which an order or payment arrived; ``FIRST_DAY`` if none did."""
    arrivals = raw_orders.select("_loaded_at").union(raw_payments.select("_loaded_at"))
    return arrivals.agg(F.max(F.to_date("_loaded_at"))).first()[0] or FIRST_DAY


def current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The mart as of the last closed day: the latest version of each order."""
    latest = latest_versions(spark.table(table), ["order_id"], "updated_on")
    return latest.select(*ORDER_MART_COLUMNS, "inserted_on", "updated_on", "id")


def orders_mart_incremental_late(spark: SparkSession, folder: str) -> DataFrame:
    """The order mart after closing every day of arrivals, with the days on which each order came and last changed."""
    database = run_database(spark, "shop")
    raw_o, raw_p = read_table(spark, folder, "raw_orders"), read_table(spark, folder, "raw_payments")
    log = RunLog(spark, f"{database}.run_events", user_id="martkit")
    close_days(spark, raw_o, raw_p, f"{database}.orders", last_arrival(raw_o, raw_p), log)
    return current_orders(spark, f"{database}.orders")


ORDERS_MART_INCREMENTAL_LATE_SQL = (
    ORDERS_MART_CTE
    + """
, arrivals as (
    select distinct id as order_id, _loaded_at::date as day from raw_orders
    union select distinct order_id, _loaded_at::date from raw_payments where order_id is not null
), states as (
    select a.order_id, a.day,
        (select arg_max(struct_pack(c := user_id, d := order_date, s := status), _loaded_at) from raw_orders o where o.id = a.order_id and o._loaded_at::date <= a.day) as state,
        (select struct_pack(n := sum(amount), a := sum(case when payment_method = 'credit_card' then amount else 0 end),
            b := sum(case when payment_method = 'coupon' then amount else 0 end), c := sum(case when payment_method = 'bank_transfer' then amount else 0 end),
            d := sum(case when payment_method = 'gift_card' then amount else 0 end))
         from (select distinct id, order_id, payment_method, amount, _loaded_at from raw_payments) p where p.order_id = a.order_id and p._loaded_at::date <= a.day) as paid
    from arrivals a
), versions as (
    select *, lag(struct_pack(s := state, p := paid)) over (partition by order_id order by day) as before
    from states where state is not null
), days as (
    select order_id, min(day) as inserted_on, max(day) as updated_on
    from versions where before is distinct from struct_pack(s := state, p := paid) group by order_id
)
select m.*, inserted_on, updated_on, row_number() over (order by inserted_on, order_id) as id
from orders_mart m join days using (order_id)
"""
)
