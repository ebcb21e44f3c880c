"""The monthly incremental order mart on built rows: equal to a full rebuild, ids stable."""

from __future__ import annotations

import datetime as dt

from martkit.operators.versions import put_periods
from martkit.plans.late_orders import CLOSED_UNTIL
from martkit.plans.loads import run_incremental_orders
from martkit.operators.history import RunLog
from martkit.session import run_database

ORDERS = "id bigint, user_id bigint, order_date date, status string, _loaded_at timestamp_ntz"
PAYMENTS = "id bigint, order_id bigint, payment_method string, amount bigint, _loaded_at timestamp_ntz"


def test_a_month_stopped_before_its_mark_is_written_again(spark):
    d, day = dt.date(2018, 1, 3), lambda n: dt.datetime(2018, 1, n)
    orders = spark.createDataFrame([(1, 1, d, "placed", day(3)), (1, 1, d, "shipped", day(9)), (1, 1, d, "placed", day(12))], ORDERS)
    payments = spark.createDataFrame([], PAYMENTS)
    table = f"{run_database(spark, 'test')}.orders"
    run_incremental_orders(spark, orders.where(orders["_loaded_at"] < day(5)), payments, table)
    mark = f"ALTER TABLE {table} SET TBLPROPERTIES ('{CLOSED_UNTIL}' = '2018-01-03')"
    run_incremental_orders(spark, orders.where(orders["_loaded_at"] < day(10)), payments, table)
    spark.sql(mark)  # as if that run had stopped before its mark
    # By now the order is back in its first state, so nothing of the stopped run may be left.
    assert [(r["status"], r["id"]) for r in run_incremental_orders(spark, orders, payments, table).collect()] == [("placed", 1)]


def test_new_columns_are_added_to_the_version_table(spark):
    table = f"{run_database(spark, 'test')}.t"
    put_periods(spark.createDataFrame([(1, "a")], "k int, period string"), table, "period")
    put_periods(spark.createDataFrame([(2, "x", "b")], "k int, more string, period string"), table, "period")
    put_periods(spark.createDataFrame([(3, "c")], "k int, period string"), table, "period", ["k"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, None, "a"), (2, "x", "b"), (3, None, "c")]
