"""Staging views over the raw feeds: one current record per key, renamed to the mart vocabulary.

The feeds are at-least-once: a record can arrive several times, and a corrected record arrives
later with a later ``_loaded_at``. Staging keeps the latest delivery of every id and copies its
values unchanged: nulls, empty strings, unknown keys and off-list values are left for the data
checks to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.dedupe import latest_by_key
from martkit.sources.tables import read_table

MONEY = "decimal(28,2)"


def staged_customers(raw_customers: DataFrame) -> DataFrame:
    """``customer_id, first_name, last_name`` from the latest delivery of each id."""
    latest = latest_by_key(raw_customers.select("id", "first_name", "last_name", "_loaded_at"), ["id"], "_loaded_at")
    return latest.select(F.col("id").alias("customer_id"), "first_name", "last_name")


def staged_orders(raw_orders: DataFrame) -> DataFrame:
    """``order_id, customer_id, order_date, status`` from the latest delivery of each id."""
    latest = latest_by_key(
        raw_orders.select("id", "user_id", "order_date", "status", "_loaded_at"), ["id"], "_loaded_at"
    )
    return latest.select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date", "status"
    )


def cents_to_money(cents) -> F.Column:
    """Integer cents as an exact ``decimal(28,2)`` amount; NULL stays NULL."""
    col = F.col(cents) if isinstance(cents, str) else cents
    return (col.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def staged_payments(raw_payments: DataFrame) -> DataFrame:
    """``payment_id, order_id, payment_method, amount``: one row per id, amount in currency units."""
    latest = latest_by_key(
        raw_payments.select("id", "order_id", "payment_method", "amount", "_loaded_at"), ["id"], "_loaded_at"
    )
    return latest.select(
        F.col("id").alias("payment_id"), "order_id", "payment_method", cents_to_money("amount").alias("amount")
    )


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers of the feed in ``folder``."""
    return staged_customers(read_table(spark, folder, "raw_customers"))


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders of the feed in ``folder``."""
    return staged_orders(read_table(spark, folder, "raw_orders"))


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments of the feed in ``folder``."""
    return staged_payments(read_table(spark, folder, "raw_payments"))


# Reference SQL (DuckDB) for the staged feeds, over tables registered under their own names.
STG_CUSTOMERS_SQL = """
select id as customer_id, first_name, last_name
from (select *, row_number() over (partition by id order by _loaded_at desc) as rn from raw_customers)
where rn = 1
"""

STG_ORDERS_SQL = """
select id as order_id, user_id as customer_id, order_date, status
from (select *, row_number() over (partition by id order by _loaded_at desc) as rn from raw_orders)
where rn = 1
"""

STG_PAYMENTS_SQL = """
select id as payment_id, order_id, payment_method, cast(amount as decimal(28,2)) / 100 as amount
from (select *, row_number() over (partition by id order by _loaded_at desc) as rn from raw_payments)
where rn = 1
"""
