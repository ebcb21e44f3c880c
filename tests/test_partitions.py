"""Loads that rewrite only what changed: partitions of a table, and versions of rows."""

from __future__ import annotations

import datetime as dt

import pytest

from martkit.operators.loads import delete_insert, merge_upsert
from martkit.operators.partitions import partitions_with_keys, update_partitions
from martkit.operators.storage import write_table
from martkit.operators.versions import compact
from martkit.plans import late_orders
from martkit.session import run_database
from tests.compare import norm_rows

SCHEMA = "k int, v string, part string"


def _files(spark, table, where="true"):
    return set(spark.table(table).where(where).inputFiles())


def test_untouched_partitions_keep_their_files(spark):
    table = f"{run_database(spark, 'test')}.t"
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "c", "y"), (4, "d", None), (5, "e", "z")]
    target = write_table(spark.createDataFrame(rows, SCHEMA), table, partition_by=["part"])
    kept = _files(spark, table, "part in ('x', 'z')")
    # Row 3 moves from y to a new partition, which leaves y empty; row 4 stays where there is no partition value.
    batch = spark.createDataFrame([(3, "C", "w"), (4, "D", None)], SCHEMA)
    touched = partitions_with_keys(target, batch, "k", "part")
    assert set(touched) == {"y", "w", None}
    got = update_partitions(spark, table, "part", touched, lambda part: merge_upsert(part, batch, "k"))
    assert norm_rows(got.select("k", "v", "part").collect()) == norm_rows(rows[:2] + rows[4:] + [(3, "C", "w"), (4, "D", None)])
    assert _files(spark, table, "part in ('x', 'z')") == kept
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()} == {"part=x", "part=z", "part=w", "part=__HIVE_DEFAULT_PARTITION__"}


def test_rows_for_other_partitions_are_an_error(spark):
    table = f"{run_database(spark, 'test')}.t"
    write_table(spark.createDataFrame([(1, "a", "x")], SCHEMA), table, partition_by=["part"])
    batch = spark.createDataFrame([(1, "a", "y")], SCHEMA)
    with pytest.raises(ValueError):
        update_partitions(spark, table, "part", ["x"], lambda part: delete_insert(part, batch, "k"))
    assert spark.table(table).count() == 1


def _feeds(spark):
    # made-up deliveries: order 1 is paid late, order 2 changes its state, the payment of order 3 comes first
    day = lambda d, h=1: dt.datetime(2024, 1, d, h)
    orders = [(1, 7, dt.date(2024, 1, 1), "placed", day(1)), (2, 7, None, "placed", day(1)), (2, 7, None, "shipped", day(3)),
              (2, 7, None, "shipped", day(3)), (3, None, dt.date(2024, 1, 2), None, day(3)), (4, 8, dt.date(2024, 1, 2), "placed", day(2))]
    payments = [(1, 1, "coupon", 250, day(3)), (2, 3, "gift_card", None, day(1)), (3, None, "coupon", 1, day(2)), (4, 4, "coupon", 100, day(2)), (4, 4, "coupon", 100, day(2))]
    return (
        spark.createDataFrame(orders, "id bigint, user_id bigint, order_date date, status string, _loaded_at timestamp_ntz"),
        spark.createDataFrame(payments, "id bigint, order_id bigint, payment_method string, amount bigint, _loaded_at timestamp_ntz"),
    )


def test_days_are_written_again_after_a_lost_mark_and_compaction_keeps_the_mart(spark):
    orders, payments = _feeds(spark)
    table = f"{run_database(spark, 'test')}.orders"
    late_orders.close_days(spark, orders, payments, table, dt.date(2024, 1, 3))
    before, versions = norm_rows(late_orders.current_orders(spark, table).collect()), spark.table(table).count()
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{late_orders.CLOSED_UNTIL}')")
    late_orders.close_days(spark, orders, payments, table, dt.date(2024, 1, 3))
    assert norm_rows(late_orders.current_orders(spark, table).collect()) == before and spark.table(table).count() == versions
    compact(spark, table, ["order_id"], "updated_on")
    assert norm_rows(late_orders.current_orders(spark, table).collect()) == before and spark.table(table).count() == 4
