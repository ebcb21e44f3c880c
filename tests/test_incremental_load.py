"""The general incremental load: how the catalog's state decides the way, and what each way keeps."""

from __future__ import annotations

import pytest

from martkit.operators.incremental import incremental_load
from martkit.operators.loads import ManagedColumn
from martkit.operators.storage import column_descriptions
from martkit.plans.loads import append_with_schema_change
from martkit.session import run_database

MANAGED = [ManagedColumn("id", "bigint", identity=True), ManagedColumn("flag", "boolean", "false")]


@pytest.fixture
def table(spark):
    return f"{run_database(spark, 'test')}.t"


def _rows(df):
    return {r["k"]: tuple(r)[1:] for r in df.collect()}


def test_unknown_strategy_fails_before_the_table_changes(spark, table):
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    for options in ({"strategy": "append"}, {"on_schema_change": "sync"}):
        with pytest.raises(ValueError):
            incremental_load(first, table, "k", **options)
        assert not spark.catalog.tableExists(table)


def test_merge_and_replacement_keep_or_continue_identities(spark, table):
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    later = spark.createDataFrame([(2, "B"), (3, "c"), (9, "n"), (5, "m")], "k int, v string")
    incremental_load(first, table, "k", managed=MANAGED)
    merged = _rows(incremental_load(later, table, "k", managed=MANAGED))
    # Row 3 only changes from NULL, which a plain merge leaves alone.
    assert merged == {1: ("a", 1, False), 2: ("B", 2, False), 3: (None, 3, False), 5: ("m", 4, False), 9: ("n", 5, False)}
    replaced = _rows(incremental_load(later.where("k in (1, 2)"), table, "k", "delete+insert", managed=MANAGED))
    assert replaced[2] == ("B", 6, False) and replaced[1] == ("a", 1, False) and len(replaced) == 5
    assert _rows(incremental_load(later, table, "k", full_refresh=True, managed=MANAGED))[2] == ("B", 1, False)


def test_view_is_replaced_by_a_table(spark, table):
    spark.sql(f"CREATE VIEW {table} AS SELECT 1 AS k, 'old' AS v")
    got = incremental_load(spark.table(table), table, "k", managed=MANAGED)
    assert _rows(got) == {1: ("old", 1, False)}
    assert spark.catalog.getTable(table).tableType == "MANAGED"


def test_types_widen_and_new_columns_follow_the_setting(spark, table):
    incremental_load(spark.createDataFrame([(1, 5)], "k int, n int"), table, "k")
    wide = spark.createDataFrame([(1, 1 << 40, "x")], "k int, n bigint, extra string")
    assert _rows(incremental_load(wide, table, "k")) == {1: (1 << 40,)}
    assert _rows(incremental_load(wide, table, "k", on_schema_change="append_new_columns")) == {1: (1 << 40, None)}
    more = spark.createDataFrame([(2, 7, "y")], "k int, n bigint, extra string")
    assert _rows(incremental_load(more, table, "k"))[2] == (7, "y")


def test_append_widens_a_stored_type(spark, table):
    spark.createDataFrame([(1, 5)], "k int, n int").write.saveAsTable(table)
    got = append_with_schema_change(spark, table, spark.createDataFrame([(2, 1 << 40)], "k int, n bigint"), "ignore")
    assert _rows(got) == {1: (5,), 2: (1 << 40,)}


def test_descriptions_are_stored(spark, table):
    incremental_load(spark.createDataFrame([(1, "a")], "k int, v string"), table, "k", descriptions={"v": "it's a value"})
    assert column_descriptions(spark, table) == {"v": "it's a value"}
