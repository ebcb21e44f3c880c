"""Incremental load strategies on small built tables, including NULL keys and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit.operators.loads import (
    ManagedColumn,
    add_managed_columns,
    delete_insert,
    evolve_schema,
    insert_overwrite,
    merge_upsert,
)
from martkit.operators.storage import clustering_key, replace_table, write_table
from martkit.session import run_database

SCHEMA = "k int, a string, b string"
TARGET = [(1, "x", "y"), (2, "x", "y"), (3, "x", None), (4, "x", "y"), (None, "x", "y")]
SOURCE = [(1, "x", "y"), (2, "z", None), (3, "x", "y"), (5, "x", "y"), (None, "x", "y")]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_follows_change_guard(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    got = _bag(merge_upsert(t, s, "k"))
    want = sorted([(1, "x", "y"), (2, "z", None), (3, "x", None), (4, "x", "y"), (5, "x", "y"), (None, "x", "y"), (None, "x", "y")], key=repr)
    assert got == want
    safe = dict((r[0], r) for r in merge_upsert(t, s, "k", null_safe=True).collect() if r[0] is not None)
    assert safe[3] == (3, "x", "y")


def test_merge_rerun_changes_nothing(spark):
    t = spark.createDataFrame(TARGET[:4], SCHEMA)
    s = spark.createDataFrame(SOURCE[:4], SCHEMA)
    once = merge_upsert(t, s, "k")
    twice = merge_upsert(once, s, "k")
    assert _bag(once) == _bag(twice)


def test_merge_rejects_duplicate_matches(spark):
    t = spark.createDataFrame([(1, "x", "y")], SCHEMA)
    s = spark.createDataFrame([(1, "a", "b"), (1, "c", "d")], SCHEMA)
    with pytest.raises(ValueError):
        merge_upsert(t, s, "k")


def test_merge_keeps_identity_and_defaults(spark):
    managed = [ManagedColumn("id", "bigint", identity=True), ManagedColumn("flag", "boolean", "false")]
    t = spark.createDataFrame([(1, "x", "y", 1, True), (2, "x", "y", 2, True)], SCHEMA + ", id bigint, flag boolean")
    s = spark.createDataFrame([(2, "new", "y"), (9, "a", "b"), (7, "c", "d")], SCHEMA)
    rows = {r["k"]: r for r in merge_upsert(t, s, "k", managed=managed).collect()}
    assert rows[2]["a"] == "new" and rows[2]["id"] == 2 and rows[2]["flag"] is True
    assert rows[7]["id"] == 3 and rows[9]["id"] == 4 and rows[7]["flag"] is False


def test_delete_insert_replaces_groups_and_keeps_null_keys(spark):
    t = spark.createDataFrame([(1, "old", "1"), (1, "old", "2"), (2, "keep", "1"), (None, "null", "1")], SCHEMA)
    s = spark.createDataFrame([(1, "new", "1"), (None, "null2", "1")], SCHEMA)
    got = _bag(delete_insert(t, s, "k"))
    assert got == sorted([(2, "keep", "1"), (None, "null", "1"), (1, "new", "1"), (None, "null2", "1")], key=repr)
    keyed = s.where(F.col("k").isNotNull())
    once = delete_insert(t, keyed, "k")
    assert _bag(delete_insert(once, keyed, "k")) == _bag(once)


def test_insert_overwrite_keeps_null_predicate_rows(spark):
    t = spark.createDataFrame([(1, "a", None), (5, "b", None), (None, "c", None)], SCHEMA)
    s = spark.createDataFrame([(7, "n", None)], SCHEMA)
    got = _bag(insert_overwrite(t, s, F.col("k") >= 5))
    assert got == sorted([(1, "a", None), (None, "c", None), (7, "n", None)], key=repr)


def test_schema_evolution_modes(spark):
    t = spark.createDataFrame([(1, "a")], "k int, a string")
    s = spark.createDataFrame([(2, "b", 3.5)], "k bigint, a string, c double")
    at, asrc = evolve_schema(t, s, "append_new_columns")
    assert at.columns == ["k", "a", "c"] and dict(at.dtypes)["k"] == "bigint"
    assert at.collect()[0]["c"] is None
    it, isrc = evolve_schema(t, s, "ignore")
    assert isrc.columns == ["k", "a"]


def test_default_columns_apply_false_and_zero(spark):
    df = spark.createDataFrame([(1,)], "k int")
    managed = [ManagedColumn("f", "boolean", "false"), ManagedColumn("z", "int", "0"), ManagedColumn("n", "string")]
    row = add_managed_columns(df, managed).collect()[0]
    assert row["f"] is False and row["z"] == 0 and row["n"] is None


def test_replace_table_and_clustering_key(spark):
    db = run_database(spark, "test")
    table = f"{db}.t"
    write_table(spark.createDataFrame([(3,), (1,), (None,), (2,)], "k int"), table, cluster_by=["k"])
    assert clustering_key(spark, table) == ["k"]
    replaced = replace_table(spark.table(table).where(F.col("k").isNotNull()), table)
    assert sorted(r["k"] for r in replaced.collect()) == [1, 2, 3]
