"""Each data check on passing, failing, NULL and empty inputs built in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit.operators import checks


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id int")
    assert [tuple(r) for r in checks.check_unique(df, "id").collect()] == [(1, 2)]
    assert checks.check_not_null(df, "id").count() == 2
    assert checks.check_unique(df.where("id = 2"), "id").count() == 0


def test_where_variants(spark):
    df = spark.createDataFrame([(1, False), (1, True), (None, True)], "id int, _deleted boolean")
    assert checks.check_unique_where(df, "id", "not _deleted").count() == 0
    assert checks.check_not_null_where(df, "id", "not _deleted").count() == 0
    assert checks.check_not_null_where(df, "id", "_deleted").count() == 1


def test_relationships_where(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (None,), (4,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert checks.check_relationships_where(child, "id", parent, "id").count() == 2
    assert checks.check_relationships_where(child, "id", parent, "id", from_condition="id <> 4").count() == 0


def test_accepted_range_bounds(spark):
    df = spark.createDataFrame([(-1,), (0,), (10,), (11,), (None,)], "v int")
    assert sorted(r["v"] for r in checks.check_accepted_range(df, "v", 0, 10).collect()) == [-1, 11]
    assert sorted(r["v"] for r in checks.check_accepted_range(df, "v", 0, 10, inclusive=False).collect()) == [-1, 0, 10, 11]
    assert checks.check_accepted_range(df, "v", min_value=-5).count() == 0


def test_value_checks(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "c string")
    assert [r[0] for r in checks.check_not_accepted_values(df, "c", ["b", "z"]).collect()] == ["b"]
    assert checks.check_accepted_values(df, "c", ["a"]).collect()[0]["n_records"] == 1
    assert checks.check_not_constant(df, "c").count() == 0
    assert checks.check_not_constant(df.where("c = 'a' or c is null"), "c").count() == 1
    assert checks.check_not_constant(df.where("c is null"), "c").count() == 0
    assert checks.check_at_least_one(df.where("c is null"), "c").count() == 1
    assert checks.check_at_least_one(df.limit(0), "c").count() == 1
    assert checks.check_at_least_one(df, "c").count() == 0
    assert checks.check_not_empty_string(spark.createDataFrame([("",), (" ",), (None,)], "c string"), "c").count() == 1


def test_expression_and_proportion(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.2, 0.7), (None, 1.0)], "a double, b double")
    assert checks.check_expression_is_true(df, "a + b = 1").count() == 1
    assert checks.check_expression_is_true(df, ">= 0.3", column="a").count() == 1
    assert checks.check_not_null_proportion(df, "a", 0.9).count() == 1
    assert checks.check_not_null_proportion(df, "a", 0.5).count() == 0
    assert checks.check_not_null_proportion(df.limit(0), "a", 0.5).count() == 0


def test_rowcount_checks_and_failure_counts(spark):
    a = spark.createDataFrame([(i,) for i in range(4)], "x int")
    b = spark.createDataFrame([(i,) for i in range(2)], "x int")
    r = checks.check_equal_rowcount(a, b).collect()[0]
    assert (r["count_a"], r["count_b"], r["diff_count"]) == (4, 2, 2)
    assert checks.check_equal_rowcount(a, b).agg(checks.failure_count("equal_rowcount", None)).first()[0] == 2
    f = checks.check_fewer_rows_than(b, b)
    assert f.agg(checks.failure_count("fewer_rows_than", None)).first()[0] == 1


def test_equality_and_cardinality(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (3, "y")], "k int, v string")
    diff = {(r["which_diff"], r["k"]) for r in checks.check_equality(a, b).collect()}
    assert diff == {("a_minus_b", 2), ("b_minus_a", 3)}
    card = {(r["side"], r["value"], r["num_rows"]) for r in checks.check_cardinality_equality(a, "k", b, "k").collect()}
    assert card == {("a", 2, 2), ("b", 3, 1)}


def test_recency_and_sequence(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1),)], "t timestamp_ntz")
    assert checks.check_recency(df, "t", "day", 1, dt.datetime(2021, 1, 3)).count() == 1
    assert checks.check_recency(df, "t", "day", 3, dt.datetime(2021, 1, 3)).count() == 0
    seq = spark.createDataFrame([(0,), (2,), (4,), (8,), (8,), (None,)], "v int")
    bad = sorted(tuple(r) for r in checks.check_sequential_values(seq, "v", 2).collect())
    assert bad == [(8, 4), (8, 8)]


def test_mutually_exclusive_ranges(spark):
    rows = [
        (1, 1, dt.date(2020, 1, 1), dt.date(2020, 2, 1)),
        (2, 1, dt.date(2020, 2, 1), dt.date(2020, 3, 1)),
        (3, 1, dt.date(2020, 2, 15), dt.date(2020, 4, 1)),
        (4, 1, dt.date(2020, 5, 1), None),
        (5, 2, dt.date(2020, 1, 1), dt.date(2020, 1, 1)),
        (6, 2, None, dt.date(2020, 1, 9)),
    ]
    df = spark.createDataFrame(rows, "sid int, cust int, lo date, hi date")
    out = checks.check_mutually_exclusive_ranges(
        df, "lo", "hi", ["cust"], open_upper="9999-12-31", tiebreak=["sid"], keep=["sid"]
    )
    got = {r["sid"]: (r["lower_not_below_upper"], r["overlaps_next"]) for r in out.collect()}
    assert got == {2: (False, True), 5: (True, True), 6: (True, False)}
    assert checks.check_assert_equal(
        spark.createDataFrame([("a", "a"), ("a", "b"), (None, "b")], "x string, y string"), "x", "y"
    ).count() == 1
    assert checks.check_unique_combination(
        spark.createDataFrame([(1, None), (1, None), (1, "a")], "k int, m string"), ["k", "m"]
    ).count() == 1
    assert F is not None
