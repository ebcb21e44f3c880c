"""As-of joins against brute force with a hot key, and column profiles of awkward values."""

from __future__ import annotations

import random

from martkit.operators.asof import join_latest_before
from martkit.operators.profile import profile_columns


def test_latest_earlier_row_of_a_hot_key(spark):
    r = random.Random(5)
    key = lambda: r.choice([1, 1, 1, 1, 2, 3, 4, None])
    left = [(i, key(), r.choice([None, *range(40)])) for i in range(300)]
    right = [(i, key(), r.randrange(40), r.choice("abc")) for i in range(200)]
    want = {}
    for i, k, t in left:
        before = [(u, n, v) for n, c, u, v in right if k is not None and c == k and t is not None and u < t]
        want[i] = max(before)[1:] if before else None
    a, b = spark.createDataFrame(left, "i int, k int, t int"), spark.createDataFrame(right, "n int, k int, u int, v string")
    for buckets in (1, 7):
        got = join_latest_before(a, b, "k", "t", "u", "n", "touch", buckets).collect()
        assert len(got) == len(left)
        assert {r["i"]: r["touch"] and (r["touch"]["n"], r["touch"]["v"]) for r in got} == want


def test_empty_sides(spark):
    a, b = spark.createDataFrame([(1, 1, 1)], "i int, k int, t int"), spark.createDataFrame([], "n int, k int, u int")
    assert join_latest_before(a, b, "k", "t", "u", "n", "touch").first()["touch"] is None
    assert join_latest_before(a.limit(0), b, "k", "t", "u", "n", "touch").collect() == []


def test_profile_of_awkward_values(spark):
    nan = float("nan")
    rows = [(0.0, "", "x" * 100), (-0.0, " \t", "x" * 101), (nan, "é", "x" * 100), (-nan, "é", None), (None, "\n", None), (1.5, None, "X")]
    df = spark.createDataFrame(rows, "d double, `a b` string, long string")
    got = {r["column_name"]: tuple(r)[2:] for r in profile_columns(df, "t").collect()}
    assert got == {"d": (6, 1, None, 3), "a b": (6, 1, 2, 5), "long": (6, 2, 0, 3)}
    empty = profile_columns(df.limit(0), "t").collect()
    assert sorted(tuple(r)[1:] for r in empty) == [("a b", 0, 0, 0, 0), ("d", 0, 0, None, 0), ("long", 0, 0, 0, 0)]
