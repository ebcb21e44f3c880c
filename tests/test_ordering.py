"""Range-bucket windows against plain Spark windows, on built rows with a hot key and ties."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.operators.ordering import add_dense_ids, add_neighbours, with_range_buckets


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of all rows belong to customer 1, the hot key
        cust = 1 if i % 3 == 0 else rnd.randint(2, 60)
        rows.append((i, cust, rnd.randint(0, 400), rnd.choice(["a", "b", None])))
    return rows


def test_neighbours_match_window_with_hot_key(spark):
    df = spark.createDataFrame(_rows(), "id bigint, cust bigint, day int, tag string").repartition(5)
    for direction, fn in [("previous", F.lag), ("next", F.lead)]:
        got = add_neighbours(df, ["cust"], ["day", "id"], ["id", "tag"], direction, num_buckets=16)
        w = Window.partitionBy("cust").orderBy("day", "id")
        want = df.select("*", fn("id").over(w).alias(f"{direction}_id"), fn("tag").over(w).alias(f"{direction}_tag"))
        assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_global_lag_spans_buckets(spark):
    df = spark.createDataFrame([(i, i // 7) for i in range(2000)], "id bigint, grp bigint")
    got = add_neighbours(df, [], ["grp", "id"], ["id"], "previous", num_buckets=12)
    want = df.select("*", F.lag("id").over(Window.orderBy("grp", "id")).alias("previous_id"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_hot_key_is_split_across_buckets(spark):
    df = spark.createDataFrame(_rows(), "id bigint, cust bigint, day int, tag string")
    dealt = with_range_buckets(df, ["cust", "day", "id"], 16)
    assert dealt.where("cust = 1").select("_range_bucket").distinct().count() >= 3


def test_dense_ids_are_gapless_and_ordered(spark):
    df = spark.createDataFrame([(i * 3 + 1,) for i in range(1500)], "k bigint").repartition(7)
    rows = add_dense_ids(df, ["k"], "id", start=10, num_buckets=9).orderBy("k").collect()
    assert [r["id"] for r in rows] == list(range(11, 1511))


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert add_dense_ids(df, ["k"]).count() == 0
