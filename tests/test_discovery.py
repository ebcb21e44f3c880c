"""Tables found in a folder by name, and value lists in a chosen order, on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.operators.reshape import ordered_values
from martkit.plans.relational import union_shards_by_pattern, union_shards_by_prefix


def test_every_shard_in_the_folder_is_found(spark, tmp_path):
    for month in ("01", "02", "03", "04"):
        spark.range(1).selectExpr("id as user_id").write.parquet(f"{tmp_path}/shop_events_2018_{month}.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/stores.parquet")
    found = [r[0] for r in union_shards_by_pattern(spark, str(tmp_path)).collect()]
    assert sorted(found) == [f"shop_events_2018_0{k}" for k in (1, 2, 3, 4)]
    found = [r[0] for r in union_shards_by_prefix(spark, str(tmp_path)).collect()]
    assert sorted(found) == [f"shop_events_2018_0{k}" for k in (1, 3, 4)]


def test_values_in_a_chosen_order(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5), ("b", None), (None, 5), ("c", None), ("", 5)], "v string, n int")
    ranked = ordered_values(spark, df, "v", F.sum("n"), descending=True)
    assert [r["value"] for r in ranked.orderBy("rank").collect()] == ["", "b", None, "a", "c"]
    for table in (None, df.limit(0)):
        assert ordered_values(spark, table, "v", default=("z", "y")).orderBy("rank").collect() == [(1, "z"), (2, "y")]
