"""Column transforms and reshaping on small built rows with edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit.functions import dates, hashing, numeric, strings, urls
from martkit.operators.reshape import column_values, pivot_columns, slugify, star, unpivot
from martkit.plans import columns, relational
from martkit.sources.generators import date_spine, generate_series
from martkit.sources.relations import find_tables, like_to_regex, union_relations
from martkit.sources.tables import read_table


def test_datediff_counts_boundaries(spark):
    rows = [
        (dt.datetime(2019, 12, 31, 23, 59, 59, 999999), dt.datetime(2020, 1, 1), "year", 1),
        (dt.datetime(2019, 12, 31), dt.datetime(2019, 12, 27), "week", -1),
        (dt.datetime(2018, 1, 6), dt.datetime(2018, 1, 7), "week", 1),
        (dt.datetime(2018, 1, 7), dt.datetime(2018, 1, 13), "week", 0),
        (dt.datetime(2018, 3, 31), dt.datetime(2018, 4, 1), "quarter", 1),
        (dt.datetime(2018, 1, 1, 10, 59), dt.datetime(2018, 1, 1, 11, 0), "hour", 1),
        (dt.datetime(2018, 1, 1, 0, 0, 0, 999), dt.datetime(2018, 1, 1, 0, 0, 0, 1000), "millisecond", 1),
        (dt.datetime(1969, 12, 31, 23), dt.datetime(1970, 1, 1, 1), "hour", 2),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, part string, want long")
    for r in df.collect():
        got = spark.createDataFrame([(r["a"], r["b"])], "a timestamp_ntz, b timestamp_ntz").select(
            dates.datediff("a", "b", r["part"])
        ).first()[0]
        assert got == r["want"], (r["part"], r["a"], r["b"], got)


def test_dateadd_trunc_and_last_day(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.datetime(2018, 5, 17, 13, 45, 7))], "d date, t timestamp_ntz")
    r = df.select(
        dates.dateadd("month", 1, "d").alias("m"),
        dates.dateadd("hour", -36, "d").alias("h"),
        dates.date_trunc("month", "t").alias("tm"),
        dates.date_trunc("hour", "t").alias("th"),
        dates.last_day(F.lit(dt.date(2018, 1, 2)), "quarter").alias("q"),
        dates.last_day(F.lit(dt.date(2018, 1, 2)), "year").alias("y"),
    ).first()
    assert r["m"] == dt.datetime(2020, 2, 29) and r["h"] == dt.datetime(2020, 1, 29, 12)
    assert r["tm"] == dt.datetime(2018, 5, 1) and r["th"] == dt.datetime(2018, 5, 17, 13)
    assert r["q"] == dt.date(2018, 3, 31) and r["y"] == dt.date(2018, 12, 31)


def test_string_functions(spark):
    df = spark.createDataFrame([("a|b|c", "abcdef", None)], "p string, s string, n string")
    r = df.select(
        strings.split_part("p", "|", 2).alias("sp"),
        strings.split_part("p", "|", 9).alias("past"),
        strings.right("s", 0).alias("r0"),
        strings.position("z", "s").alias("pos"),
        strings.length("s").alias("len"),
        strings.concat("s", "n").alias("cat"),
        strings.replace("s", "cd", "").alias("rep"),
        strings.safe_cast(F.lit("12x"), "bigint").alias("bad"),
        strings.cast_bool_to_text(F.lit(None).cast("boolean")).alias("nb"),
    ).first()
    assert (r["sp"], r["past"], r["r0"], r["pos"], r["len"]) == ("b", "", "", 0, 6)
    assert r["cat"] is None and r["rep"] == "abef" and r["bad"] is None and r["nb"] is None


def test_hashes(spark):
    df = spark.createDataFrame([("a", "b", "c"), (None, None, None)], "x string, y string, z string")
    rows = df.select(hashing.hash_md5("x").alias("h"), hashing.surrogate_key("x", "y", "z").alias("k")).collect()
    assert rows[0]["h"] == "0cc175b9c0f1b6a831c399e269772661"
    assert rows[0]["k"] == "7b193b3d33184464106f41ddf733783b"
    assert rows[1]["h"] is None and rows[1]["k"] == spark.range(1).select(F.md5(F.lit("--"))).first()[0]


def test_numeric_functions(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,)], "v double")
    assert [r[0] for r in df.select(numeric.width_bucket("v", 200000.0, 600000.0, 4)).collect()] == [0, 3, 5]
    d = spark.range(1).select(
        numeric.haversine_distance(F.lit(48.864716), F.lit(2.349014), F.lit(52.379189), F.lit(4.899431), "mi").alias("mi"),
        numeric.haversine_distance(F.lit(48.864716), F.lit(2.349014), F.lit(52.379189), F.lit(4.899431), "km").alias("km"),
        numeric.safe_add(F.lit(None).cast("int"), F.lit(None).cast("int")).alias("z"),
    ).first()
    assert round(d["mi"]) == 267 and round(d["km"]) == 430 and d["z"] == 0


def test_url_functions(spark):
    # made-up URLs for the test
    rows = [
        ("https://Shop.Example.com:8080/products/tea?utm_source=news&ref=x#top",),
        ("android-app://com.shop.app/https/shop.example.com/cart",),
        ("shop.example.com?q=1",),
        ("shop.example.com",),
        ("http://shop.example.com/a/b#frag?source=z&utm_source=",),
    ]
    df = spark.createDataFrame(rows, "u string")
    got = [tuple(r) for r in df.select(urls.url_host("u"), urls.url_path("u"), urls.url_parameter("u", "utm_source")).collect()]
    assert got[0] == ("Shop.Example.com:8080", "products/tea", "news")
    assert got[1][0] == "com.shop.app"
    assert got[2] == ("shop.example.com", "", None)
    assert got[3] == ("shop.example.com", "shop.example.com", None)
    assert got[4][1] == "a/b#frag" and got[4][2] is None


def test_reshape(spark):
    df = spark.createDataFrame([(1, "S", "red", True), (2, "M", None, None)], "id int, size string, color string, ok boolean")
    assert [c for c in df.select(*star(df, except_=["COLOR"], prefix="p_")).columns] == ["p_id", "p_size", "p_ok"]
    long = unpivot(df, exclude=["id"], remove=["size"])
    assert long.count() == 4 and {r["value"] for r in long.where("id = 1").collect()} == {"red", "true"}
    assert slugify("blue's") == "blues" and slugify(" coupon") == "_coupon" and slugify("a - b") == "a_b"
    piv = df.groupBy().agg(*pivot_columns("size", ["S", "L"])).first()
    assert (piv["s"], piv["l"]) == (1, 0)
    cv = [tuple(r) for r in column_values(spark.createDataFrame([("g",), ("g",), (None,), ("a",), (None,)], "f string"), "f").collect()]
    assert cv == [("g", 2, 1), (None, 2, 2), ("a", 1, 3)]


def test_generators(spark):
    assert [r[0] for r in generate_series(spark, 10).collect()] == list(range(1, 11))
    spine = [r[0] for r in date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()]
    assert len(spine) == 9 and spine[-1] == dt.date(2018, 1, 9)
    months = date_spine(spark, "month", dt.date(2018, 1, 1), dt.date(2018, 3, 15)).count()
    assert months == 2


def test_union_relations_first_seen_types(spark):
    a = spark.createDataFrame([(1, "x", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "blue", 3)], "id int, favorite_color string, favorite_number int")
    out = union_relations([("a", a), ("b", b)])
    assert out.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert like_to_regex("Shop_%").match("shop_events") and not like_to_regex("shop_%").match("shop")
    a.createOrReplaceTempView("events_x_1")
    b.createOrReplaceTempView("EVENTS_X_2")
    assert find_tables(spark, "events_x_%", exclude="%2") == ["events_x_1"]


def test_queries_that_read_the_clock(spark, small_dir):
    ages = columns.order_age_now(spark, small_dir).join(read_table(spark, small_dir, "raw_orders").dropDuplicates(["id"]), "id")
    row = ages.where("order_date is not null").first()
    assert row["age_days"] == (row["as_of"].date() - row["order_date"]).days > 0
    lag = columns.load_lag_utc(spark, small_dir).join(read_table(spark, small_dir, "raw_orders").groupBy("id").agg(F.max("_loaded_at").alias("at"), F.count("*").alias("n")).where("n = 1"), "id").first()
    assert lag["hours_since_load"] == (lag["now_utc"] - lag["at"]) // dt.timedelta(hours=1)
    assert abs(lag["now_utc"] - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(minutes=5)


def test_any_payment_method_is_one_of_the_order(spark, small_dir):
    methods = read_table(spark, small_dir, "raw_payments").groupBy("order_id").agg(F.collect_set("payment_method").alias("ms"), F.count("*").alias("n"))
    got = relational.any_value_per_order(spark, small_dir).join(methods, "order_id").collect()
    assert got and all(r["payments"] == r["n"] and (r["some_method"] in r["ms"] or not r["ms"]) for r in got)
