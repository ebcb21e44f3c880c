"""Web-traffic and subscription jobs: campaign traffic, collector lateness, coverage days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.dates import datediff
from martkit.functions.urls import url_host, url_parameter
from martkit.sources.tables import read_table

COVERAGE_END = "2021-01-01"


def _views_once(spark: SparkSession, folder: str) -> DataFrame:
    """Page views with exact repeats collapsed (rows with the same ``view_id`` are copies)."""
    return read_table(spark, folder, "page_views").dropDuplicates(["view_id"])


def traffic_by_host_and_source(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct signed-in visitors per parsed host and ``utm_source``."""
    v = _views_once(spark, folder).select(
        url_host("url").alias("host"), url_parameter("url", "utm_source").alias("utm_source"), "customer_id"
    )
    return v.groupBy("host", "utm_source").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("customer_id").alias("customers")
    )


TRAFFIC_BY_HOST_AND_SOURCE_SQL = """
with v as (select * from (select *, row_number() over (partition by view_id) as rn from page_views) where rn = 1)
select split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as host,
    nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') as utm_source,
    count(*) as views, count(distinct customer_id) as customers
from v group by 1, 2
"""


def late_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per view day: views, views received over an hour late, and the largest delay in seconds."""
    v = _views_once(spark, folder)
    delay_us = datediff("viewed_at", "received_at", "microsecond")
    delay_s = ((delay_us - F.pmod(delay_us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    return v.groupBy(F.to_date("viewed_at").alias("view_day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(delay_us > F.lit(3_600_000_000)).alias("late_views"),
        F.max(delay_s).alias("max_delay_seconds"),
    )


LATE_PAGE_VIEWS_SQL = """
with v as (select * from (select *, row_number() over (partition by view_id) as rn from page_views) where rn = 1)
select cast(viewed_at as date) as view_day, count(*) as views,
    count(*) filter (where received_at - viewed_at > interval 1 hour) as late_views,
    max(floor(epoch_us(received_at - viewed_at) / 1000000))::bigint as max_delay_seconds
from v group by 1
"""


def coverage_days(subscriptions: DataFrame, open_end: str = COVERAGE_END, keys: list[str] | None = None) -> DataFrame:
    """Per ``keys`` (default customer): distinct days covered by a valid period, and periods used.

    Valid periods have a start and ``valid_from < valid_to`` (an open end counts as
    ``open_end``). Periods are merged into islands: ordered by start within each customer, a
    period opens a new island when it starts after the running maximum end of the earlier
    ones; island lengths are then summed.
    """
    end = F.coalesce(F.col("valid_to"), F.lit(open_end).cast("date"))
    valid = subscriptions.where(F.col("valid_from").isNotNull()).withColumn("_end", end).where(
        F.col("valid_from") < F.col("_end")
    )
    keys = keys or ["customer_id"]
    w = Window.partitionBy(*keys).orderBy("valid_from", "_end", "subscription_id")
    reach = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = valid.withColumn("_reach", reach).withColumn(
        "_island", F.sum(F.when(F.col("_reach").isNull() | (F.col("valid_from") > F.col("_reach")), 1).otherwise(0)).over(w)
    )
    islands = flagged.groupBy(*keys, "_island").agg(
        F.min("valid_from").alias("_lo"), F.max("_end").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    return islands.groupBy(*keys).agg(
        F.sum(F.date_diff("_hi", "_lo")).cast("bigint").alias("covered_days"), F.sum("_n").alias("periods")
    )


def subscription_coverage_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days each customer was covered by a valid subscription, overlaps counted once."""
    return coverage_days(read_table(spark, folder, "subscriptions"))


def coverage_days_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Days each customer was covered by each box plan, overlaps within a plan counted once."""
    return coverage_days(read_table(spark, folder, "subscriptions"), keys=["customer_id", "plan"])


COVERAGE_DAYS_BY_PLAN_SQL = """
with s as (
    select customer_id, plan, valid_from, coalesce(valid_to, date '2021-01-01') as valid_to
    from subscriptions where valid_from is not null and valid_from < coalesce(valid_to, date '2021-01-01')
), d as (
    select customer_id, plan, unnest(generate_series(valid_from, valid_to - 1, interval 1 day)) as day from s
)
select s.customer_id, s.plan, c.covered_days, count(*) as periods
from s join (select customer_id, plan, count(distinct day) as covered_days from d group by customer_id, plan) c
    using (customer_id, plan)
group by s.customer_id, s.plan, c.covered_days
"""


SUBSCRIPTION_COVERAGE_DAYS_SQL = """
with s as (
    select customer_id, valid_from, coalesce(valid_to, date '2021-01-01') as valid_to
    from subscriptions where valid_from is not null and valid_from < coalesce(valid_to, date '2021-01-01')
), d as (
    select customer_id, unnest(generate_series(valid_from, valid_to - 1, interval 1 day)) as day from s
)
select s.customer_id, c.covered_days, count(*) as periods
from s join (select customer_id, count(distinct day) as covered_days from d group by customer_id) c using (customer_id)
group by s.customer_id, c.covered_days
"""


def page_view_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of signed-in customers: views of one day with less than 30 minutes between neighbours.

    Windows cover one customer's day, so the guest account's views are spread over its days.
    """
    v = read_table(spark, folder, "page_views").where(F.col("customer_id").isNotNull())
    v = v.select("view_id", "customer_id", "viewed_at", F.to_date("viewed_at").alias("view_day")).dropDuplicates(["view_id"])
    in_day = Window.partitionBy("customer_id", "view_day").orderBy("viewed_at")
    before = F.lag("viewed_at").over(in_day)
    starts = before.isNull() | (F.col("viewed_at") >= before + F.expr("interval 30 minutes"))
    v = v.withColumn("_starts", starts.cast("int"))
    v = v.withColumn("session_no", F.sum("_starts").over(in_day).cast("int"))
    return v.groupBy("customer_id", "view_day", "session_no").agg(
        F.min("viewed_at").alias("started_at"), F.max("viewed_at").alias("ended_at"), F.count(F.lit(1)).alias("views")
    )


PAGE_VIEW_SESSIONS_SQL = """
with v as (
    select distinct view_id, customer_id, viewed_at, cast(viewed_at as date) as view_day
    from page_views where customer_id is not null
), s as (
    select *, coalesce(viewed_at - lag(viewed_at) over w >= interval 30 minutes, true) as starts
    from v window w as (partition by customer_id, view_day order by viewed_at, view_id)
), n as (
    select *, sum(starts::int) over (partition by customer_id, view_day order by viewed_at, view_id) as session_no from s
)
select customer_id, view_day, cast(session_no as int) as session_no, min(viewed_at) as started_at,
    max(viewed_at) as ended_at, count(*) as views
from n group by all
"""
