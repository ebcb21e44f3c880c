"""Jobs about buyers: which campaign brought an order, and how cohorts of buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.urls import url_parameter
from martkit.operators.asof import join_latest_before
from martkit.plans.marts import ORDERS_MART_CTE, orders_mart_from
from martkit.plans.staging import MONEY
from martkit.sources.tables import read_table


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the campaign visit that last brought its customer to the shop, up to the day of the order."""
    views = read_table(spark, folder, "page_views").where("customer_id is not null")
    touches = views.select(
        "customer_id", "view_id", F.col("viewed_at").alias("touched_at"),
        url_parameter("url", "utm_source").alias("utm_source"), url_parameter("url", "utm_campaign").alias("utm_campaign"),
    ).where("utm_source is not null").dropDuplicates(["view_id"])
    orders = orders_mart_from(spark, folder).select("order_id", "customer_id", "order_date", "amount")
    dated = orders.withColumn("day_end", F.date_add("order_date", 1).cast("timestamp_ntz"))
    found = join_latest_before(dated, touches, "customer_id", "day_end", "touched_at", "view_id", "touch")
    touch = [F.col(f"touch.{c}").alias(c) for c in ("view_id", "touched_at", "utm_source", "utm_campaign")]
    return found.select(*orders.columns, *touch)


ORDER_ATTRIBUTION_SQL = (
    ORDERS_MART_CTE
    + """
, touches as (
    select distinct view_id, customer_id, viewed_at, nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') as utm_source,
        nullif(split_part(split_part(url, 'utm_campaign=', 2), '&', 1), '') as utm_campaign
    from page_views where customer_id is not null
), last_touch as (
    select order_id, max(struct_pack(viewed_at, view_id, utm_source, utm_campaign)) as t
    from orders_mart o join touches t on t.customer_id = o.customer_id and t.viewed_at < o.order_date + interval 1 day
    where utm_source is not null group by order_id
)
select order_id, customer_id, order_date, amount, t.view_id, t.viewed_at, t.utm_source, t.utm_campaign
from orders_mart left join last_touch using (order_id)
"""
)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of buyers by first order: who orders again, and for how much, in each month after it."""
    orders = orders_mart_from(spark, folder).where("customer_id is not null and order_date is not null")
    active = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("amount").alias("spent"))
    firsts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    cells = active.join(firsts, "customer_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent")
    )
    # A calendar for each cohort, from its own first month to the last month of all.
    last = cells.agg(F.max("month").alias("last_month"))
    sizes = cells.where("month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    months = F.months_between("last_month", "cohort_month").cast("int")
    calendar = sizes.crossJoin(F.broadcast(last)).withColumn("months_since", F.explode(F.sequence(F.lit(0), months)))
    calendar = calendar.withColumn("month", F.add_months("cohort_month", F.col("months_since")))
    return calendar.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        F.coalesce("active_customers", F.lit(0).cast("long")).alias("active_customers"),
        F.coalesce(F.col("spent"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


CUSTOMER_RETENTION_SQL = (
    ORDERS_MART_CTE
    + """
, bought as (
    select *, date_trunc('month', order_date)::date as month, date_trunc('month', min(order_date) over (partition by customer_id))::date as cohort_month
    from orders_mart where customer_id is not null and order_date is not null
), calendar as (
    select cohort_month, count(distinct customer_id) as cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, (select max(month) from bought)))) as months_since
    from bought group by cohort_month
)
select c.cohort_month, months_since, cohort_size, count(distinct customer_id), cast(coalesce(sum(amount), 0) as decimal(28,2))
from calendar c left join bought b on b.cohort_month = c.cohort_month and b.month = c.cohort_month + to_months(months_since::int)
group by all
"""
)
