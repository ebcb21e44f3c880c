"""Column-transform jobs over the shop feeds: names, ids, URLs, dates, amounts.

Each job applies native Column expressions to a whole table, so it runs as one scan inside
whole-stage code generation, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import dates, hashing, numeric, strings, urls
from martkit.operators.reshape import nullcheck_columns as _nullcheck_columns
from martkit.operators.reshape import nullcheck_table as _nullcheck_table
from martkit.plans.marts import ORDERS_MART_CTE, orders_mart_from
from martkit.plans.staging import MONEY, staged_payments
from martkit.sources.tables import read_table


def concat_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display name ``first_name || ' ' || last_name``; NULL if either part is NULL."""
    c = read_table(spark, folder, "raw_customers")
    return c.select("id", strings.concat("first_name", F.lit(" "), "last_name").alias("full_name"))


CONCAT_NAMES_SQL = "select id, first_name || ' ' || last_name as full_name from raw_customers"


def name_length(spark: SparkSession, folder: str) -> DataFrame:
    """Characters (code points) in each first name, to find blank and oversized names."""
    c = read_table(spark, folder, "raw_customers")
    return c.select("id", "first_name", strings.length("first_name").alias("name_length"))


NAME_LENGTH_SQL = "select id, first_name, length(first_name) as name_length from raw_customers"


def url_query_position(spark: SparkSession, folder: str) -> DataFrame:
    """1-based position of the first ``?`` in each page-view URL; 0 without one."""
    v = read_table(spark, folder, "page_views")
    return v.select("view_id", strings.position("?", "url").alias("query_pos"))


URL_QUERY_POSITION_SQL = "select view_id, instr(url, '?') as query_pos from page_views"


def replace_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method label: ``_`` becomes a space, then every ``card`` is deleted."""
    p = read_table(spark, folder, "raw_payments")
    label = strings.replace(strings.replace("payment_method", "_", " "), "card", "")
    return p.select("id", label.alias("method_label"))


REPLACE_CHARS_SQL = "select id, replace(replace(payment_method, '_', ' '), 'card', '') as method_label from raw_payments"


def right_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Last four characters of each order id's decimal text, for masked display."""
    o = read_table(spark, folder, "raw_orders")
    return o.select("id", strings.right(F.col("id").cast("string"), 4).alias("id_tail"))


RIGHT_CHARS_SQL = "select id, right(cast(id as varchar), 4) as id_tail from raw_orders"


def split_part(spark: SparkSession, folder: str) -> DataFrame:
    """The 4th ``/``-separated part of each URL: the first path segment after a scheme's host."""
    v = read_table(spark, folder, "page_views")
    return v.select("view_id", strings.split_part("url", "/", 4).alias("segment"))


SPLIT_PART_SQL = "select view_id, split_part(url, '/', 4) as segment from page_views"


def hash_md5(spark: SparkSession, folder: str) -> DataFrame:
    """Hex MD5 of each last name as given, to pseudonymise it."""
    c = read_table(spark, folder, "raw_customers")
    return c.select("id", hashing.hash_md5("last_name").alias("last_name_hash"))


HASH_MD5_SQL = "select id, md5(last_name) as last_name_hash from raw_customers"


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Payment surrogate key: MD5 of ``order_id-payment_method-amount``, NULLs as ``''``."""
    p = read_table(spark, folder, "raw_payments")
    return p.select("id", hashing.surrogate_key("order_id", "payment_method", "amount").alias("payment_key"))


SURROGATE_KEY_SQL = """
select id, md5(coalesce(cast(order_id as varchar), '') || '-' || coalesce(payment_method, '') || '-'
    || coalesce(cast(amount as varchar), '')) as payment_key
from raw_payments
"""


def safe_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Text user ids of the February export as 64-bit integers; NULL where not a number."""
    e = read_table(spark, folder, "shop_events_2018_02")
    return e.select("user_id", strings.safe_cast("user_id", "bigint").alias("user_id_num"), "event_at")


SAFE_CAST_SQL = """
select user_id, case when regexp_full_match(trim(user_id), '[+-]?[0-9]+') then try_cast(trim(user_id) as bigint) end
    as user_id_num, event_at
from shop_events_2018_02
"""


def cast_bool_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each payment is a refund, as the text ``'true'`` or ``'false'``."""
    p = read_table(spark, folder, "raw_payments")
    return p.select("id", strings.cast_bool_to_text(F.col("amount") < 0).alias("is_refund"))


CAST_BOOL_TO_TEXT_SQL = "select id, cast(amount < 0 as varchar) as is_refund from raw_payments"


def url_enrich_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and campaign parameters parsed from each page-view URL."""
    v = read_table(spark, folder, "page_views")
    return v.select(
        "view_id",
        urls.url_host("url").alias("host"),
        urls.url_path("url").alias("path"),
        urls.url_parameter("url", "utm_source").alias("utm_source"),
        urls.url_parameter("url", "utm_medium").alias("utm_medium"),
        urls.url_parameter("url", "utm_campaign").alias("utm_campaign"),
    )


_HOST_SQL = "split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1)"
_STRIPPED_SQL = "replace(replace(url, 'http://', ''), 'https://', '')"

URL_ENRICH_PAGE_VIEWS_SQL = f"""
select view_id, {_HOST_SQL} as host,
    case
        when instr(s, '/') > 0 then split_part(substr(s, instr(s, '/') + 1), '?', 1)
        when instr(s, '?') > 0 then ''
        else s
    end as path,
    nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') as utm_source,
    nullif(split_part(split_part(url, 'utm_medium=', 2), '&', 1), '') as utm_medium,
    nullif(split_part(split_part(url, 'utm_campaign=', 2), '&', 1), '') as utm_campaign
from (select *, {_STRIPPED_SQL} as s from page_views)
"""


def date_trunc_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view times truncated to the start of their day and of their month."""
    v = read_table(spark, folder, "page_views")
    return v.select(
        "view_id",
        dates.date_trunc("day", "viewed_at").alias("view_day"),
        dates.date_trunc("month", "viewed_at").alias("view_month"),
    )


DATE_TRUNC_VIEWS_SQL = """
select view_id, date_trunc('day', viewed_at)::timestamp as view_day, date_trunc('month', viewed_at)::timestamp as view_month
from page_views
"""


def dateadd_due(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription renewal (start + 1 month, clamped to month end) and reminder (start - 36 h)."""
    s = read_table(spark, folder, "subscriptions")
    return s.select(
        "subscription_id",
        dates.dateadd("month", 1, "valid_from").alias("next_renewal"),
        dates.dateadd("hour", -36, "valid_from").alias("reminder_at"),
    )


DATEADD_DUE_SQL = """
select subscription_id, cast(valid_from + interval 1 month as timestamp) as next_renewal,
    cast(valid_from as timestamp) - interval 36 hour as reminder_at
from subscriptions
"""


def datediff_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar boundaries crossed from order date (midnight) to load time, in six date parts."""
    o = read_table(spark, folder, "raw_orders")
    a, b = F.col("order_date"), F.col("_loaded_at")
    return o.select(
        "id",
        dates.datediff(a, b, "day").alias("days"),
        dates.datediff(a, b, "week").alias("weeks"),
        dates.datediff(a, b, "month").alias("months"),
        dates.datediff(a, b, "quarter").alias("quarters"),
        dates.datediff(a, b, "year").alias("years"),
        dates.datediff(a, b, "hour").alias("hours"),
    )


DATEDIFF_PARTS_SQL = """
select id,
    date_diff('day', order_date, cast(_loaded_at as date)) as days,
    date_diff('day', cast(order_date - (dayofweek(order_date)) * interval 1 day as date),
        cast(cast(_loaded_at as date) - (dayofweek(_loaded_at)) * interval 1 day as date)) // 7 as weeks,
    (year(_loaded_at) * 12 + month(_loaded_at)) - (year(order_date) * 12 + month(order_date)) as months,
    (year(_loaded_at) * 4 + quarter(_loaded_at)) - (year(order_date) * 4 + quarter(order_date)) as quarters,
    year(_loaded_at) - year(order_date) as years,
    date_diff('day', order_date, cast(_loaded_at as date)) * 24 + hour(_loaded_at) as hours
from raw_orders
"""


def last_day_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Last date of the month, quarter and year of each order date."""
    o = read_table(spark, folder, "raw_orders")
    return o.select(
        "id",
        dates.last_day("order_date", "month").alias("month_end"),
        dates.last_day("order_date", "quarter").alias("quarter_end"),
        dates.last_day("order_date", "year").alias("year_end"),
    )


LAST_DAY_PERIODS_SQL = """
select id, last_day(order_date) as month_end,
    cast(date_trunc('quarter', order_date) + interval 3 month - interval 1 day as date) as quarter_end,
    cast(date_trunc('year', order_date) + interval 12 month - interval 1 day as date) as year_end
from raw_orders
"""


def order_age_now(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each order in whole days at the run's current local timestamp."""
    o = read_table(spark, folder, "raw_orders")
    now = dates.current_timestamp()
    return o.select(
        "id", now.alias("as_of"), F.date_diff(F.to_date(now), F.col("order_date")).cast("int").alias("age_days")
    )


def load_lag_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Whole hours from each order row's load time to now in UTC."""
    o = read_table(spark, folder, "raw_orders")
    now = dates.current_timestamp_in_utc()
    elapsed = dates.datediff(F.col("_loaded_at"), now, "microsecond")
    hours = ((elapsed - F.pmod(elapsed, F.lit(3_600_000_000))) / F.lit(3_600_000_000)).cast("bigint")
    return o.select("id", now.alias("now_utc"), hours.alias("hours_since_load"))


def safe_add_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the four method amounts of each order with NULL taken as 0."""
    m = orders_mart_from(spark, folder)
    total = numeric.safe_add("credit_card_amount", "coupon_amount", "bank_transfer_amount", "gift_card_amount")
    return m.select("order_id", total.cast(MONEY).alias("method_total"))


SAFE_ADD_AMOUNTS_SQL = (
    ORDERS_MART_CTE
    + """
select order_id, cast(coalesce(credit_card_amount, 0) + coalesce(coupon_amount, 0) + coalesce(bank_transfer_amount, 0)
    + coalesce(gift_card_amount, 0) as decimal(28,2)) as method_total
from orders_mart
"""
)


def payment_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments per equal-width amount bucket: 10 buckets over [0, 100), 0 below, 11 above."""
    p = staged_payments(read_table(spark, folder, "raw_payments"))
    bucket = numeric.width_bucket("amount", 0.0, 100.0, 10).cast("bigint")
    return p.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("payments"))


PAYMENT_AMOUNT_HISTOGRAM_SQL = """
with p as (
    select cast(amount / 100 as decimal(28,2)) as amount
    from (select *, row_number() over (partition by id order by _loaded_at desc) as rn from raw_payments) where rn = 1
)
select case when amount is null then null when amount < 0 then 0 when amount >= 100 then 11
    else cast(floor(amount / 10) as bigint) + 1 end as bucket, count(*) as payments
from p group by 1
"""


def nullcheck_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Customer feed with ``''`` turned into NULL in first and last names."""
    return _nullcheck_columns(read_table(spark, folder, "raw_customers"), ["first_name", "last_name"])


NULLCHECK_COLUMNS_SQL = "select id, nullif(first_name, '') as first_name, nullif(last_name, '') as last_name, _loaded_at from raw_customers"


def nullcheck_table(spark: SparkSession, folder: str) -> DataFrame:
    """Page views with ``''`` turned into NULL in every text column."""
    return _nullcheck_table(read_table(spark, folder, "page_views"))


NULLCHECK_TABLE_SQL = """
select view_id, customer_id, viewed_at, received_at, nullif(url, '') as url, nullif(referrer, '') as referrer, lat, lon
from page_views
"""
