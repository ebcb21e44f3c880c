"""Relational jobs over the shop feeds: filters, joins, set operations, grouping, ranking.

Every job is one declarative plan: filters and projections reach the Parquet scan, aggregates
are partial, and joins are left for Catalyst and AQE to plan (broadcast when a side is small,
sort-merge otherwise, skewed partitions split at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.dedupe import latest_with_history
from martkit.operators.loads import rows_touched
from martkit.operators.ordering import add_neighbours
from martkit.operators.reshape import column_values as _column_values
from martkit.operators.reshape import group_by_first, ordered_values, pivot_columns, slugify, star, unpivot
from martkit.operators.storage import write_table
from martkit.plans.marts import (
    STAGED_CTES,
    CUSTOMERS_MART_CTE,
    ORDERS_MART_CTE,
    PAYMENT_METHODS,
    customers_mart_from,
    orders_mart_from,
)
from martkit.plans.staging import MONEY, staged_orders, staged_payments
from martkit.session import run_database
from martkit.sources.generators import date_spine as _date_spine
from martkit.sources.generators import generate_series as _generate_series
from martkit.sources.relations import like_prefix, names_like, union_relations
from martkit.sources.tables import read_table, table_names

SHARDS = ["shop_events_2018_01", "shop_events_2018_02", "shop_events_2018_03"]


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Open or returning 2019 orders of known buyers; a NULL predicate drops the row."""
    o = read_table(spark, folder, "raw_orders")
    status = F.col("status")
    pred = (
        F.col("user_id").isNotNull()
        & (F.col("order_date") >= F.lit("2019-01-01").cast("date"))
        & (F.col("order_date") < F.lit("2020-01-01").cast("date"))
        & (status.isin("placed", "shipped") | status.ilike("%return%"))
    )
    return o.where(pred)


FILTER_ORDERS_SQL = """
select * from raw_orders
where user_id is not null and order_date >= date '2019-01-01' and order_date < date '2020-01-01'
  and (status in ('placed', 'shipped') or status ilike '%return%')
"""


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Page views without exact repeat rows (NULLs equal NULLs)."""
    return read_table(spark, folder, "page_views").distinct()


DISTINCT_ROWS_SQL = "select distinct * from page_views"


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows whose non-NULL ``order_id`` matches no order id (an anti join)."""
    p = read_table(spark, folder, "raw_payments")
    o = read_table(spark, folder, "raw_orders").select(F.col("id").alias("order_id"))
    return p.where(F.col("order_id").isNotNull()).join(o, "order_id", "left_anti").select(*p.columns)


ORPHAN_PAYMENTS_SQL = """
select p.* from raw_payments p
where p.order_id is not null and not exists (select 1 from raw_orders o where o.id = p.order_id)
"""


def _before(df: DataFrame, when: str) -> DataFrame:
    return df.where(F.col("_loaded_at") < F.lit(when).cast("timestamp_ntz"))


def _since(df: DataFrame, when: str) -> DataFrame:
    return df.where(F.col("_loaded_at") >= F.lit(when).cast("timestamp_ntz"))


def orders_touched_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders (loaded before 2020) that the 2020-onward batch will replace (a semi join)."""
    raw = read_table(spark, folder, "raw_orders")
    target = staged_orders(_before(raw, "2020-01-01"))
    batch = _since(raw, "2020-01-01")
    return rows_touched(target, batch, "order_id", "id")


ORDERS_TOUCHED_BY_BATCH_SQL = """
with t as (
    select id as order_id, user_id as customer_id, order_date, status
    from (select *, row_number() over (partition by id order by _loaded_at desc) as rn
          from raw_orders where _loaded_at < timestamp '2020-01-01') where rn = 1
)
select * from t where order_id in (select id from raw_orders where _loaded_at >= timestamp '2020-01-01')
"""


def raw_orders_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's latest delivery with its delivery count and first load time."""
    o = read_table(spark, folder, "raw_orders")
    return latest_with_history(o, ["id"], "_loaded_at", "deliveries", "first_loaded_at")


RAW_ORDERS_LATEST_SQL = """
select l.id, l.user_id, l.order_date, l.status, l._loaded_at, h.deliveries, h.first_loaded_at
from (select *, row_number() over (partition by id order by _loaded_at desc) as rn from raw_orders) l
join (select id, cast(count(distinct _loaded_at) as int) as deliveries, min(_loaded_at) as first_loaded_at
      from raw_orders group by id) h using (id)
where l.rn = 1
"""


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each state that the feed delivered for an order, with the time span in which it was current.

    A delivery that repeats the state before it opens no version; a state that comes back is a new one.
    """
    by_load = Window.partitionBy("id").orderBy("_loaded_at")
    state = F.struct("user_id", "order_date", "status")
    o = read_table(spark, folder, "raw_orders").distinct()
    opened = o.withColumn("_opens", ~F.lag(state).over(by_load).eqNullSafe(state)).where("_opens")
    return opened.select(
        F.col("id").alias("order_id"),
        F.row_number().over(by_load).alias("version"),
        F.col("user_id").alias("customer_id"),
        "order_date",
        "status",
        F.col("_loaded_at").alias("valid_from"),
        F.lead("_loaded_at").over(by_load).alias("valid_to"),
    )


ORDER_HISTORY_SQL = """
with d as (
    select *, lag(_loaded_at) over w as before, lag(user_id) over w as u, lag(order_date) over w as o, lag(status) over w as s
    from (select distinct * from raw_orders) window w as (partition by id order by _loaded_at)
)
select id as order_id, cast(row_number() over w as int) as version, user_id as customer_id, order_date, status,
    _loaded_at as valid_from, lead(_loaded_at) over w as valid_to
from d
where before is null or u is distinct from user_id or o is distinct from order_date or s is distinct from status
window w as (partition by id order by _loaded_at)
"""


def _shard(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def union_all_shards(spark: SparkSession, folder: str) -> DataFrame:
    """January and March app events stacked positionally on ``user_id, event, event_at``."""
    cols = ["user_id", "event", "event_at"]
    return _shard(spark, folder, SHARDS[0]).select(*cols).union(_shard(spark, folder, SHARDS[2]).select(*cols))


UNION_ALL_SHARDS_SQL = """
select user_id, event, event_at from shop_events_2018_01
union all
select user_id, event, event_at from shop_events_2018_03
"""


def except_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """User ids with January events and no March events (``EXCEPT DISTINCT``, NULL a value)."""
    jan = _shard(spark, folder, SHARDS[0]).select("user_id")
    mar = _shard(spark, folder, SHARDS[2]).select("user_id")
    return jan.subtract(mar)


EXCEPT_DISTINCT_SQL = "select user_id from shop_events_2018_01 except select user_id from shop_events_2018_03"


def intersect_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """User ids with events in both January and March (``INTERSECT DISTINCT``)."""
    jan = _shard(spark, folder, SHARDS[0]).select("user_id")
    mar = _shard(spark, folder, SHARDS[2]).select("user_id")
    return jan.intersect(mar)


INTERSECT_DISTINCT_SQL = "select user_id from shop_events_2018_01 intersect select user_id from shop_events_2018_03"


def union_shards_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """App-event shards found by a case-insensitive name pattern, unioned by column name."""
    names = names_like(table_names(spark, folder), "shop_events_2018_%")
    return union_relations([(n, read_table(spark, folder, n)) for n in names])


_UNION_SHARDS_SQL = """
select 'shop_events_2018_01' as _source_relation, event_at, user_id, event, cast(null as varchar) as channel
from shop_events_2018_01
{middle}
union all
select 'shop_events_2018_03', event_at, user_id, event, channel from shop_events_2018_03
"""

UNION_SHARDS_BY_PATTERN_SQL = _UNION_SHARDS_SQL.format(
    middle="""union all
select 'shop_events_2018_02', event_at,
    case when regexp_full_match(trim(user_id), '[+-]?[0-9]+') then try_cast(trim(user_id) as bigint) end,
    event, null from shop_events_2018_02"""
)


def union_shards_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """App-event shards sharing a name prefix, minus an excluded shard, unioned by column name."""
    names = names_like(table_names(spark, folder), like_prefix("shop_events_2018_"), exclude="shop_events_2018_02")
    return union_relations([(n, read_table(spark, folder, n)) for n in names])


UNION_SHARDS_BY_PREFIX_SQL = _UNION_SHARDS_SQL.format(middle="")


def generate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Integers ``1..N`` where N is the number of distinct order ids."""
    n = read_table(spark, folder, "raw_orders").agg(F.count_distinct("id")).first()[0]
    return _generate_series(spark, n)


GENERATE_SERIES_SQL = "select * from range(1, (select count(distinct id) from raw_orders) + 1) t(generated_number)"


def _order_date_bounds(spark: SparkSession, folder: str):
    return read_table(spark, folder, "raw_orders").agg(F.min("order_date"), F.max("order_date")).first()


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day from the first order date up to, not including, the last."""
    lo, hi = _order_date_bounds(spark, folder)
    return _date_spine(spark, "day", lo, hi, "date_day")


DATE_SPINE_SQL = """
select cast(d as date) as date_day
from range((select min(order_date) from raw_orders)::timestamp, (select max(order_date) from raw_orders)::timestamp, interval 1 day) t(d)
"""


def daily_orders_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order count and revenue on a gap-free calendar, 0 on days without orders."""
    lo, hi = _order_date_bounds(spark, folder)
    spine = _date_spine(spark, "day", lo, hi, "date_day")
    daily = (
        orders_mart_from(spark, folder)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("date_day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    )
    return spine.join(daily, "date_day", "left").select(
        "date_day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


DAILY_ORDERS_SPINE_SQL = (
    ORDERS_MART_CTE
    + """
, spine as (
    select cast(d as date) as date_day
    from range((select min(order_date) from raw_orders)::timestamp, (select max(order_date) from raw_orders)::timestamp, interval 1 day) t(d)
), daily as (select order_date, count(*) as orders, sum(amount) as revenue from orders_mart group by order_date)
select s.date_day, coalesce(d.orders, 0) as orders, cast(coalesce(d.revenue, 0) as decimal(28,2)) as revenue
from spine s left join daily d on d.order_date = s.date_day
"""
)


def star_select(spark: SparkSession, folder: str) -> DataFrame:
    """Payment columns except ``_loaded_at``, renamed ``pay_<name>_v1``."""
    p = read_table(spark, folder, "raw_payments")
    return p.select(*star(p, except_=["_LOADED_AT"], prefix="pay_", suffix="_v1"))


STAR_SELECT_SQL = """
select id as pay_id_v1, order_id as pay_order_id_v1, payment_method as pay_payment_method_v1, amount as pay_amount_v1
from raw_payments
"""


def unpivot_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order mart from wide to long: one row per order and amount column, values as text."""
    m = orders_mart_from(spark, folder)
    return unpivot(m, "string", exclude=["order_id", "customer_id"], remove=["order_date", "status"])


UNPIVOT_ORDERS_SQL = (
    ORDERS_MART_CTE
    + """
select order_id, customer_id, field_name, value from (
    select order_id, customer_id, 'credit_card_amount' as field_name, cast(credit_card_amount as varchar) as value, 1 as k from orders_mart
    union all select order_id, customer_id, 'coupon_amount', cast(coupon_amount as varchar), 2 from orders_mart
    union all select order_id, customer_id, 'bank_transfer_amount', cast(bank_transfer_amount as varchar), 3 from orders_mart
    union all select order_id, customer_id, 'gift_card_amount', cast(gift_card_amount as varchar), 4 from orders_mart
    union all select order_id, customer_id, 'amount', cast(amount as varchar), 5 from orders_mart
)
"""
)


def pivot_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Payments counted per method and order month, one column per method value (slugified)."""
    p = staged_payments(read_table(spark, folder, "raw_payments"))
    o = staged_orders(read_table(spark, folder, "raw_orders")).select("order_id", "order_date")
    joined = p.join(o, "order_id")
    values = ["credit_card", "bank_transfer", "coupon", "gift_card", "paypal", " coupon"]
    aggs = [c.cast("bigint").alias(slugify(v)) for c, v in zip(pivot_columns("payment_method", values), values)]
    return joined.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(*aggs)


PIVOT_PAYMENT_METHODS_SQL = (
    STAGED_CTES
    + """
select cast(date_trunc('month', o.order_date) as date) as order_month,
    sum(case when p.payment_method = 'credit_card' then 1 else 0 end) as credit_card,
    sum(case when p.payment_method = 'bank_transfer' then 1 else 0 end) as bank_transfer,
    sum(case when p.payment_method = 'coupon' then 1 else 0 end) as coupon,
    sum(case when p.payment_method = 'gift_card' then 1 else 0 end) as gift_card,
    sum(case when p.payment_method = 'paypal' then 1 else 0 end) as paypal,
    sum(case when p.payment_method = ' coupon' then 1 else 0 end) as _coupon
from stg_payments p join stg_orders o on p.order_id = o.order_id
group by 1
"""
)


def multi_method_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who paid with at least three distinct payment methods, with the count."""
    p = staged_payments(read_table(spark, folder, "raw_payments")).select("order_id", "payment_method")
    o = staged_orders(read_table(spark, folder, "raw_orders")).select("order_id", "customer_id")
    joined = p.join(o, "order_id").where(F.col("customer_id").isNotNull())
    per = joined.groupBy("customer_id").agg(F.count_distinct("payment_method").alias("methods"))
    return per.where(F.col("methods") >= 3)


MULTI_METHOD_CUSTOMERS_SQL = (
    STAGED_CTES
    + """
select o.customer_id, count(distinct p.payment_method) as methods
from stg_payments p join stg_orders o on p.order_id = o.order_id
where o.customer_id is not null
group by o.customer_id having count(distinct p.payment_method) >= 3
"""
)


def any_value_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: payment row count and any one non-NULL payment method."""
    p = read_table(spark, folder, "raw_payments").where(F.col("order_id").isNotNull())
    return p.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.any_value("payment_method", True).alias("some_method")
    )


def orders_with_refund(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: whether any payment is a refund (NULL when every amount is NULL)."""
    p = read_table(spark, folder, "raw_payments").where(F.col("order_id").isNotNull())
    return p.groupBy("order_id").agg(F.bool_or(F.col("amount") < 0).alias("has_refund"))


ORDERS_WITH_REFUND_SQL = (
    "select order_id, bool_or(amount < 0) as has_refund from raw_payments where order_id is not null group by order_id"
)


def column_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payment methods (NULL included) with row counts, most frequent first."""
    return _column_values(read_table(spark, folder, "raw_payments"), "payment_method")


COLUMN_VALUES_SQL = """
select payment_method, rows, cast(row_number() over (order by rows desc, payment_method asc nulls last) as int) as rank
from (select payment_method, count(*) as rows from raw_payments group by payment_method)
"""


def column_values_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Value lists that drive generated columns: payment methods by amount, order dates, and a default.

    The last list asks for a table that the shop does not have, so its default stands in.
    """
    tables = set(table_names(spark, folder))

    def listed(name: str, table: str, column: str, default: tuple[str, ...] = (), **order) -> DataFrame:
        df = read_table(spark, folder, table) if table in tables else None
        return ordered_values(spark, df, column, default=default, **order).select(F.lit(name).alias("list_name"), "rank", "value")

    by_amount = listed("methods_by_amount", "raw_payments", "payment_method", order_by=F.sum("amount"), descending=True)
    dates = listed("order_dates", "raw_orders", "order_date")
    return by_amount.union(dates).union(listed("missing_table", "discontinued_products", "product", ("y", "z")))


COLUMN_VALUES_ORDERED_SQL = """
select 'methods_by_amount' as list_name,
    cast(row_number() over (order by sum(amount) desc nulls last, payment_method nulls last) as int) as rank, payment_method as value
from raw_payments group by payment_method
union all
select 'order_dates', cast(row_number() over (order by order_date nulls last) as int), cast(order_date as varchar)
from (select distinct order_date from raw_orders)
union all
select * from (values ('missing_table', 1, 'y'), ('missing_table', 2, 'z'))
"""


def top_customers_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the highest lifetime value, with their position."""
    m = customers_mart_from(spark, folder).where(F.col("customer_lifetime_value").isNotNull())
    top = m.orderBy(F.col("customer_lifetime_value").desc(), F.col("customer_id").asc()).limit(100)
    w = Window.orderBy(F.col("customer_lifetime_value").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "customer_id", "customer_lifetime_value")


TOP_CUSTOMERS_BY_VALUE_SQL = (
    CUSTOMERS_MART_CTE
    + """
select cast(row_number() over (order by customer_lifetime_value desc, customer_id) as int) as position,
    customer_id, customer_lifetime_value
from customers_mart where customer_lifetime_value is not null
order by customer_lifetime_value desc, customer_id limit 100
"""
)


def sorted_order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Order mart rows in a total order: customer, then date (NULLs last), then order id.

    The export is stored as table ``order_export`` with files and rows in that order.
    """
    order = [F.col("customer_id").asc_nulls_last(), F.col("order_date").asc_nulls_last(), F.col("order_id").asc()]
    m = orders_mart_from(spark, folder).select("order_id", "customer_id", "order_date", "status", "amount")
    return write_table(m.orderBy(*order), f"{run_database(spark, 'shop')}.order_export").orderBy(*order)


SORTED_ORDER_EXPORT_SQL = (
    ORDERS_MART_CTE
    + """
select order_id, customer_id, order_date, status, amount from orders_mart
order by customer_id nulls last, order_date nulls last, order_id
"""
)


def monthly_revenue_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly order count and revenue per payment method and in total."""
    m = orders_mart_from(spark, folder)
    sums = [F.sum(f"{x}_amount").cast(MONEY).alias(f"{x}_amount") for x in PAYMENT_METHODS]
    return m.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), *sums, F.sum("amount").cast(MONEY).alias("amount")
    )


MONTHLY_REVENUE_BY_METHOD_SQL = (
    ORDERS_MART_CTE
    + """
select cast(date_trunc('month', order_date) as date) as order_month, count(*) as orders,
    cast(sum(credit_card_amount) as decimal(28,2)) as credit_card_amount,
    cast(sum(coupon_amount) as decimal(28,2)) as coupon_amount,
    cast(sum(bank_transfer_amount) as decimal(28,2)) as bank_transfer_amount,
    cast(sum(gift_card_amount) as decimal(28,2)) as gift_card_amount,
    cast(sum(amount) as decimal(28,2)) as amount
from orders_mart group by 1
"""
)


def group_by_first_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Order-feed rows per status and order month, grouping on the first two projected columns."""
    o = read_table(spark, folder, "raw_orders")
    projected = o.select("status", F.trunc("order_date", "month").alias("order_month"), "id")
    return group_by_first(
        projected,
        2,
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


GROUP_BY_FIRST_COLUMNS_SQL = """
select status, cast(date_trunc('month', order_date) as date) as order_month, count(*) as rows,
    min(id) as first_id, max(id) as last_id
from raw_orders group by 1, 2
"""


def next_order_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's next order date for the same buyer, and the days until it.

    The per-customer ``lead`` runs over range buckets of (customer, date, order), so a buyer
    with a large share of all orders is split over many tasks.
    """
    o = staged_orders(read_table(spark, folder, "raw_orders")).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    with_next = add_neighbours(
        o.select("order_id", "customer_id", "order_date"),
        ["customer_id"],
        ["order_date", "order_id"],
        ["order_date"],
        "next",
    )
    return with_next.select(
        "order_id",
        "customer_id",
        "order_date",
        "next_order_date",
        F.date_diff("next_order_date", "order_date").cast("int").alias("days_to_next"),
    )


NEXT_ORDER_BY_CUSTOMER_SQL = (
    STAGED_CTES
    + """
select order_id, customer_id, order_date, next_order_date, cast(date_diff('day', order_date, next_order_date) as int) as days_to_next
from (
    select order_id, customer_id, order_date,
        lead(order_date) over (partition by customer_id order by order_date, order_id) as next_order_date
    from stg_orders where customer_id is not null and order_date is not null
)
"""
)


def previous_payment_global(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment's predecessor in the global (load time, id) order of the whole feed."""
    p = read_table(spark, folder, "raw_payments").select("id", "_loaded_at").dropDuplicates(["id"])
    with_prev = add_neighbours(p, [], ["_loaded_at", "id"], ["id", "_loaded_at"], "previous")
    return with_prev.select("id", "_loaded_at", "previous_id", "previous__loaded_at").withColumnRenamed(
        "previous__loaded_at", "previous_loaded_at"
    )


PREVIOUS_PAYMENT_GLOBAL_SQL = """
select id, _loaded_at, lag(id) over w as previous_id, lag(_loaded_at) over w as previous_loaded_at
from (select distinct id, _loaded_at from raw_payments)
window w as (order by _loaded_at, id)
"""

