"""The shop's data checks as jobs, and the quality report over staging and marts.

Each check job returns the violating rows. The report builds and stores staging and marts,
runs the twenty declared checks over the stored tables, writes every violating row into one
``check_violations`` table (one job for all checks) and counts failures per check from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import checks
from martkit.operators.profile import profile_columns
from martkit.plans.marts import (
    CUSTOMERS_MART_CTE,
    ORDERS_MART_CTE,
    STAGED_CTES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    build_customers_mart,
    build_orders_mart,
    customers_mart_from,
    orders_mart_from,
)
from martkit.plans.staging import staged_customers, staged_orders, staged_payments
from martkit.operators.storage import write_table
from martkit.session import run_database
from martkit.sources.tables import read_table


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids occurring in more than one row of the payment feed."""
    return checks.check_unique(read_table(spark, folder, "raw_payments"), "id")


CHECK_UNIQUE_SQL = "select id, count(*) as n_records from raw_payments where id is not null group by id having count(*) > 1"


def check_unique_where(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids repeated among raw order rows that are not cancelled (NULL status kept)."""
    where = F.coalesce(F.col("status") != "cancelled", F.lit(True))
    return checks.check_unique_where(read_table(spark, folder, "raw_orders"), "id", where)


CHECK_UNIQUE_WHERE_SQL = """
select id, count(*) as n_records from raw_orders
where coalesce(status <> 'cancelled', true) and id is not null group by id having count(*) > 1
"""


def check_not_null_where(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows without a buyer among rows whose status is not 'cancelled'."""
    return checks.check_not_null_where(read_table(spark, folder, "raw_orders"), "user_id", "status <> 'cancelled'")


CHECK_NOT_NULL_WHERE_SQL = "select * from raw_orders where status <> 'cancelled' and user_id is null"


def check_relationships_where(spark: SparkSession, folder: str) -> DataFrame:
    """Orders from 2019 on, guest account aside, whose buyer is not in the customer feed."""
    return checks.check_relationships_where(
        read_table(spark, folder, "raw_orders"),
        "user_id",
        read_table(spark, folder, "raw_customers"),
        "id",
        from_condition="order_date >= date'2019-01-01' and user_id <> 1",
    )


CHECK_RELATIONSHIPS_WHERE_SQL = """
select o.user_id as id, cast(null as bigint) as right_id
from raw_orders o
where o.order_date >= date '2019-01-01' and o.user_id <> 1 and o.user_id is not null
  and not exists (select 1 from raw_customers c where c.id = o.user_id)
"""


def check_accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows with an amount outside 0..100000 cents (bounds inclusive, NULL passes)."""
    return checks.check_accepted_range(read_table(spark, folder, "raw_payments"), "amount", 0, 100000)


CHECK_ACCEPTED_RANGE_SQL = "select * from raw_payments where amount < 0 or amount > 100000"


def check_not_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Forbidden payment methods ('paypal', 'cash') that occur in the feed."""
    return checks.check_not_accepted_values(read_table(spark, folder, "raw_payments"), "payment_method", ["paypal", "cash"])


CHECK_NOT_ACCEPTED_VALUES_SQL = (
    "select distinct payment_method as value_field from raw_payments where payment_method in ('paypal', 'cash')"
)


def check_expression_is_true(spark: SparkSession, folder: str) -> DataFrame:
    """Order-mart rows (not returned) whose method amounts do not add up to the total."""
    m = orders_mart_from(spark, folder).select(
        "order_id", "status", *[f"{x}_amount" for x in PAYMENT_METHODS], "amount"
    )
    expr = " + ".join(f"{x}_amount" for x in PAYMENT_METHODS) + " = amount"
    return checks.check_expression_is_true(m, expr, condition="status <> 'returned'")


CHECK_EXPRESSION_IS_TRUE_SQL = (
    ORDERS_MART_CTE
    + """
select order_id, status, credit_card_amount, coupon_amount, bank_transfer_amount, gift_card_amount, amount
from orders_mart
where status <> 'returned'
  and not (credit_card_amount + coupon_amount + bank_transfer_amount + gift_card_amount = amount)
"""
)


def check_at_least_one(spark: SparkSession, folder: str) -> DataFrame:
    """A row if the customer feed's last names are all NULL (or the feed is empty)."""
    return checks.check_at_least_one(read_table(spark, folder, "raw_customers"), "last_name")


CHECK_AT_LEAST_ONE_SQL = "select * from (select count(last_name) as filled from raw_customers) where filled = 0"


def check_not_constant(spark: SparkSession, folder: str) -> DataFrame:
    """A row if every non-NULL payment method is the same value."""
    return checks.check_not_constant(read_table(spark, folder, "raw_payments"), "payment_method")


CHECK_NOT_CONSTANT_SQL = """
select cast(1 as bigint) as distinct_values from raw_payments
having count(distinct payment_method) = 1
"""


def check_not_null_proportion(spark: SparkSession, folder: str) -> DataFrame:
    """A row if the share of located page views is outside 50% to 100%."""
    return checks.check_not_null_proportion(read_table(spark, folder, "page_views"), "lat", 0.5, 1.0)


CHECK_NOT_NULL_PROPORTION_SQL = """
select * from (select count(lat) / count(*) as not_null_proportion from page_views)
where not_null_proportion < 0.5 or not_null_proportion > 1
"""


def check_equal_rowcount(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the staged and the raw order tables and their difference."""
    raw = read_table(spark, folder, "raw_orders")
    return checks.check_equal_rowcount(staged_orders(raw), raw)


CHECK_EQUAL_ROWCOUNT_SQL = """
select a.c as count_a, b.c as count_b, a.c - b.c as diff_count
from (select count(distinct id) as c from raw_orders) a, (select count(*) as c from raw_orders) b
"""


def check_fewer_rows_than(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the customer mart and the order mart and their difference."""
    return checks.check_fewer_rows_than(customers_mart_from(spark, folder), orders_mart_from(spark, folder))


CHECK_FEWER_ROWS_THAN_SQL = """
select a.c as count_our_model, b.c as count_comparison_model, a.c - b.c as row_count_delta
from (select count(distinct id) as c from raw_customers) a, (select count(distinct id) as c from raw_orders) b
"""


def check_cardinality_equality(spark: SparkSession, folder: str) -> DataFrame:
    """``(value, rows)`` pairs of order ids that differ between payments and staged orders."""
    raw = read_table(spark, folder, "raw_orders")
    return checks.check_cardinality_equality(
        read_table(spark, folder, "raw_payments"), "order_id", staged_orders(raw), "order_id"
    )


CHECK_CARDINALITY_EQUALITY_SQL = """
with a as (select order_id as value, count(*) as num_rows from raw_payments group by order_id),
b as (select id as value, count(*) as num_rows from (select distinct id from raw_orders) group by id)
select 'a' as side, * from (select * from a except select * from b)
union all
select 'b', * from (select * from b except select * from a)
"""


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """(order, method) pairs occurring more than once in the payment feed."""
    return checks.check_unique_combination(read_table(spark, folder, "raw_payments"), ["order_id", "payment_method"])


CHECK_UNIQUE_COMBINATION_SQL = """
select order_id, payment_method, count(*) as n from raw_payments group by order_id, payment_method having count(*) > 1
"""


def check_recency(spark: SparkSession, folder: str) -> DataFrame:
    """A row if the newest page view is more than two days before 2021-01-03."""
    as_of = F.lit("2021-01-03 00:00:00").cast("timestamp_ntz")
    return checks.check_recency(read_table(spark, folder, "page_views"), "viewed_at", "day", 2, as_of)


CHECK_RECENCY_SQL = """
select * from (select max(viewed_at) as most_recent, timestamp '2021-01-01 00:00:00' as threshold from page_views)
where most_recent < threshold
"""


def check_sequential_values(spark: SparkSession, folder: str) -> DataFrame:
    """Days with orders whose previous day with orders is not the day before."""
    days = read_table(spark, folder, "raw_orders").select("order_date").where(F.col("order_date").isNotNull()).distinct()
    return checks.check_sequential_values(days, "order_date", 1, "day", "previous_order_date")


CHECK_SEQUENTIAL_VALUES_SQL = """
select order_date, previous_order_date from (
    select order_date, lag(order_date) over (order by order_date) as previous_order_date
    from (select distinct order_date from raw_orders where order_date is not null)
) where previous_order_date is not null and order_date <> previous_order_date + 1
"""


def check_mutually_exclusive_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions per customer that overlap the next one, are empty or reversed, or lack a start."""
    s = read_table(spark, folder, "subscriptions")
    return checks.check_mutually_exclusive_ranges(
        s,
        "valid_from",
        "valid_to",
        partition_by=["customer_id"],
        gaps="allowed",
        open_upper="9999-12-31",
        tiebreak=["subscription_id"],
        keep=["subscription_id", "customer_id"],
    )


CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL = """
with s as (
    select subscription_id, customer_id, valid_from, coalesce(valid_to, date '9999-12-31') as valid_to from subscriptions
), w as (
    select *, lead(valid_from) over (partition by customer_id order by valid_from nulls last, valid_to nulls last, subscription_id) as next_from,
        row_number() over (partition by customer_id order by valid_from nulls last, valid_to nulls last, subscription_id desc) as rn_desc,
        count(*) over (partition by customer_id) as n,
        row_number() over (partition by customer_id order by valid_from nulls last, valid_to nulls last, subscription_id) as rn
    from s
), f as (
    select subscription_id, customer_id,
        coalesce(not (valid_from < valid_to), true) as lower_not_below_upper,
        case when rn = n then false else coalesce(valid_to > next_from, true) end as overlaps_next
    from w
)
select * from f where lower_not_below_upper or overlaps_next
"""


def check_not_empty_string(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose first name is exactly the empty string."""
    return checks.check_not_empty_string(read_table(spark, folder, "raw_customers"), "first_name")


CHECK_NOT_EMPTY_STRING_SQL = "select * from raw_customers where first_name = ''"


_KEYS = {"stg_customers": "customer_id", "stg_orders": "order_id", "stg_payments": "payment_id", "customers": "customer_id", "orders": "order_id"}
_ACCEPTED = {
    "stg_orders": {"status": ORDER_STATUSES},
    "orders": {"status": ORDER_STATUSES},
    "stg_payments": {"payment_method": PAYMENT_METHODS},
}
_REQUIRED = {"orders": ["customer_id", "amount", *[f"{m}_amount" for m in PAYMENT_METHODS]]}

#: The shop's twenty declared checks as ``(model, check_name, column_name)``.
DECLARED_CHECKS = [
    *[(model, check, key) for model, key in _KEYS.items() for check in ("unique", "not_null")],
    *[(model, "accepted_values", column) for model, columns in _ACCEPTED.items() for column in columns],
    *[(model, "not_null", column) for model, columns in _REQUIRED.items() for column in columns],
    ("orders", "relationships", "customer_id"),
]


def declared_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every declared check: ``model, check_name, column_name, violation`` (as JSON).

    All row checks of a model share one scan; repeated keys and unknown customers need a shuffle each.
    """
    found = []
    for model, key in _KEYS.items():
        fails = {("not_null", c): F.col(c).isNull() for c in [key, *_REQUIRED.get(model, [])]}
        fails |= {("accepted_values", c): ~F.col(c).isin(values) for c, values in _ACCEPTED.get(model, {}).items()}
        found.append(checks.failed_row_checks(models[model], fails).select(F.lit(model).alias("model"), "*"))
        found.append(_as_violations(checks.check_unique(models[model], key), model, "unique", key))
    orphans = checks.check_relationships(models["orders"], "customer_id", models["customers"], "customer_id")
    found.append(_as_violations(orphans, "orders", "relationships", "customer_id"))
    return reduce(DataFrame.unionByName, found)


def _as_violations(rows: DataFrame, model: str, check: str, column: str) -> DataFrame:
    names = {"model": model, "check_name": check, "column_name": column}
    return rows.select(*[F.lit(v).alias(k) for k, v in names.items()], F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("violation"))


def quality_report(spark: SparkSession, violations: DataFrame) -> DataFrame:
    """One row per declared check: ``model, check_name, column_name, failures, status``.

    ``failures`` is the number of violating rows (for ``unique``, of repeated values).
    """
    declared = spark.createDataFrame(DECLARED_CHECKS, "model string, check_name string, column_name string")
    keys = ["model", "check_name", "column_name"]
    counts = violations.groupBy(*keys).agg(F.count(F.lit(1)).alias("failures"))
    return declared.join(counts, keys, "left").select(
        *keys,
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.when(F.coalesce("failures", F.lit(0)) == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def build_shop_models(spark: SparkSession, folder: str, database: str) -> dict[str, DataFrame]:
    """Build and store staging and marts in ``database``; returns the stored tables by model name."""
    raw_c = read_table(spark, folder, "raw_customers")
    raw_o = read_table(spark, folder, "raw_orders")
    raw_p = read_table(spark, folder, "raw_payments")
    stored = {
        "stg_customers": write_table(staged_customers(raw_c), f"{database}.stg_customers"),
        "stg_orders": write_table(staged_orders(raw_o), f"{database}.stg_orders"),
        "stg_payments": write_table(staged_payments(raw_p), f"{database}.stg_payments"),
    }
    sc, so, sp = stored["stg_customers"], stored["stg_orders"], stored["stg_payments"]
    stored["customers"] = write_table(build_customers_mart(sc, so, sp), f"{database}.customers")
    stored["orders"] = write_table(build_orders_mart(so, sp), f"{database}.orders")
    return stored


def run_declared_checks(spark: SparkSession, models: dict[str, DataFrame], database: str) -> DataFrame:
    """Run the declared checks over stored models, keep the violations, return the report."""
    kept = write_table(declared_violations(models), f"{database}.check_violations")
    return quality_report(spark, kept)


def shop_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty declared checks over freshly built staging and marts, one row per check."""
    database = run_database(spark, "shop_checks")
    return run_declared_checks(spark, build_shop_models(spark, folder, database), database)


SHOP_QUALITY_REPORT_SQL = (
    ORDERS_MART_CTE
    + """
, customers as (select distinct customer_id from stg_customers),
r(model, check_name, column_name, failures) as (
    select 'stg_customers', 'unique', 'customer_id', (select count(*) from (select customer_id from stg_customers where customer_id is not null group by 1 having count(*) > 1))
    union all select 'stg_customers', 'not_null', 'customer_id', (select count(*) from stg_customers where customer_id is null)
    union all select 'stg_orders', 'unique', 'order_id', (select count(*) from (select order_id from stg_orders where order_id is not null group by 1 having count(*) > 1))
    union all select 'stg_orders', 'not_null', 'order_id', (select count(*) from stg_orders where order_id is null)
    union all select 'stg_payments', 'unique', 'payment_id', (select count(*) from (select payment_id from stg_payments where payment_id is not null group by 1 having count(*) > 1))
    union all select 'stg_payments', 'not_null', 'payment_id', (select count(*) from stg_payments where payment_id is null)
    union all select 'customers', 'unique', 'customer_id', (select count(*) from (select customer_id from stg_customers where customer_id is not null group by 1 having count(*) > 1))
    union all select 'customers', 'not_null', 'customer_id', (select count(*) from stg_customers where customer_id is null)
    union all select 'orders', 'unique', 'order_id', (select count(*) from (select order_id from orders_mart where order_id is not null group by 1 having count(*) > 1))
    union all select 'orders', 'not_null', 'order_id', (select count(*) from orders_mart where order_id is null)
    union all select 'stg_orders', 'accepted_values', 'status', (select count(*) from stg_orders where status is not null and status not in ('placed', 'shipped', 'completed', 'return_pending', 'returned'))
    union all select 'orders', 'accepted_values', 'status', (select count(*) from orders_mart where status is not null and status not in ('placed', 'shipped', 'completed', 'return_pending', 'returned'))
    union all select 'stg_payments', 'accepted_values', 'payment_method', (select count(*) from stg_payments where payment_method is not null and payment_method not in ('credit_card', 'coupon', 'bank_transfer', 'gift_card'))
    union all select 'orders', 'not_null', 'customer_id', (select count(*) from orders_mart where customer_id is null)
    union all select 'orders', 'not_null', 'amount', (select count(*) from orders_mart where amount is null)
    union all select 'orders', 'not_null', 'credit_card_amount', (select count(*) from orders_mart where credit_card_amount is null)
    union all select 'orders', 'not_null', 'coupon_amount', (select count(*) from orders_mart where coupon_amount is null)
    union all select 'orders', 'not_null', 'bank_transfer_amount', (select count(*) from orders_mart where bank_transfer_amount is null)
    union all select 'orders', 'not_null', 'gift_card_amount', (select count(*) from orders_mart where gift_card_amount is null)
    union all select 'orders', 'relationships', 'customer_id', (select count(*) from orders_mart o where o.customer_id is not null and o.customer_id not in (select customer_id from customers))
)
select model, check_name, column_name, failures, case when failures = 0 then 'pass' else 'fail' end as status from r
"""
)


PROFILED = ["raw_customers", "raw_orders", "raw_payments", "page_views", "run_events", "subscriptions"]


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values of every column of the shop's feeds."""
    return reduce(DataFrame.unionByName, [profile_columns(read_table(spark, folder, t), t) for t in PROFILED])


def _profile_sql(table: str, column: str, text: bool) -> str:
    blank = rf"count(*) filter (regexp_full_match({column}, '[ \t]*'))" if text else "cast(null as bigint)"
    return f"select '{table}', '{column}', count(*), count(*) - count({column}), {blank}, count(distinct {column}) from {table}"


_TEXT_COLUMNS = {
    "raw_customers": ["first_name", "last_name"],
    "raw_orders": ["status"],
    "raw_payments": ["payment_method"],
    "page_views": ["url", "referrer"],
    "run_events": ["invoke_id", "restart_id", "user_id", "step_id", "event", "status", "metadata"],
    "subscriptions": ["plan"],
}
_OTHER_COLUMNS = {
    "raw_customers": ["id", "_loaded_at"],
    "raw_orders": ["id", "user_id", "order_date", "_loaded_at"],
    "raw_payments": ["id", "order_id", "amount", "_loaded_at"],
    "page_views": ["view_id", "customer_id", "viewed_at", "received_at", "lat", "lon"],
    "run_events": ["event_id", "ts"],
    "subscriptions": ["subscription_id", "customer_id", "valid_from", "valid_to"],
}
COLUMN_PROFILE_SQL = " union all ".join(
    _profile_sql(table, column, columns is _TEXT_COLUMNS)
    for columns in (_TEXT_COLUMNS, _OTHER_COLUMNS)
    for table in columns
    for column in columns[table]
)
