"""Load jobs: seeding, full rebuilds, incremental strategies, identities, backfills.

Each job stores its tables in a fresh run database (``session.run_database``), applies the load
as a pure ``(target, batch) -> next target`` function and swaps the result in. The batches are
the feed's own later deliveries: rows loaded before a cut-off form the stored target and rows
loaded after it the batch, as they would arrive night after night.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import checks
from martkit.operators.backfill import insert_by_period
from martkit.operators.backfill import period_boundaries as _period_boundaries
from martkit.operators.history import RunLog
from martkit.operators.incremental import incremental_load as _incremental
from martkit.operators.loads import (
    ManagedColumn,
    add_managed_columns,
    delete_insert as _delete_insert,
    drop_managed_columns as _drop_managed_columns,
    evolve_schema,
    insert_overwrite as _insert_overwrite,
    merge_upsert as _merge_upsert,
)
from martkit.operators.ordering import add_dense_ids
from martkit.operators.partitions import partitions_of, partitions_with_keys, update_partitions
from martkit.operators.storage import replace_table, table_exists, write_table
from martkit.plans.late_orders import close_days, current_orders, last_arrival
from martkit.plans.marts import CUSTOMERS_MART_CTE, ORDERS_MART_CTE, build_orders_mart, customers_mart_from, orders_mart_from
from martkit.plans.staging import MONEY, staged_customers, staged_orders, staged_payments
from martkit.session import run_database
from martkit.sources.seeds import RAW_SCHEMAS, read_feed, seed_tables
from martkit.sources.tables import read_table

CUTOFF = "2020-01-01"


def _before(df: DataFrame, when: str) -> DataFrame:
    return df.where(F.col("_loaded_at") < F.lit(when).cast("timestamp_ntz"))


def _since(df: DataFrame, when: str) -> DataFrame:
    return df.where(F.col("_loaded_at") >= F.lit(when).cast("timestamp_ntz"))


def seed_raw_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three raw feeds with declared types into raw tables; rows loaded per table."""
    database = run_database(spark, "raw")
    feeds = {
        name: read_feed(spark, f"{folder.rstrip('/')}/{name}.parquet", schema, name)
        for name, schema in RAW_SCHEMAS.items()
    }
    return seed_tables(spark, feeds, database)


SEED_RAW_SHOP_SQL = """
select 'raw_customers' as table_name, count(*) as rows_loaded from raw_customers
union all select 'raw_orders', count(*) from raw_orders
union all select 'raw_payments', count(*) from raw_payments
"""


def store_customers_mart(mart: DataFrame, table: str) -> DataFrame:
    """Store the customer mart rebuilt in full, with identity ``id`` and clustered by customer.

    Declared checks (``customer_id`` unique and not NULL) run on the stored table; their counts
    are kept in ``<table>_checks``.
    """
    # The mart is read three times (range cut points, bucket counts, the write): keep it cached
    # instead of recomputing it from the feeds each time.
    mart = mart.persist()
    numbered = add_dense_ids(mart, ["customer_id"], "id")
    stored = (
        replace_table(numbered, table, cluster_by=["customer_id"])
        if table_exists(mart.sparkSession, table)
        else write_table(numbered, table, cluster_by=["customer_id"])
    )
    report = checks.check_unique(stored, "customer_id").agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("check_name"), "failures"
    ).unionByName(
        checks.check_not_null(stored, "customer_id").agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("not_null").alias("check_name"), "failures"
        )
    )
    write_table(report, f"{table}_checks")
    mart.unpersist()
    return stored


def customers_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Customer mart rebuilt in full and stored with identity ``id``, clustered by customer."""
    database = run_database(spark, "shop")
    return store_customers_mart(customers_mart_from(spark, folder), f"{database}.customers")


def drop_managed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Business columns of the stored customer mart: everything but the managed ``id``."""
    return _drop_managed_columns(customers_mart(spark, folder), ["id"])


def _by_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_month", F.trunc("order_date", "month"))


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Orders staged before 2020, merged with the staged 2020-onward batch on ``order_id``.

    Only months that hold an order of the batch, before or after the merge, are rewritten.
    """
    database = run_database(spark, "shop")
    raw = read_table(spark, folder, "raw_orders")
    table = f"{database}.orders"
    target = write_table(_by_month(staged_orders(_before(raw, CUTOFF))), table, partition_by=["order_month"])
    batch = _by_month(staged_orders(_since(raw, CUTOFF)))
    months = partitions_with_keys(target, batch, "order_id", "order_month")

    def merged(rows: DataFrame) -> DataFrame:
        return _by_month(_merge_upsert(rows.drop("order_month"), batch.drop("order_month"), "order_id"))

    return update_partitions(spark, table, "order_month", months, merged).drop("order_month")


def append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Payments loaded before 2020, with the later batch appended without key matching."""
    database = run_database(spark, "shop")
    raw = read_table(spark, folder, "raw_payments").select(*RAW_SCHEMAS_COLUMNS["raw_payments"])
    table = f"{database}.payments"
    target = write_table(_before(raw, CUTOFF), table)
    _since(raw, CUTOFF).select(*target.columns).write.mode("append").insertInto(table)
    return spark.table(table)


def delete_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Payments before 2020 whose order reappears in the later batch, replaced by the batch's rows.

    Only months of loading that hold such payments, or new ones, are rewritten.
    """
    database = run_database(spark, "shop")
    raw = read_table(spark, folder, "raw_payments").select(*RAW_SCHEMAS_COLUMNS["raw_payments"])
    raw = raw.withColumn("loaded_month", F.trunc(F.to_date("_loaded_at"), "month"))
    table = f"{database}.payments"
    target, batch = write_table(_before(raw, CUTOFF), table, partition_by=["loaded_month"]), _since(raw, CUTOFF)
    months = partitions_with_keys(target, batch, "order_id", "loaded_month")
    replaced = update_partitions(spark, table, "loaded_month", months, lambda rows: _delete_insert(rows, batch, "order_id"))
    return replaced.drop("loaded_month")


def insert_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Orders staged before 2020-10-01 with the part dated from 2020-07-01 replaced by a fresh batch.

    The replaced part is whole months, so all earlier ones keep their files.
    """
    database = run_database(spark, "shop")
    raw = read_table(spark, folder, "raw_orders")
    table = f"{database}.orders"
    target = write_table(_by_month(staged_orders(_before(raw, "2020-10-01"))), table, partition_by=["order_month"])
    replaced = F.col("order_date") >= F.lit("2020-07-01").cast("date")
    batch = _by_month(staged_orders(raw).where(replaced))
    months = partitions_of(target.where(replaced).select("order_month").union(batch.select("order_month")), "order_month")
    state = update_partitions(spark, table, "order_month", months, lambda rows: _insert_overwrite(rows, batch, replaced))
    return state.drop("order_month")


def schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders before 2020, with the 2020-onward order mart appended under new columns."""
    database = run_database(spark, "shop")
    raw_o = read_table(spark, folder, "raw_orders")
    raw_p = read_table(spark, folder, "raw_payments")
    table = f"{database}.orders"
    target = write_table(staged_orders(_before(raw_o, CUTOFF)), table)
    batch = build_orders_mart(staged_orders(_since(raw_o, CUTOFF)), staged_payments(_since(raw_p, CUTOFF)))
    return append_with_schema_change(spark, table, batch, "append_new_columns")


def append_with_schema_change(spark: SparkSession, table: str, batch: DataFrame, on_schema_change: str) -> DataFrame:
    """Append ``batch`` to ``table`` after adding its new columns to the stored schema.

    New columns only change the catalog; a stored type too narrow for the batch means that the table is rewritten.
    """
    target = spark.table(table)
    aligned_target, aligned_batch = evolve_schema(target, batch, on_schema_change)
    if any(aligned_target.schema[c].dataType != target.schema[c].dataType for c in target.columns):
        return replace_table(aligned_target.unionByName(aligned_batch), table)
    new_cols = [f for f in aligned_target.schema.fields if f.name not in target.columns]
    if new_cols:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'{f.name} {f.dataType.simpleString()}' for f in new_cols)})")
        spark.catalog.refreshTable(table)
    aligned_batch.select(*spark.table(table).columns).write.mode("append").insertInto(table)
    return spark.table(table)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The order mart loaded in each way: created, merged, replaced by key and refreshed, with identities.

    Every way starts from the orders and payments loaded before 2020; all but the first then load the mart's
    orders dated from October 2019 on.
    """
    database = run_database(spark, "shop")
    raw_o, raw_p = read_table(spark, folder, "raw_orders"), read_table(spark, folder, "raw_payments")
    first = build_orders_mart(staged_orders(_before(raw_o, CUTOFF)), staged_payments(_before(raw_p, CUTOFF)))
    batch = orders_mart_from(spark, folder).where(F.col("order_date") >= F.lit("2019-10-01").cast("date"))
    # Both are loaded several times, so each is computed once.
    first, batch = write_table(first, f"{database}.first_orders"), write_table(batch, f"{database}.later_orders")
    ways = {"create": None, "merge": {"strategy": "merge"}, "delete+insert": {"strategy": "delete+insert"}, "full_refresh": {"full_refresh": True}}
    loaded = []
    for load, options in ways.items():
        table = f"{database}.orders_{load.replace('+', '_')}"
        stored = _incremental(first, table, "order_id", managed=[ManagedColumn("id", "bigint", identity=True)])
        if options is not None:
            stored = _incremental(batch, table, "order_id", managed=[ManagedColumn("id", "bigint", identity=True)], **options)
        loaded.append(stored.select(F.lit(load).alias("load"), "*"))
    return reduce(DataFrame.unionByName, loaded)


CUSTOMER_MANAGED = [
    ManagedColumn("is_deleted", "boolean", "false"),
    ManagedColumn("source_system", "string", "'shop_feed'"),
    ManagedColumn("note", "string"),
]


def default_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers stored with target-only columns filled from their declared defaults."""
    database = run_database(spark, "shop")
    staged = staged_customers(read_table(spark, folder, "raw_customers"))
    return write_table(add_managed_columns(staged, CUSTOMER_MANAGED), f"{database}.customers")


def identity_column(spark: SparkSession, folder: str) -> DataFrame:
    """Customers numbered on a first load (before 2020), new customers numbered after on a merge."""
    database = run_database(spark, "shop")
    raw = read_table(spark, folder, "raw_customers")
    table = f"{database}.customers"
    first = write_table(add_dense_ids(staged_customers(_before(raw, CUTOFF)), ["customer_id"], "id"), table)
    merged = _merge_upsert(
        first,
        staged_customers(raw),
        "customer_id",
        managed=[ManagedColumn("id", "bigint", identity=True)],
        identity_order=["customer_id"],
        null_safe=True,
    )
    return replace_table(merged, table)


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments stored range-clustered and sorted by ``order_id`` (NULLs last)."""
    database = run_database(spark, "shop")
    staged = staged_payments(read_table(spark, folder, "raw_payments"))
    return write_table(staged, f"{database}.payments", cluster_by=["order_id"])


RAW_SCHEMAS_COLUMNS = {name: [c.strip().split(" ")[0] for c in ddl.split(",")] for name, ddl in RAW_SCHEMAS.items()}


def run_incremental_orders(
    spark: SparkSession, raw_orders: DataFrame, raw_payments: DataFrame, table: str, log: RunLog | None = None
) -> DataFrame:
    """Keep the order mart in version table ``table``, one partition for each month of arrivals; returns the mart.

    A month adds the orders that are new or whose mart row differs, NULLs included, from the one before; an order
    keeps the identity value that it was inserted with. All months since the last run are worked out in one job
    and written once, so a run costs what has arrived, not what is stored.
    """
    close_days(spark, raw_orders, raw_payments, table, last_arrival(raw_orders, raw_payments), log, every="month")
    return current_orders(spark, table).drop("inserted_on", "updated_on")


def orders_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Order mart kept up to date month by month of arrivals, changed orders only, with a stable identity."""
    database = run_database(spark, "shop")
    log = RunLog(spark, f"{database}.run_events", user_id="martkit")
    return run_incremental_orders(
        spark, read_table(spark, folder, "raw_orders"), read_table(spark, folder, "raw_payments"), f"{database}.orders", log
    )


ORDERS_MART_INCREMENTAL_SQL = (
    ORDERS_MART_CTE
    + """
, first_run as (
    select id as order_id, greatest(min(date_trunc('month', _loaded_at)), timestamp '2018-01-01') as run_month
    from raw_orders group by id
)
select m.*, row_number() over (order by f.run_month, m.order_id) as id
from orders_mart m join first_run f using (order_id)
"""
)


BACKFILL_START = "2017-12-31"
BACKFILL_STOP = "2021-01-01"


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """Per order date: order count and summed amount (NULL if no non-NULL amount)."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY).alias("order_amount")
    )


def _dated_orders_mart(spark: SparkSession, folder: str, database: str) -> DataFrame:
    mart = orders_mart_from(spark, folder).where(F.col("order_date").isNotNull()).select("order_date", "amount")
    return write_table(mart, f"{database}.orders_dated", cluster_by=["order_date"])


def orders_backfill_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order totals backfilled one committed week at a time, resumable after a stop.

    Each stored row keeps the start of its week's slice; view ``daily_orders_slices`` counts the rows of each.
    """
    database = run_database(spark, "shop")
    source = _dated_orders_mart(spark, folder, database)
    table = f"{database}.daily_orders"
    insert_by_period(
        spark, source, daily_order_totals, table, "order_date", BACKFILL_START, BACKFILL_STOP, "week",
        slice_column="slice_start",
    )
    spark.sql(f"CREATE VIEW {table}_slices AS SELECT slice_start, count(*) AS rows_inserted FROM {table} GROUP BY slice_start")
    return spark.table(table).drop("slice_start")


def period_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Start, stop and slice count of a weekly backfill whose target holds days up to 2019-06-30."""
    database = run_database(spark, "shop")
    dated = orders_mart_from(spark, folder).where(
        F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit("2019-06-30").cast("date"))
    )
    target = write_table(daily_order_totals(dated), f"{database}.daily_orders")
    return _period_boundaries(spark, target, "order_date", BACKFILL_START, BACKFILL_STOP, "week")



# Reference SQL (DuckDB) for the load jobs.
def _staged_orders_sql(where: str) -> str:
    return f"""(select id as order_id, user_id as customer_id, order_date, status
    from (select *, row_number() over (partition by id order by _loaded_at desc) as rn from raw_orders where {where})
    where rn = 1)"""


MERGE_UPSERT_SQL = f"""
with t as {_staged_orders_sql("_loaded_at < timestamp '2020-01-01'")},
s as {_staged_orders_sql("_loaded_at >= timestamp '2020-01-01'")}
select coalesce(t.order_id, s.order_id) as order_id,
    case when t.order_id is null or (s.order_id is not null and (t.customer_id <> s.customer_id or t.order_date <> s.order_date or t.status <> s.status))
        then s.customer_id else t.customer_id end as customer_id,
    case when t.order_id is null or (s.order_id is not null and (t.customer_id <> s.customer_id or t.order_date <> s.order_date or t.status <> s.status))
        then s.order_date else t.order_date end as order_date,
    case when t.order_id is null or (s.order_id is not null and (t.customer_id <> s.customer_id or t.order_date <> s.order_date or t.status <> s.status))
        then s.status else t.status end as status
from t full outer join s on t.order_id = s.order_id
"""

APPEND_LOAD_SQL = "select id, order_id, payment_method, amount, _loaded_at from raw_payments"

DELETE_INSERT_SQL = """
select * from raw_payments p
where p._loaded_at < timestamp '2020-01-01'
  and (p.order_id is null or p.order_id not in (
      select order_id from raw_payments where _loaded_at >= timestamp '2020-01-01' and order_id is not null))
union all
select * from raw_payments where _loaded_at >= timestamp '2020-01-01'
"""

INSERT_OVERWRITE_SQL = f"""
select * from {_staged_orders_sql("_loaded_at < timestamp '2020-10-01'")} t where not coalesce(t.order_date >= date '2020-07-01', false)
union all
select * from {_staged_orders_sql("true")} s where s.order_date >= date '2020-07-01'
"""

SCHEMA_EVOLUTION_SQL = f"""
select order_id, customer_id, order_date, status, cast(null as decimal(28,2)) as credit_card_amount,
    cast(null as decimal(28,2)) as coupon_amount, cast(null as decimal(28,2)) as bank_transfer_amount,
    cast(null as decimal(28,2)) as gift_card_amount, cast(null as decimal(28,2)) as amount
from {_staged_orders_sql("_loaded_at < timestamp '2020-01-01'")} t
union all
select o.order_id, o.customer_id, o.order_date, o.status, p.credit_card_amount, p.coupon_amount,
    p.bank_transfer_amount, p.gift_card_amount, p.amount
from {_staged_orders_sql("_loaded_at >= timestamp '2020-01-01'")} o
left join (
    select order_id,
        cast(sum(case when payment_method = 'credit_card' then amount else 0 end) as decimal(28,2)) as credit_card_amount,
        cast(sum(case when payment_method = 'coupon' then amount else 0 end) as decimal(28,2)) as coupon_amount,
        cast(sum(case when payment_method = 'bank_transfer' then amount else 0 end) as decimal(28,2)) as bank_transfer_amount,
        cast(sum(case when payment_method = 'gift_card' then amount else 0 end) as decimal(28,2)) as gift_card_amount,
        cast(sum(amount) as decimal(28,2)) as amount
    from (
        select order_id, payment_method, cast(amount / 100 as decimal(28,2)) as amount
        from (select *, row_number() over (partition by id order by _loaded_at desc) as rn
              from raw_payments where _loaded_at >= timestamp '2020-01-01') where rn = 1
    ) group by order_id
) p on p.order_id = o.order_id
"""

DEFAULT_COLUMNS_SQL = """
select id as customer_id, first_name, last_name, false as is_deleted, 'shop_feed' as source_system, cast(null as varchar) as note
from (select *, row_number() over (partition by id order by _loaded_at desc) as rn from raw_customers) where rn = 1
"""

DROP_MANAGED_COLUMNS_SQL = CUSTOMERS_MART_CTE + "select * from customers_mart"

PERIOD_BOUNDARIES_SQL = (
    ORDERS_MART_CTE
    + """
, b as (
    select coalesce(max(order_date)::timestamp, timestamp '2017-12-31') as start_timestamp,
        timestamp '2020-12-31 23:59:59.999' as stop_timestamp
    from orders_mart where order_date is not null and order_date <= date '2019-06-30'
)
select start_timestamp, stop_timestamp,
    date_diff('day', cast(start_timestamp as date) - dayofweek(start_timestamp) * interval 1 day,
        cast(stop_timestamp as date) - dayofweek(stop_timestamp) * interval 1 day) // 7 + 1 as num_periods
from b
"""
)

ORDERS_BACKFILL_BY_PERIOD_SQL = (
    ORDERS_MART_CTE
    + """
select order_date, count(*) as orders, cast(sum(amount) as decimal(28,2)) as order_amount
from orders_mart
where order_date is not null and order_date > date '2017-12-31' and order_date < date '2021-01-01'
group by order_date
"""
)

# Identities follow the order id within one load.
INCREMENTAL_LOAD_SQL = (
    ORDERS_MART_CTE
    + f"""
, later as (select * from orders_mart where order_date >= date '2019-10-01')
, first as (
    select o.*, p.* exclude (order_id)
    from {_staged_orders_sql("_loaded_at < timestamp '2020-01-01'")} o
    left join (
        select order_id,
            cast(sum(case when payment_method = 'credit_card' then amount else 0 end) / 100 as decimal(28,2)) as credit_card_amount,
            cast(sum(case when payment_method = 'coupon' then amount else 0 end) / 100 as decimal(28,2)) as coupon_amount,
            cast(sum(case when payment_method = 'bank_transfer' then amount else 0 end) / 100 as decimal(28,2)) as bank_transfer_amount,
            cast(sum(case when payment_method = 'gift_card' then amount else 0 end) / 100 as decimal(28,2)) as gift_card_amount,
            cast(sum(amount) / 100 as decimal(28,2)) as amount
        from (select distinct * from raw_payments where _loaded_at < timestamp '2020-01-01') group by order_id
    ) p using (order_id)
), created as (select *, row_number() over (order by order_id) as id from first)
, top as (select coalesce(max(id), 0) as top from created)
, inserted as (
    select l.*, top + row_number() over (order by order_id) as id from later l, top where order_id not in (select order_id from first)
), merged as (
    select t.order_id, s.order_id is not null and coalesce(t.customer_id <> s.customer_id, false) or coalesce(t.order_date <> s.order_date, false)
        or coalesce(t.status <> s.status, false) or coalesce(t.credit_card_amount <> s.credit_card_amount, false)
        or coalesce(t.coupon_amount <> s.coupon_amount, false) or coalesce(t.bank_transfer_amount <> s.bank_transfer_amount, false)
        or coalesce(t.gift_card_amount <> s.gift_card_amount, false) or coalesce(t.amount <> s.amount, false) as changed
    from created t left join later s using (order_id)
)
select 'create' as load, * from created
union all select 'merge', c.* from created c join merged m using (order_id) where not changed
union all select 'merge', s.*, c.id from created c join merged m using (order_id) join later s using (order_id) where changed
union all select 'merge', * from inserted
union all select 'delete+insert', * from created where order_id not in (select order_id from later)
union all select 'delete+insert', l.*, top + row_number() over (order by order_id) from later l, top
union all select 'full_refresh', *, row_number() over (order by order_id) from later
"""
)

IDENTITY_COLUMN_SQL = """
with current as (
    select *, first_loaded < timestamp '2020-01-01' as early
    from (select *, row_number() over (partition by id order by _loaded_at desc) as rn, min(_loaded_at) over (partition by id) as first_loaded from raw_customers)
    where rn = 1
)
select id as customer_id, first_name, last_name, row_number() over (order by not early, id) as id from current
"""
