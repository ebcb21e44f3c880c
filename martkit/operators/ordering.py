"""Global order without a single task: range buckets, neighbours across buckets, dense numbering.

A window without ``PARTITION BY`` (or one whose partition key is hot) sends every row of that
partition to one task. Here the ordering key is cut into value ranges instead:

1. Spark's range partitioner deals the rows out by key.
2. A row's partition is its bucket; equal keys share one. The rows are stored with it.
3. Windows run within ``(bucket, partition key)``. A hot partition key spans several buckets
   and is therefore split over several tasks.
4. A per-bucket table (one row per bucket, broadcast) carries what crosses a bucket edge: the
   last row before it for ``lag``, the first row after it for ``lead``, row counts for numbering.

Key columns must not be NULL; callers turn NULL placement into explicit flag columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import stored

_BUCKET = "_range_bucket"


def _default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_range_buckets(df: DataFrame, key_cols: list[str], num_buckets: int | None = None) -> DataFrame:
    """``df`` plus an int column ``_range_bucket`` ordered like the key; equal keys share a bucket.

    Spark's range partitioner deals the rows out once. The result is stored, so that every later
    step sees the same buckets and none deals the rows out again.
    """
    dealt = df.repartitionByRange(num_buckets or _default_buckets(df), *key_cols)
    return stored(dealt.withColumn(_BUCKET, F.spark_partition_id()))


def add_neighbours(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    columns: list[str],
    direction: str = "previous",
    prefix: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add the previous (``lag``) or next (``lead``) row's ``columns`` within ``partition_by``.

    Equivalent to ``F.lag(c).over(Window.partitionBy(*partition_by).orderBy(*order_by))`` (or
    ``F.lead``) for every ``c`` in ``columns``, but no partition goes to one task whole. New
    columns are named ``prefix + c`` (default ``previous_`` or ``next_``).
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else f"{direction}_"
    key_cols = [*partition_by, *order_by]
    b = with_range_buckets(df, key_cols, num_buckets)

    w = Window.partitionBy(_BUCKET, *partition_by).orderBy(*order_by)
    shift = F.lag if direction == "previous" else F.lead
    # The first row (lag) or last row (lead) of each (bucket, partition) takes its value from
    # across the bucket edge.
    edge_flag = shift(F.lit(1)).over(w).isNull()
    inner = b.select(
        *df.columns,
        _BUCKET,
        *[shift(F.col(c)).over(w).alias(f"_n_{c}") for c in columns],
        edge_flag.alias("_edge"),
    )

    # One row per non-empty bucket: its last row (for lag) or first row (for lead).
    pick = F.max if direction == "previous" else F.min
    edges = b.groupBy(_BUCKET).agg(pick(F.struct(*key_cols, *[F.col(c).alias(f"_v_{c}") for c in columns])).alias("_e"))
    across = Window.orderBy(_BUCKET)
    carry = edges.select(
        _BUCKET, (F.lag if direction == "previous" else F.lead)(F.col("_e")).over(across).alias("_c")
    )
    joined = inner.join(F.broadcast(carry), _BUCKET, "left")
    same_partition = F.lit(True)
    for c in partition_by:
        same_partition = same_partition & (F.col(f"_c.{c}") == F.col(c))
    use_carry = F.col("_edge") & F.col("_c").isNotNull() & same_partition
    out = [
        F.when(use_carry, F.col(f"_c._v_{c}")).otherwise(F.col(f"_n_{c}")).alias(f"{prefix}{c}") for c in columns
    ]
    return joined.select(*df.columns, *out)


def add_dense_ids(
    df: DataFrame, order_by: list[str], id_col: str = "id", start: int = 0, num_buckets: int | None = None
) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in ``order_by`` order, without a single-task window.

    ``order_by`` should be unique; the numbering is then repeatable, so a recomputed task gives
    the same ids.
    """
    b = with_range_buckets(df, order_by, num_buckets)
    counts = b.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _BUCKET,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order_by)))
    return numbered.join(F.broadcast(offsets), _BUCKET, "inner").select(
        *df.columns, (F.lit(start) + F.col("_offset") + F.col("_rn")).cast("bigint").alias(id_col)
    )
