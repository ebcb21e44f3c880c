"""As-of joins: each row of one table with the latest earlier row of another, for the same key.

Both tables are sorted together by key and time and dealt out in ranges, so a key that owns a large part of the
rows is spread over many tasks. Each range passes its last right-hand row on to the ranges after it; that is
one row a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.ordering import _BUCKET, with_range_buckets


def join_latest_before(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, tie: str, into: str, num_buckets: int | None = None
) -> DataFrame:
    """``left`` with a struct ``into``: the row of ``right`` with the same key and the latest time before its own.

    Of right-hand rows at that time, the one with the greatest ``tie`` is taken. A row at the very time of the left-hand
    row is not before it. Left-hand rows without such a row, without a key or without a time stay, with NULL.
    """
    known = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    rows, found = F.struct(*[F.col(f"`{c}`") for c in left.columns]), F.struct(*[F.col(f"`{c}`") for c in right.columns])
    # At equal times left-hand rows come first, so they don't see the right-hand ones.
    asked = left.where(known).select(
        F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(0).alias("_side"), rows.alias("_left"),
        F.lit(None).cast(right.select(found).schema[0].dataType).alias("_right"), F.lit(None).cast(right.schema[tie].dataType).alias("_tie"),
    )
    offered = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.lit(1).alias("_side"),
        F.lit(None).cast(left.select(rows).schema[0].dataType).alias("_left"), found.alias("_right"), F.col(tie).alias("_tie"),
    )
    order = ["_key", "_time", "_side", "_tie"]
    dealt = with_range_buckets(asked.unionByName(offered), order, num_buckets)

    so_far = Window.partitionBy(_BUCKET, "_key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = dealt.withColumn("_found", F.last("_right", ignorenulls=True).over(so_far)).where("_side = 0")
    # The last right-hand row of all ranges before; it serves a range's first key if that is the row's own.
    last = dealt.groupBy(_BUCKET).agg(F.max(F.when(F.col("_side") == 1, F.struct(*order, "_right"))).alias("_last"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(_BUCKET, F.max("_last").over(earlier).alias("_carried"))
    joined = here.join(F.broadcast(carried), _BUCKET, "left")
    from_before = F.when(F.col("_carried._key") == F.col("_key"), F.col("_carried._right"))
    matched = joined.select("_left.*", F.coalesce("_found", from_before).alias(into))
    return matched.unionByName(left.where(~known).withColumn(into, F.lit(None).cast(matched.schema[into].dataType)))
