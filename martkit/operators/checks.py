"""Data-quality checks. Each returns the violating rows as a DataFrame; passing data gives none.

A check's failure count is the number of rows it returns, except for the row-count comparisons
and ``check_equality``, which say how to count in their docstrings (see ``failure_count``). The
checks are lazy DataFrames: a report aggregates them on the executors and only the counts reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.dates import dateadd
from martkit.operators.ordering import add_neighbours


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _where(df: DataFrame, where: str | Column | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def check_unique(df: DataFrame, column: str, where: str | Column | None = None, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` seen in more than one row, with their row counts."""
    rows = _where(df, where).where(F.col(column).isNotNull())
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_not_null(df: DataFrame, column: str, where: str | Column | None = None) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return _where(df, where).where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: list, where: str | Column | None = None) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with their row counts."""
    rows = _where(df, where).where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))


def check_relationships(
    df: DataFrame, column: str, parent: DataFrame, field: str, where: str | Column | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no match in ``parent.field``."""
    child = _where(df, where).where(F.col(column).isNotNull())
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, child[column] == keys["_parent_key"], "left_anti")


def check_unique_where(df: DataFrame, column: str, where: str | Column) -> DataFrame:
    """``check_unique`` over the rows meeting ``where``."""
    return check_unique(df, column, where)


def check_not_null_where(df: DataFrame, column: str, where: str | Column) -> DataFrame:
    """``check_not_null`` over the rows meeting ``where``."""
    return check_not_null(df, column, where)


def check_relationships_where(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    from_condition: str | Column | None = None,
    to_condition: str | Column | None = None,
) -> DataFrame:
    """Orphans after filtering each side: ``(id, right_id)`` per child row, ``right_id`` NULL.

    NULL child keys are skipped; repeated child rows are all reported.
    """
    orphans = check_relationships(df, column, _where(parent, to_condition), field, from_condition)
    return orphans.select(F.col(column).alias("id"), F.lit(None).cast(df.schema[column].dataType).alias("right_id"))


def check_accepted_range(
    df: DataFrame,
    column: str,
    min_value=None,
    max_value=None,
    inclusive: bool = True,
    where: str | Column | None = None,
) -> DataFrame:
    """Rows whose ``column`` lies outside the bounds; bounds may be values or Columns; NULL passes."""
    value = F.col(column)
    broken = F.lit(False)
    if min_value is not None:
        lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
        broken = broken | (value < lo if inclusive else value <= lo)
    if max_value is not None:
        hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
        broken = broken | (value > hi if inclusive else value >= hi)
    return _where(df, where).where(F.coalesce(broken, F.lit(False)))


def check_not_accepted_values(df: DataFrame, column: str, values: list, where: str | Column | None = None) -> DataFrame:
    """Distinct forbidden values that occur, as ``value_field``."""
    return _where(df, where).where(F.col(column).isin(values)).select(F.col(column).alias("value_field")).distinct()


def check_expression_is_true(
    df: DataFrame, expression: str | Column, column: str | None = None, condition: str | Column | None = None
) -> DataFrame:
    """Rows meeting ``condition`` where ``expression`` is false; a NULL result passes.

    With ``column`` the expression is a suffix such as ``'>= 1'`` applied to that column.
    """
    if column is not None and isinstance(expression, str):
        expression = f"`{column}` {expression}"
    test = F.expr(expression) if isinstance(expression, str) else expression
    return _where(df, condition).where(~test)


def check_at_least_one(df: DataFrame, column: str) -> DataFrame:
    """One row ``filled = 0`` if ``column`` has no non-NULL value (an empty table fails too)."""
    return df.agg(F.count(column).alias("filled")).where(F.col("filled") == 0)


def check_not_constant(df: DataFrame, column: str) -> DataFrame:
    """One row ``distinct_values = 1`` if exactly one distinct non-NULL value occurs.

    Computed from ``min`` and ``max``, which are partial aggregates, rather than a distinct count.
    """
    stats = df.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    return stats.where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi"))).select(
        F.lit(1).cast("bigint").alias("distinct_values")
    )


def check_not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0) -> DataFrame:
    """One row ``not_null_proportion`` if the share of non-NULL values is outside the closed range.

    An empty table has no proportion and passes.
    """
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    stats = df.agg(share.alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return stats.where(p.isNotNull() & ((p < F.lit(at_least)) | (p > F.lit(at_most))))


def check_equal_rowcount(df: DataFrame, other: DataFrame) -> DataFrame:
    """Always one row ``count_a, count_b, diff_count``; failures are ``abs(diff_count)``."""
    a = df.agg(F.count(F.lit(1)).alias("count_a"))
    b = other.agg(F.count(F.lit(1)).alias("count_b"))
    return a.crossJoin(b).select("count_a", "count_b", (F.col("count_a") - F.col("count_b")).alias("diff_count"))


def check_fewer_rows_than(df: DataFrame, other: DataFrame) -> DataFrame:
    """Always one row ``count_our_model, count_comparison_model, row_count_delta``.

    Failures are the excess when positive, 1 when the counts are equal, 0 when fewer.
    """
    a = df.agg(F.count(F.lit(1)).alias("count_our_model"))
    b = other.agg(F.count(F.lit(1)).alias("count_comparison_model"))
    return a.crossJoin(b).select(
        "count_our_model",
        "count_comparison_model",
        (F.col("count_our_model") - F.col("count_comparison_model")).alias("row_count_delta"),
    )


def check_equality(df: DataFrame, other: DataFrame, compare_columns: list[str] | None = None) -> DataFrame:
    """Set difference both ways, tagged ``which_diff`` = ``a_minus_b`` or ``b_minus_a``.

    Duplicates are ignored and NULLs equal NULLs (``EXCEPT DISTINCT``).
    """
    cols = compare_columns or df.columns
    a = df.select(*cols)
    b = other.select(*cols)
    a_minus_b = a.subtract(b).select(F.lit("a_minus_b").alias("which_diff"), *cols)
    b_minus_a = b.subtract(a).select(F.lit("b_minus_a").alias("which_diff"), *cols)
    return a_minus_b.unionByName(b_minus_a)


def check_cardinality_equality(df: DataFrame, column: str, other: DataFrame, field: str) -> DataFrame:
    """``(side, value, num_rows)`` pairs found on one side only; NULL is a value."""
    a = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    b = other.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return a.subtract(b).select(F.lit("a").alias("side"), "value", "num_rows").unionByName(
        b.subtract(a).select(F.lit("b").alias("side"), "value", "num_rows")
    )


def check_unique_combination(df: DataFrame, columns: list[str], count_name: str = "n") -> DataFrame:
    """Key tuples seen more than once; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_recency(df: DataFrame, field: str, datepart: str, interval: int, as_of) -> DataFrame:
    """One row ``most_recent, threshold`` if ``max(field)`` is before ``as_of`` minus the interval.

    An empty table passes. ``as_of`` is a value or Column, passed in so the check is repeatable.
    """
    now = as_of if isinstance(as_of, Column) else F.lit(as_of)
    stats = df.agg(F.max(field).alias("most_recent")).select(
        "most_recent", dateadd(datepart, -interval, now).alias("threshold")
    )
    return stats.where(F.col("most_recent") < F.col("threshold"))


def check_sequential_values(
    df: DataFrame, column: str, interval: int = 1, datepart: str | None = None, previous_name: str | None = None
) -> DataFrame:
    """Values whose predecessor in global order is not exactly one ``interval`` earlier.

    NULLs are skipped and the first value passes. Repeated values fail (their step is 0). The
    global order is computed over range buckets, not in one task.
    """
    previous_name = previous_name or f"previous_{column}"
    values = df.select(column).where(F.col(column).isNotNull())
    with_prev = add_neighbours(values, [], [column], [column], "previous", prefix="_prev_")
    prev = F.col(f"_prev_{column}")
    expected = dateadd(datepart, interval, prev) if datepart else prev + F.lit(interval)
    if datepart:
        expected = expected.cast(df.schema[column].dataType)
    return with_prev.where(prev.isNotNull() & (F.col(column) != expected)).select(
        column, prev.alias(previous_name)
    )


def _filler(dtype: str) -> Column:
    """A constant of type ``dtype`` standing in for NULL inside an ordering key."""
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return F.lit("1970-01-01").cast(dtype)
    if dtype == "string":
        return F.lit("")
    return F.lit(0).cast(dtype)


def check_mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound: str,
    upper_bound: str,
    partition_by: list[str] | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    open_upper: object | None = None,
    tiebreak: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows whose range is empty or reversed, has NULL bounds, or runs into the next one.

    Rows are ordered per ``partition_by`` by lower then upper bound, NULLs last, then by
    ``tiebreak``. A row fails when a bound is NULL, when not ``lower < upper`` (``<=`` if zero
    length is allowed), or when ``upper OP next lower`` is not true: OP is ``<=`` for
    ``gaps='allowed'``, ``=`` for ``'not_allowed'`` and ``<`` for ``'required'``. The last row of
    a partition skips the second test. ``open_upper`` replaces a NULL upper bound (an open
    range). Returns the ``keep`` columns plus the flags ``lower_not_below_upper`` and
    ``overlaps_next``.
    """
    parts = partition_by or []
    types = dict(df.dtypes)
    upper = F.col(upper_bound)
    if open_upper is not None:
        upper = F.coalesce(upper, F.lit(open_upper).cast(types[upper_bound]))
    prepared = df.select(
        *df.columns,
        F.col(lower_bound).alias("_lo"),
        upper.alias("_hi"),
        F.col(lower_bound).isNull().alias("_lo_null"),
        F.coalesce(F.col(lower_bound), _filler(types[lower_bound])).alias("_lo_k"),
        upper.isNull().alias("_hi_null"),
        F.coalesce(upper, _filler(types[upper_bound])).alias("_hi_k"),
        F.lit(1).alias("_one"),
    )
    order = ["_lo_null", "_lo_k", "_hi_null", "_hi_k", *(tiebreak or [])]
    with_next = add_neighbours(prepared, parts, order, ["_lo", "_one"], "next", prefix="_next")
    lo, hi, next_lo = F.col("_lo"), F.col("_hi"), F.col("_next_lo")
    is_last = F.col("_next_one").isNull()
    ordered = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    lower_bad = F.coalesce(~ordered, F.lit(True))
    if gaps == "allowed":
        fits = hi <= next_lo
    elif gaps == "not_allowed":
        fits = hi == next_lo
    elif gaps == "required":
        fits = hi < next_lo
    else:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    next_bad = F.when(is_last, F.lit(False)).otherwise(F.coalesce(~fits, F.lit(True)))
    flagged = with_next.select(
        *(keep or df.columns), lower_bad.alias("lower_not_below_upper"), next_bad.alias("overlaps_next")
    )
    return flagged.where(F.col("lower_not_below_upper") | F.col("overlaps_next"))


def check_assert_equal(df: DataFrame, actual: str, expected: str, null_safe: bool = False) -> DataFrame:
    """Rows where two columns differ; a NULL on either side passes unless ``null_safe``."""
    if null_safe:
        return df.where(~F.col(actual).eqNullSafe(F.col(expected)))
    return df.where(F.col(actual) != F.col(expected))


def check_not_empty_string(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is exactly the empty string."""
    return df.where(F.col(column) == F.lit(""))


def failure_count(kind: str, result: DataFrame) -> Column:
    """An aggregate Column giving a check's failure count over its ``result`` rows.

    ``equal_rowcount``: ``abs(diff_count)``; ``fewer_rows_than``: the excess, 1 if equal;
    ``equality``: rows plus the absolute difference between the two sides; others: rows.
    """
    if kind == "equal_rowcount":
        return F.coalesce(F.sum(F.abs("diff_count")), F.lit(0)).cast("bigint")
    if kind == "fewer_rows_than":
        d = F.col("row_count_delta")
        return F.coalesce(F.sum(F.when(d > 0, d).when(d == 0, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")
    if kind == "equality":
        a = F.count_if(F.col("which_diff") == "a_minus_b")
        b = F.count_if(F.col("which_diff") == "b_minus_a")
        return (F.count(F.lit(1)) + F.abs(a - b)).cast("bigint")
    return F.count(F.lit(1)).cast("bigint")


def failed_row_checks(df: DataFrame, conditions: dict[tuple[str, str], Column]) -> DataFrame:
    """All row checks of a table in one scan: ``check_name, column_name, violation`` for each check that a row fails.

    ``conditions`` gives for each ``(check_name, column_name)`` when a row fails it; NULL means it doesn't. The violation is the
    row as JSON.
    """
    failed = [F.when(fails, F.struct(F.lit(c).alias("check_name"), F.lit(col).alias("column_name"))) for (c, col), fails in conditions.items()]
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    rows = df.select(F.array_compact(F.array(*failed)).alias("_failed"), "*").where(F.size("_failed") > 0)
    return rows.select(row.alias("violation"), F.inline("_failed")).select("check_name", "column_name", "violation")
