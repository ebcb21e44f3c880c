"""Reshaping: column lists, empty-string cleanup, unpivot, pivot, grouping helpers and frequencies."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.strings import nullcheck
from martkit.operators.ordering import add_dense_ids


def star(
    df: DataFrame,
    except_: list[str] | None = None,
    prefix: str = "",
    suffix: str = "",
    relation_alias: str | None = None,
) -> list[Column]:
    """Every column of ``df`` in order, minus ``except_`` (matched ignoring case).

    Columns are renamed only when a prefix or suffix is given, so without them the list also
    serves as grouping keys. ``relation_alias`` qualifies the names (``alias.col``).
    """
    skip = {c.lower() for c in (except_ or [])}
    cols = []
    for name in df.columns:
        if name.lower() in skip:
            continue
        ref = F.col(f"{relation_alias}.`{name}`") if relation_alias else F.col(f"`{name}`")
        cols.append(ref.alias(f"{prefix}{name}{suffix}") if (prefix or suffix) else ref)
    return cols


def nullcheck_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``''`` becomes NULL in the named string columns; all else unchanged, order kept."""
    wanted = set(columns)
    return df.select(*[nullcheck(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def nullcheck_table(df: DataFrame) -> DataFrame:
    """``nullcheck_columns`` over every string column of ``df``."""
    return nullcheck_columns(df, [f.name for f in df.schema.fields if f.dataType.typeName() == "string"])


def unpivot(
    df: DataFrame,
    cast_to: str = "string",
    exclude: list[str] | None = None,
    remove: list[str] | None = None,
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long in one scan: one row per input row and remaining column.

    ``exclude`` columns stay as identifiers, ``remove`` columns are dropped (both matched ignoring
    case). Values are cast to ``cast_to`` first; NULL values give rows with NULL values, and
    booleans become ``'true'``/``'false'``.
    """
    ex = {c.lower() for c in (exclude or [])}
    rm = {c.lower() for c in (remove or [])}
    ids = [c for c in df.columns if c.lower() in ex]
    values = [c for c in df.columns if c.lower() not in ex and c.lower() not in rm]
    if not values:
        raise ValueError("unpivot has no columns left to turn into rows")
    cast = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return cast.unpivot(ids, values, field_name, value_name)


def slugify(text: str) -> str:
    """Column-name form of a value: lower case, runs of spaces or dashes to ``_``, other symbols dropped."""
    lowered = re.sub(r"[ -]+", "_", text.lower())
    return re.sub(r"[^a-z0-9_]+", "", lowered)


def pivot_columns(
    column: str | Column,
    values: list,
    alias: bool = True,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
    quote_identifiers: bool = False,
    distinct: bool = False,
) -> list[Column]:
    """One aggregate per value: ``agg([distinct] case when column cmp value then .. else .. end)``.

    Named ``prefix + value + suffix``, slugified unless ``quote_identifiers``. ``else_value`` takes
    part in the aggregate, so ``count`` needs it NULL. Comparisons: ``=``, ``!=``, ``<``, ``<=``,
    ``>``, ``>=``. Unlike ``groupBy().pivot()``, any comparison works and empty cells get
    ``else_value``.
    """
    col = F.col(column) if isinstance(column, str) else column
    ops = {
        "=": lambda a, b: a == b,
        "!=": lambda a, b: a != b,
        "<>": lambda a, b: a != b,
        "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b,
        ">": lambda a, b: a > b,
        ">=": lambda a, b: a >= b,
    }
    if cmp not in ops:
        raise ValueError(f"unsupported comparison {cmp!r}")
    then_c = then_value if isinstance(then_value, Column) else F.lit(then_value)
    else_c = else_value if isinstance(else_value, Column) else F.lit(else_value)
    aggs = {
        "sum": F.sum,
        "count": F.count,
        "min": F.min,
        "max": F.max,
        "avg": F.avg,
    }
    if agg not in aggs:
        raise ValueError(f"unsupported aggregate {agg!r}")
    out = []
    for v in values:
        case = F.when(ops[cmp](col, F.lit(v)), then_c).otherwise(else_c)
        if distinct and agg == "count":
            expr = F.count_distinct(case)
        elif distinct and agg == "sum":
            expr = F.sum_distinct(case)
        else:
            expr = aggs[agg](case)
        name = f"{prefix}{v}{suffix}"
        out.append(expr.alias(name if quote_identifiers else slugify(name)) if alias else expr)
    return out


def group_by_first(df: DataFrame, n: int, *aggregates: Column) -> DataFrame:
    """Group on the first ``n`` columns of ``df`` (``GROUP BY 1..n``) and aggregate."""
    if n < 1 or n > len(df.columns):
        raise ValueError("n must be between 1 and the number of columns")
    return df.groupBy(*df.columns[:n]).agg(*aggregates)


def column_values(df: DataFrame, column: str, count_name: str = "rows", rank_name: str = "rank", max_records: int | None = None) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their row counts and frequency rank.

    Ranked by count descending, then value ascending with NULL last; ``max_records`` keeps the
    top of that list. Ranks come from range-bucket numbering, so a column with very many
    distinct values is not ranked in one task.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    dtype = dict(counts.dtypes)[column]
    filler = F.lit("1970-01-01" if dtype.startswith(("date", "timestamp")) else "" if dtype == "string" else 0).cast(dtype)
    keyed = counts.select(
        column,
        count_name,
        (-F.col(count_name)).alias("_neg_rows"),
        F.col(column).isNull().alias("_is_null"),
        F.coalesce(F.col(column), filler).alias("_value"),
    )
    ranked = add_dense_ids(keyed, ["_neg_rows", "_is_null", "_value"], rank_name)
    ranked = ranked.withColumn(rank_name, F.col(rank_name).cast("int"))
    if max_records is not None:
        ranked = ranked.where(F.col(rank_name) <= max_records)
    return ranked.select(column, count_name, rank_name)


def ordered_values(
    spark: SparkSession,
    df: DataFrame | None,
    column: str,
    order_by: Column | None = None,
    descending: bool = False,
    default: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct values of ``column`` as text, with their ``rank`` in a chosen order.

    ``order_by`` is an aggregate over each value's rows; values without one come last, and ties go by
    value, NULL last. Without ``order_by``, values are in their own order. ``default`` stands in for a
    missing (``None``) or empty table.
    """
    if df is None or df.isEmpty():
        return spark.createDataFrame([(k, v) for k, v in enumerate(default, 1)], "rank int, value string")
    by = F.lit(0) if order_by is None else order_by
    found = df.groupBy(F.col(column).alias("_value")).agg(F.max(by) if order_by is None else by)
    found = found.toDF("_value", "_by")
    dtype = dict(found.dtypes)["_value"]
    filler = F.lit("1970-01-01" if dtype.startswith(("date", "timestamp")) else "" if dtype == "string" else 0).cast(dtype)
    keyed = found.select(
        F.col("_by").isNull().alias("_last"),
        F.coalesce(-F.col("_by") if descending else F.col("_by"), F.lit(0)).alias("_place"),
        F.col("_value").isNull().alias("_is_null"),
        F.coalesce("_value", filler).alias("_key"),
        F.col("_value").cast("string").alias("value"),
    )
    ranked = add_dense_ids(keyed, ["_last", "_place", "_is_null", "_key"], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "value")
