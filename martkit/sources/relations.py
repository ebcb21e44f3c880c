"""Finding tables by name pattern and stacking them into one DataFrame by column name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def like_to_regex(pattern: str) -> re.Pattern:
    """SQL ``LIKE`` pattern (``%``, ``_``) as a case-insensitive regular expression."""
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return re.compile("^" + "".join(parts) + "$", re.IGNORECASE)


def like_prefix(prefix: str) -> str:
    """The pattern of names that start with ``prefix``."""
    return f"{prefix}%"


def names_like(names: list[str], pattern: str, exclude: str = "") -> list[str]:
    """Those of ``names`` that match ``pattern`` and not ``exclude`` (case-insensitive ``LIKE``)."""
    wanted, unwanted = like_to_regex(pattern), like_to_regex(exclude)
    return [n for n in names if wanted.match(n) and not unwanted.match(n)]


def find_tables(spark: SparkSession, table_pattern: str, schema_pattern: str = "%", exclude: str = "") -> list[str]:
    """Names of catalog tables and views matching the patterns (case-insensitive ``LIKE``).

    Temporary views match any ``schema_pattern``; stored tables are returned qualified by
    their database. Names matching ``exclude`` are left out. Sorted, which is the union order.
    """
    table_re = like_to_regex(table_pattern)
    schema_re = like_to_regex(schema_pattern)
    exclude_re = like_to_regex(exclude) if exclude else None

    def wanted(name: str) -> bool:
        return bool(table_re.match(name)) and not (exclude_re and exclude_re.match(name))

    found = {t.name for t in spark.catalog.listTables() if t.isTemporary and wanted(t.name)}
    for db in spark.catalog.listDatabases():
        if not schema_re.match(db.name):
            continue
        for t in spark.catalog.listTables(dbName=db.name):
            if not t.isTemporary and wanted(t.name):
                found.add(f"{db.name}.{t.name}")
    return sorted(found)


def find_tables_by_prefix(spark: SparkSession, prefix: str, exclude: str = "", schema_pattern: str = "%") -> list[str]:
    """``find_tables`` with the pattern ``prefix%``, as used for date-sharded tables."""
    escaped = prefix.replace("%", "\\%")
    return find_tables(spark, f"{escaped}%", schema_pattern, exclude)


def union_relations(
    relations: list[tuple[str, DataFrame]],
    column_override: dict[str, str] | None = None,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
    source_column_name: str = "_source_relation",
) -> DataFrame:
    """Union by column name with the source's name as the first column.

    Columns come in first-seen order with their first-seen type unless ``column_override``
    names one; a column missing from an input is NULL there. Values of other types are cast
    with ``try_cast``, so text that does not convert becomes NULL. ``include`` or ``exclude``
    (not both) filter the columns.
    """
    if include and exclude:
        raise ValueError("pass include or exclude, not both")
    if not relations:
        raise ValueError("no relations to union")
    order: list[str] = []
    types: dict[str, str] = {}
    for _, df in relations:
        for name, dtype in df.dtypes:
            if name not in types:
                order.append(name)
                types[name] = dtype
    types.update(column_override or {})
    if include:
        order = [c for c in order if c in set(include)]
    if exclude:
        order = [c for c in order if c not in set(exclude)]
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for name, df in relations:
        present = dict(df.dtypes)
        cols = [F.lit(name).alias(source_column_name)]
        for c in order:
            if c not in present:
                cols.append(F.lit(None).cast(types[c]).alias(c))
            elif present[c] == types[c]:
                cols.append(F.col(f"`{c}`"))
            else:
                cols.append(F.col(f"`{c}`").try_cast(types[c]).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_tables(spark: SparkSession, names: list[str], **kwargs) -> DataFrame:
    """``union_relations`` over catalog tables given by name."""
    return union_relations([(n, spark.table(n)) for n in names], **kwargs)
