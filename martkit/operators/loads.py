"""Incremental loads as pure functions ``(target, source) -> next target``.

Parquet tables cannot be updated in place, so each strategy computes the whole next state as a
DataFrame and ``storage.replace_table`` swaps it in. Strategies:

- ``merge_upsert``: match on keys; update a matched row only when a value changed; insert the
  rest; keep unmatched target rows.
- ``append_load``: every source row is added.
- ``delete_insert``: target rows whose key occurs in the source are replaced by the source's.
- ``insert_overwrite``: target rows meeting a predicate are replaced by the source.

Managed columns exist only in the target (an identity, defaults). Inserted rows get their
defaults and new identity values; updated rows keep theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martkit.operators.ordering import add_dense_ids


@dataclass(frozen=True)
class ManagedColumn:
    """A target-only column: its type, an optional SQL default and whether it is an identity."""

    name: str
    data_type: str
    default: str | None = None
    identity: bool = False


def _keys(unique_key: str | list[str] | None) -> list[str]:
    if unique_key is None:
        return []
    return [unique_key] if isinstance(unique_key, str) else list(unique_key)


def add_managed_columns(df: DataFrame, managed: list[ManagedColumn]) -> DataFrame:
    """Append non-identity managed columns filled with their defaults (NULL without one).

    Every default is applied, ``false`` and ``0`` included.
    """
    out = df
    for m in managed:
        if m.identity:
            continue
        value = F.expr(m.default) if m.default is not None else F.lit(None)
        out = out.withColumn(m.name, value.cast(m.data_type))
    return out


def drop_managed_columns(df: DataFrame, managed: list[str] | list[ManagedColumn]) -> DataFrame:
    """The business columns of a stored table: every column except the managed ones."""
    names = {m.name if isinstance(m, ManagedColumn) else m for m in managed}
    return df.select(*[c for c in df.columns if c not in names])


def assign_identity(
    df: DataFrame, column: str, order_by: list[str], after: int = 0
) -> DataFrame:
    """Give rows ids ``after + 1 .. after + n`` in ``order_by`` order (see ``add_dense_ids``)."""
    return add_dense_ids(df, order_by, column, start=after)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    unique_key: str | list[str],
    update_columns: list[str] | None = None,
    null_safe: bool = False,
    predicates: Column | None = None,
    managed: list[ManagedColumn] | None = None,
    identity_order: list[str] | None = None,
    check_duplicates: bool = True,
    identity_after: int | None = None,
) -> DataFrame:
    """Change-detecting merge of ``source`` into ``target`` on ``unique_key``.

    Keys match with ``=``, so NULL keys never match and such source rows are inserted.
    ``predicates`` narrows the match; it sees target columns as ``t_<col>`` and source
    columns as ``s_<col>``. A matched row is updated only if some update column differs
    with ``<>`` (both non-NULL); ``null_safe=True`` also counts a change to or from NULL.
    Update columns default to every source column. Unmatched target rows are kept. Managed
    columns keep their values on update; inserted rows get defaults and, for an identity, ids
    after the target's maximum in ``identity_order`` order. Several source rows matching one
    target row raise ``ValueError`` when ``check_duplicates``. ``identity_after`` gives the
    current maximum identity when the caller already knows it, saving a job.
    """
    keys = _keys(unique_key)
    managed = managed or []
    managed_names = [m.name for m in managed]
    business = [c for c in target.columns if c not in managed_names]
    for c in source.columns:
        if c not in business:
            raise ValueError(f"source column {c} is not in the target; evolve the schema first")
    updates = update_columns or [c for c in source.columns if c not in keys]

    if check_duplicates:
        dup = source.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
        hit = dup.join(target.select(*keys), keys, "left_semi").limit(1).count()
        if hit:
            raise ValueError("several source rows match one target row; deduplicate the source first")

    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        part = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = part if cond is None else cond & part
    if predicates is not None:
        cond = cond & predicates
    identity = [m for m in managed if m.identity]
    # New rows that need identity values are found by an anti join on their own, so that only these are numbered.
    joined = t.join(s, cond, "left" if identity else "full_outer")

    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    changed = F.lit(False)
    for c in updates:
        differs = ~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}")) if null_safe else F.col(f"t_{c}") != F.col(f"s_{c}")
        changed = changed | F.coalesce(differs, F.lit(False))
    take_source = in_s & (~in_t | changed)
    inserted = in_s & ~in_t

    cols = []
    for c in business:
        if c in source.columns and (c in updates or c in keys):
            cols.append(F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        elif c in source.columns:
            cols.append(F.when(inserted, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            cols.append(F.col(f"t_{c}").alias(c))
    for m in managed:
        if m.identity:
            cols.append(F.col(f"t_{m.name}").alias(m.name))
        else:
            default = F.expr(m.default).cast(m.data_type) if m.default is not None else F.lit(None).cast(m.data_type)
            cols.append(F.when(inserted, default).otherwise(F.col(f"t_{m.name}")).alias(m.name))
    merged = joined.select(*cols, inserted.alias("_inserted"))

    kept = merged.drop("_inserted")
    if not identity:
        return kept
    ident = identity[0]
    after = identity_after if identity_after is not None else (target.agg(F.max(ident.name)).first()[0] or 0)
    unmatched = s.join(t, cond, "left_anti")
    types = dict(target.dtypes)
    new_rows = unmatched.select(
        *[(F.col(f"s_{c}") if c in source.columns else F.lit(None)).cast(types[c]).alias(c) for c in business]
    )
    numbered = assign_identity(add_managed_columns(new_rows, managed), ident.name, identity_order or keys, after)
    return kept.unionByName(numbered.select(*kept.columns))


def append_load(target: DataFrame, source: DataFrame) -> DataFrame:
    """Every target row and every source row (matching on ``FALSE``)."""
    return target.unionByName(source.select(*target.columns))


def delete_insert(target: DataFrame, source: DataFrame, unique_key: str | list[str] | None) -> DataFrame:
    """Drop target rows whose key occurs in the source, then add all source rows.

    Keys may repeat, so whole groups are replaced; NULL keys never delete; no key appends.
    """
    keys = _keys(unique_key)
    if not keys:
        return append_load(target, source)
    batch_keys = source.select(*keys)
    kept = target.join(batch_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def insert_overwrite(target: DataFrame, source: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Drop target rows where the predicate is true (all rows without one); add all source rows.

    Rows where the predicate is NULL are kept; source rows outside the predicate are added too.
    """
    if predicate is None:
        kept = target.limit(0)
    else:
        p = F.expr(predicate) if isinstance(predicate, str) else predicate
        kept = target.where(~F.coalesce(p, F.lit(False)))
    return kept.unionByName(source.select(*target.columns))


def rows_touched(target: DataFrame, source: DataFrame, unique_key: str | list[str], source_key: str | list[str] | None = None) -> DataFrame:
    """Target rows whose key equals some source key, each once (a semi join)."""
    keys = _keys(unique_key)
    skeys = _keys(source_key) or keys
    batch = source.select(*[F.col(s).alias(k) for s, k in zip(skeys, keys)])
    return target.join(batch, keys, "left_semi").select(*target.columns)


def _wider(a, b):
    """The common type of two column types when one widens into the other, else ``None``."""
    order = ["tinyint", "smallint", "int", "bigint"]
    sa, sb = a.simpleString(), b.simpleString()
    if sa in order and sb in order:
        return a if order.index(sa) >= order.index(sb) else b
    if isinstance(a, DecimalType) and isinstance(b, DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale)
        return DecimalType(min(38, digits + scale), scale)
    if sa in ("float", "double") and sb in ("float", "double"):
        return a if sa == "double" else b
    if sa == "string" or sb == "string":
        return a if sa == "string" else b
    return None


def evolve_schema(target: DataFrame, source: DataFrame, on_schema_change: str = "ignore") -> tuple[DataFrame, DataFrame]:
    """Reconcile the schemas of a target and a batch before loading.

    Shared columns are widened to a common type, so that no batch value is cut or lost.
    ``ignore``: the batch is projected to the target's columns (new ones dropped, missing ones
    NULL). ``append_new_columns``: new batch columns are appended to the target, NULL on old
    rows. Returns both aligned frames, in the target's new column order.
    """
    if on_schema_change not in ("ignore", "append_new_columns"):
        raise ValueError("on_schema_change must be 'ignore' or 'append_new_columns'")
    t_types = {f.name: f.dataType for f in target.schema.fields}
    s_types = {f.name: f.dataType for f in source.schema.fields}
    columns = list(target.columns)
    types = dict(t_types)
    for c in source.columns:
        if c in t_types and s_types[c] != t_types[c]:
            wider = _wider(t_types[c], s_types[c])
            if wider is None:
                raise ValueError(f"column {c}: cannot reconcile {t_types[c].simpleString()} and {s_types[c].simpleString()}")
            types[c] = wider
        elif c not in t_types and on_schema_change == "append_new_columns":
            columns.append(c)
            types[c] = s_types[c]

    def align(df: DataFrame, present: dict) -> DataFrame:
        return df.select(
            *[
                (F.col(c).cast(types[c]) if c in present else F.lit(None).cast(types[c])).alias(c)
                for c in columns
            ]
        )

    return align(target, t_types), align(source, s_types)


def evolved_append(target: DataFrame, source: DataFrame, on_schema_change: str = "append_new_columns") -> DataFrame:
    """Append ``source`` to ``target`` after reconciling their schemas (``evolve_schema``)."""
    t, s = evolve_schema(target, source, on_schema_change)
    return t.unionByName(s)

