"""Digest columns: MD5 of a value's text and composite surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def hash_md5(field) -> Column:
    """Lower-case hex MD5 of the value's text (UTF-8); NULL gives NULL.

    Hash integers, strings, dates or decimals: the text of a double differs between engines.
    """
    return F.md5(_c(field).cast("string"))


def surrogate_key(*fields) -> Column:
    """MD5 of the fields' text joined by ``-``, each NULL written as ``''``.

    So NULL collides with ``''``, and (``a-b``, ``c``) with (``a``, ``b-c``); three NULLs give the
    MD5 of ``--``.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    parts = [F.coalesce(_c(f).cast("string"), F.lit("")) for f in fields]
    return F.md5(F.concat_ws("-", *parts))
