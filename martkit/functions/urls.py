"""URL parsing as plain string expressions.

``parse_url`` is not used: it finds no host without a scheme, drops the port, keeps the leading
slash and rejects malformed text. These rules work on any text and never fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def url_host(field) -> Column:
    """Host (with port, case kept): drop ``android-app://``, ``http://`` and ``https://`` wherever
    they occur, then cut at the first ``/`` and then at the first ``?``."""
    s = _c(field)
    for prefix in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(prefix), F.lit(""))
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(field) -> Column:
    """Path without the leading slash and without the query; a ``#fragment`` stays.

    After dropping ``http://`` and ``https://``, the path is the text after the first ``/`` up to
    the first ``?``. Text with no ``/`` gives ``''`` if it has a ``?`` and is returned whole
    otherwise.
    """
    s = _c(field)
    for prefix in ("http://", "https://"):
        s = F.replace(s, F.lit(prefix), F.lit(""))
    after_host = F.regexp_replace(s, "^[^/]*/", "")
    return (
        F.when(F.contains(s, F.lit("/")), F.split_part(after_host, F.lit("?"), F.lit(1)))
        .when(F.contains(s, F.lit("?")), F.lit(""))
        .otherwise(s)
    )


def url_parameter(field, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``&``; NULL when absent or empty; not decoded.

    The match is on text, so ``source`` also finds ``utm_source=``.
    """
    after = F.split_part(_c(field), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))
