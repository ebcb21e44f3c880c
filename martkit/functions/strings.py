"""String transforms. NULL in gives NULL out unless a docstring says otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def concat(*fields) -> Column:
    """Join strings; any NULL part makes the result NULL."""
    return F.concat(*[_c(f) for f in fields])


def length(expression) -> Column:
    """Number of characters (Unicode code points)."""
    return F.char_length(_c(expression))


def position(substring_text, string_text) -> Column:
    """1-based index of the first occurrence of a literal substring; 0 when absent."""
    return F.position(_lit(substring_text), _c(string_text))


def replace(field, old_chars: str, new_chars: str) -> Column:
    """Replace every literal occurrence of ``old_chars`` (exact case) by ``new_chars``."""
    return F.replace(_c(field), F.lit(old_chars), F.lit(new_chars))


def right(string_text, length_expression) -> Column:
    """The last ``n`` characters; ``n = 0`` gives the empty string."""
    return F.right(_c(string_text), _lit(length_expression))


def split_part(string_text, delimiter_text: str, part_number: int) -> Column:
    """The 1-based part on a literal delimiter; ``''`` past the end."""
    if part_number == 0:
        raise ValueError("part_number is 1-based; 0 has no meaning")
    return F.split_part(_c(string_text), F.lit(delimiter_text), F.lit(part_number))


def nullcheck(column) -> Column:
    """``''`` becomes NULL; every other value, blanks included, is unchanged."""
    return F.nullif(_c(column), F.lit(""))


def cast_bool_to_text(field) -> Column:
    """``'true'``, ``'false'`` or NULL."""
    return _c(field).cast("boolean").cast("string")


def safe_cast(field, data_type: str) -> Column:
    """Cast that gives NULL where the value does not convert, instead of failing."""
    return _c(field).try_cast(data_type)
