"""Date and time transforms on timestamps without zone (``timestamp_ntz``) and dates.

Everything is calendar arithmetic on the wall-clock fields, so results do not depend on the
session time zone. ``datediff`` counts **boundaries crossed**, not elapsed units: one
microsecond across New Year is one year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date parts the transforms accept, largest first.
DATE_PARTS = ["year", "quarter", "month", "week", "day", "hour", "minute", "second", "millisecond", "microsecond"]

_MICROS = {
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _part(datepart: str) -> str:
    part = datepart.lower()
    if part not in DATE_PARTS:
        raise ValueError(f"unknown date part {datepart!r}; expected one of {DATE_PARTS}")
    return part


def _ntz(x) -> Column:
    return _c(x).cast("timestamp_ntz")


def date_trunc(datepart: str, value) -> Column:
    """Start of the ``datepart`` period containing ``value``, as ``timestamp_ntz``.

    Weeks start on Monday.
    """
    part = _part(datepart)
    ts = _ntz(value)
    if part in ("year", "quarter", "month", "week"):
        return F.trunc(F.to_date(ts), part).cast("timestamp_ntz")
    if part == "day":
        return F.to_date(ts).cast("timestamp_ntz")
    if part in ("hour", "minute", "second"):
        minute = F.minute(ts) if part != "hour" else F.lit(0)
        second = F.second(ts) if part == "second" else F.lit(0)
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute, second)
    return F.timestamp_add("MICROSECOND", -(_micro_of_day(ts) % F.lit(_MICROS[part])), ts) if part != "microsecond" else ts


def dateadd(datepart: str, interval, value) -> Column:
    """``value`` plus ``interval`` parts (a number or Column, possibly negative), as ``timestamp_ntz``.

    Month, quarter and year steps clamp to the month's last day (Jan 31 + 1 month = Feb 28/29).
    """
    part = _part(datepart)
    n = interval if isinstance(interval, Column) else F.lit(interval)
    if part == "quarter":
        return F.timestamp_add("MONTH", n * F.lit(3), _ntz(value))
    return F.timestamp_add(part.upper(), n, _ntz(value))


def _epoch_day(ts: Column) -> Column:
    return F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")


def _micro_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)
    return ((F.hour(ts).cast("bigint") * 60 + F.minute(ts)) * 60_000_000 + (seconds * 1_000_000).cast("bigint")).cast(
        "bigint"
    )


def _epoch_micros(ts: Column) -> Column:
    return _epoch_day(ts) * F.lit(_MICROS["day"]) + _micro_of_day(ts)


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def _sunday_week_start(ts: Column) -> Column:
    d = F.to_date(ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def datediff(first, second, datepart: str, week_start: str = "sunday") -> Column:
    """Signed number of ``datepart`` boundaries crossed going from ``first`` to ``second``.

    Weeks start on Sunday by default (``week_start='monday'`` for ISO weeks). NULL in gives NULL.
    """
    part = _part(datepart)
    a, b = _ntz(first), _ntz(second)
    if part == "year":
        return (F.year(b) - F.year(a)).cast("bigint")
    if part == "quarter":
        return ((F.year(b) * 4 + F.quarter(b)) - (F.year(a) * 4 + F.quarter(a))).cast("bigint")
    if part == "month":
        return ((F.year(b) * 12 + F.month(b)) - (F.year(a) * 12 + F.month(a))).cast("bigint")
    if part == "week":
        if week_start == "sunday":
            start_a, start_b = _sunday_week_start(a), _sunday_week_start(b)
        elif week_start == "monday":
            start_a, start_b = F.trunc(F.to_date(a), "week"), F.trunc(F.to_date(b), "week")
        else:
            raise ValueError("week_start must be 'sunday' or 'monday'")
        return (F.date_diff(start_b, start_a) / F.lit(7)).cast("bigint")
    if part == "day":
        return F.date_diff(F.to_date(b), F.to_date(a)).cast("bigint")
    unit = _MICROS[part]
    return _floor_div(_epoch_micros(b), unit) - _floor_div(_epoch_micros(a), unit)


def last_day(value, datepart: str = "month") -> Column:
    """Last date of the month, quarter or year containing ``value``."""
    part = _part(datepart)
    d = F.to_date(_c(value))
    if part == "month":
        return F.last_day(d)
    if part == "quarter":
        return F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)
    if part == "year":
        return F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1)
    raise ValueError("last_day takes month, quarter or year")


def current_timestamp() -> Column:
    """Now as a wall-clock timestamp without zone, fixed for the whole query."""
    return F.localtimestamp()


def current_timestamp_in_utc() -> Column:
    """Now in UTC, without zone, fixed for the whole query."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
