"""Numeric transforms: NULL-safe sums, equal-width buckets and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles and the miles-to-kilometres factor used for distances.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_add(*fields) -> Column:
    """Sum of the fields with NULL taken as 0; all NULL gives 0."""
    if not fields:
        raise ValueError("safe_add needs at least one field")
    total = None
    for f in fields:
        term = F.coalesce(_c(f), F.lit(0))
        total = term if total is None else total + term
    return total


def width_bucket(expr, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket ``1..n`` of ``[min, max)``, lower edge included; 0 below, ``n + 1`` from max up."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    return F.width_bucket(_c(expr).cast("double"), lit(min_value), lit(max_value), lit(num_buckets))


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(h))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
