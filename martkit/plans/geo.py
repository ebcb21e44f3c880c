"""Distance jobs between shop stores and located page views.

The map is cut into cells. For each cell only the stores that can be the nearest to some point in it are
candidates, and a view is compared with those of its own cell, whatever the number of stores.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import haversine_distance
from martkit.sources.tables import read_table

# Side of a map cell in degrees; the map has a fixed number of cells.
CELL = 5


def _located_stores(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_table(spark, folder, "stores")
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("store_id", "lat", "lon")
    )


def _unit(lat: Column, lon: Column) -> list[Column]:
    """The point on the unit sphere."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def _chord(a: list[Column], b: list[Column]) -> Column:
    """Straight-line distance, which orders points like the great-circle distance."""
    return F.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))


def _cell(lat: Column, lon: Column) -> list[Column]:
    return [F.floor(lat / CELL).cast("int").alias("cell_y"), F.floor(lon / CELL).cast("int").alias("cell_x")]


def candidate_stores(stores: DataFrame, cells: DataFrame) -> DataFrame:
    """Per map cell (``cell_y, cell_x``), the stores that may be nearest to a point in it.

    No point of a cell is farther from its middle than ``reach``, so a store that is more than twice
    that farther from the middle than the closest one is nearest to none of them.
    """
    reach = math.radians(CELL) / math.sqrt(2) * 1.001
    middle = _unit((F.col("cell_y") + 0.5) * CELL, (F.col("cell_x") + 0.5) * CELL)
    x, y, z = _unit(F.col("lat"), F.col("lon"))
    all_cells = cells.agg(F.collect_set(F.struct("cell_y", "cell_x")).alias("cells"))  # as many as the map has at most
    pairs = stores.join(F.broadcast(all_cells)).select("*", F.inline("cells")).withColumn("far", _chord(middle, [x, y, z]))
    least = pairs.groupBy("cell_y", "cell_x").agg(F.min("far").alias("least"))
    near = pairs.join(least, ["cell_y", "cell_x"]).where(F.col("far") <= F.col("least") + 2 * reach)
    store = F.struct("store_id", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
    return near.groupBy("cell_y", "cell_x").agg(F.collect_list(store).alias("stores"))


def nearest_store(views: DataFrame, stores: DataFrame) -> DataFrame:
    """For each located view row (repeats kept), the nearest store, smallest id on ties, and km."""
    located = views.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    located = located.select("view_id", "lat", "lon", *_cell(F.col("lat"), F.col("lon")))
    near = candidate_stores(stores, located.select("cell_y", "cell_x").distinct())
    here = located.join(near, ["cell_y", "cell_x"]).withColumn("here", F.struct(*[c.alias(n) for n, c in zip("xyz", _unit(F.col("lat"), F.col("lon")))]))
    far = lambda s: _chord([s["x"], s["y"], s["z"]], [F.col("here")[n] for n in "xyz"])
    best = F.array_min(F.transform("stores", lambda s: F.struct(far(s).alias("far"), s["store_id"].alias("store_id"), s["lat"].alias("lat"), s["lon"].alias("lon"))))
    return here.withColumn("best", best).select(
        "view_id",
        F.col("best.store_id").alias("store_id"),
        haversine_distance("lat", "lon", "best.lat", "best.lon", "km").alias("distance_km"),
    )


def nearest_store_per_view(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest store and its distance in km for every located page-view row."""
    return nearest_store(read_table(spark, folder, "page_views"), _located_stores(spark, folder))


def distance_matrix(stores: DataFrame) -> DataFrame:
    """Miles and km for every ordered pair of distinct stores; the output has every pair by definition."""
    one = stores.select(F.col("store_id").alias("from_store_id"), "lat", "lon")
    two = stores.select(F.col("store_id").alias("to_store_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    return one.join(two, F.col("from_store_id") != F.col("to_store_id")).select(
        "from_store_id",
        "to_store_id",
        haversine_distance("lat", "lon", "to_lat", "to_lon", "mi").alias("distance_mi"),
        haversine_distance("lat", "lon", "to_lat", "to_lon", "km").alias("distance_km"),
    )


def store_distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance (miles and km) for every ordered pair of distinct located stores."""
    return distance_matrix(_located_stores(spark, folder))


STORE_DISTANCE_MATRIX_SQL = """
with s as (select store_id, radians(lat) as la, radians(lon) as lo from stores where lat is not null and lon is not null)
select a.store_id as from_store_id, b.store_id as to_store_id,
    2 * 3961 * asin(sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2))) as distance_mi,
    2 * 3961 * asin(sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2))) * 1.60934 as distance_km
from s a join s b on a.store_id <> b.store_id
"""

NEAREST_STORE_PER_VIEW_SQL = """
with s as (select store_id, lat as slat, lon as slon from stores where lat is not null and lon is not null),
v as (select row_number() over () as rid, view_id, lat, lon from page_views where lat is not null and lon is not null),
d as (
    select rid, view_id, store_id,
        2 * 3961 * asin(sqrt(pow(sin((radians(slat) - radians(lat)) / 2), 2)
            + cos(radians(lat)) * cos(radians(slat)) * pow(sin((radians(slon) - radians(lon)) / 2), 2))) * 1.60934 as distance_km
    from v, s
)
select view_id, arg_min(store_id, (distance_km, store_id)) as store_id, min(distance_km) as distance_km
from d group by rid, view_id
"""
