"""Connected components of a table of links, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from martkit.session import stored



def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node that a link joins to another, with the smallest node of its component.

    Each round hangs all neighbours of a node onto the smallest of them, until every component is a
    star; rounds grow with the logarithm of a component's width. A round's table is stored, so lost
    executors cost one round at most. Returns ``node`` and ``component``.
    """
    stars = links.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).filter("x != y").distinct()
    before = None
    while True:
        seen = Observation()
        sums = [F.sum(F.pmod(F.xxhash64("x", "y", F.lit(k)), F.lit(1 << 30))).alias(f"h{k}") for k in range(3)]
        stars = stored(stars.observe(seen, F.count("*").alias("n"), *sums))
        state = seen.get
        if state == before or not state["n"]:
            return stars.select(F.col("x").alias("node"), F.col("y").alias("component")).union(
                stars.select("y", "y").distinct()
            )
        before = state
        both = stars.union(stars.select("y", "x"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        hung = both.join(least, "x")
        stars = hung.select(F.col("y").alias("x"), F.col("m").alias("y")).union(least).filter("x != y")
        stars = stars.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct()
