"""Near-duplicate vectors by an inverted index of pivots.

A few vectors serve as reference points. Every vector is described by its nearest ones, in order, and
entered in the list of each. Vectors that share enough lists are compared by cosine. A list is compared
in blocks of bounded size; a pair counts in one list only, that of the first reference point it shares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.columns import col
from martkit.llm.components import connected_components
from martkit.session import stored

NEAREST, SHARED = 6, 2  # lists that each vector enters; how many two vectors must share
BLOCK = 1000
MOST_PIVOTS = 2048
APART = 0.7  # reference points are less alike than this


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Unit rows; a row of zeros for vectors that are null, zero, of another size or not finite throughout."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    sizes = np.diff(np.asarray(vectors.offsets)) if len(vectors) else np.zeros(0, int)
    sizes = np.where(np.asarray(vectors.is_valid()), sizes, 0)
    out = np.zeros((len(vectors), size))
    if len(flat) == len(vectors) * size and (sizes == size).all():
        out[:] = flat.reshape(-1, size)
    else:
        at = np.r_[0, np.cumsum(sizes)]
        for k in np.flatnonzero(sizes == size):
            out[k] = flat[at[k] : at[k + 1]]
    with np.errstate(all="ignore"):
        out /= np.abs(out).max(1, keepdims=True)
        out /= np.linalg.norm(out, axis=1, keepdims=True)
    out[~np.isfinite(out).all(1)] = 0
    return out


def _apart(points: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` points of which none is close to an earlier one.

    Points within one dense cluster would rank differently for each of its vectors, which then share few lists.
    """
    points = points[np.abs(points).any(1)]
    free, chosen = np.ones(len(points), bool), []
    while len(chosen) < most and free.any():
        k = int(np.argmax(free))
        chosen.append(k)
        free &= points @ points[k] < APART
        free[k] = False
    return points[chosen]


def _compare(size: int, alike: float):
    """Links of one pair of blocks: how many each vector has, and a spanning forest of them."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.reset_index(drop=True)
        host = np.flatnonzero(~block["guest"].to_numpy())
        guest = np.flatnonzero(block["guest"].to_numpy())
        same = not len(guest)
        guest = host if same else guest
        vectors = np.stack(block["unit"]).reshape(len(block), size)
        pivots = np.stack(block["pivots"])
        used, which = np.unique(pivots, return_inverse=True)
        member = np.zeros((len(block), len(used)), np.float32)
        member[np.arange(len(block))[:, None], which.reshape(pivots.shape)] = 1
        rank = int(np.searchsorted(used, block["pivot"].iat[0]))
        near = (vectors[host] @ vectors[guest].T >= alike) & (member[host] @ member[guest].T >= min(SHARED, pivots.shape[1]))
        if rank:  # pairs that share an earlier reference point count in that one's list
            near &= member[host][:, :rank] @ member[guest][:, :rank].T == 0
        if same:
            np.fill_diagonal(near, False)
        copies = block["copies"].to_numpy()
        found = np.zeros(len(block), np.int64)
        found[host] += near @ copies[guest]
        if not same:
            found[guest] += near.T @ copies[host]
        root, keys, to = np.arange(len(block)), block["vec"].to_numpy(), np.full(len(block), -1)
        for a in np.flatnonzero(near.any(1)):
            for b in guest[near[a]]:
                if root[host[a]] != root[b]:
                    old, new = max(root[host[a]], root[b]), min(root[host[a]], root[b])
                    root[root == old] = new
                    to[old] = new
        some = np.flatnonzero((found > 0) | (to >= 0))
        # Kept as objects: beside a null, pandas would round the 64-bit keys to floats.
        other = pd.Series([keys[t] if t >= 0 else None for t in to[some]], dtype=object)
        return pd.DataFrame({"vec": keys[some], "n": found[some], "other": other})

    return links


def near_duplicate_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", alike: float = 0.93
) -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null label are linked if their cosine is ``alike`` or more. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the vector with that id. Vectors that are null, zero, of another length than most or
    not finite throughout are linked with nothing. Equal vectors are one node of the index and count as
    often as they occur. Retrieval may miss links of vectors whose nearest reference points differ much;
    no link below ``alike`` is given.

    The reference points lie apart and come from a bounded sample of distinct vectors, chosen by hash. There are as
    many as the root of the table's size at most, never over ``MOST_PIVOTS``; the sample is four times that.
    """
    spark = vectors.sparkSession
    rows = vectors.select(col(id).alias("id"), col(vector).cast("array<double>").alias("v"), col(label).alias("label"))
    # Equal vectors are one; the digest spares the shuffle the vectors themselves.
    rows = rows.withColumn("vec", F.when(F.col("label").isNotNull() & F.col("v").isNotNull(), F.xxhash64("label", "v")))
    sets = stored(rows.filter("vec is not null").groupBy("vec").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")))
    n = sets.count()
    mode = sets.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = mode["size"] if mode else 1
    sample = min(MOST_PIVOTS, max(32, int(n**0.5)))
    chosen = sets.orderBy(F.xxhash64("vec")).limit(4 * sample).select("v").toArrow()["v"].combine_chunks()
    points = _matrix(chosen, size) if len(chosen) else np.zeros((0, size))
    points = spark.sparkContext.broadcast(_apart(points, sample))
    k = min(NEAREST, len(points.value))

    @F.arrow_udf("struct<unit: array<double>, pivots: array<int>>")
    def described(v: pa.Array) -> pa.Array:
        unit = _matrix(v, size)
        nearest = np.argsort(-(unit @ points.value.T), axis=1, kind="stable")[:, :k]
        used = np.abs(unit).any(1)
        return pa.array(
            [{"unit": u, "pivots": p} if ok else None for u, p, ok in zip(unit, nearest.astype(np.int32), used)],
            pa.struct([("unit", pa.list_(pa.float64())), ("pivots", pa.list_(pa.int32()))]),
        )

    index = stored(sets.select("vec", "copies", "label", described("v").alias("d")).filter("d is not null").select("vec", "copies", "label", "d.*"))
    entries = index.withColumn("pivot", F.explode("pivots"))
    blocks = entries.groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    entries = entries.join(F.broadcast(blocks) if k else blocks, ["label", "pivot"]).withColumn("own", F.pmod(F.xxhash64("vec"), "blocks"))
    # Every two blocks of a list meet once, the one with the larger number as guest.
    meets = entries.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meets = meets.withColumns(
        {"low": F.least("own", "with"), "high": F.greatest("own", "with"), "guest": F.col("own") > F.col("with")}
    )
    found = stored(
        meets.select("label", "pivot", "low", "high", "vec", "copies", "unit", "pivots", "guest")
        .groupBy("label", "pivot", "low", "high")
        .applyInPandas(_compare(size, alike), "vec long, n long, other long")
    )
    links = found.groupBy("vec").agg(F.sum("n").alias("n"))
    parts = connected_components(found.filter("other is not null"), "vec", "other")
    parts = parts.join(sets.select(F.col("vec").alias("node"), "first"), "node")
    parts = parts.join(parts.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    usable = index.select("vec").withColumn("usable", F.lit(1))
    nodes = sets.select("vec", "first", "copies").join(usable, "vec", "left").join(links, "vec", "left")
    nodes = nodes.join(parts.select(F.col("node").alias("vec"), "component_id"), "vec", "left").select(
        "vec",
        F.when(F.col("usable") == 1, F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("usable") == 1, F.coalesce("component_id", "first")).alias("component_id"),
    )
    # Dealt out anew, so that a vector with very many copies can be split between tasks.
    out = rows.select("id", "vec").join(nodes.repartition(F.rand(1)), "vec", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )
