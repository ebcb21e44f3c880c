"""Mixing sources to target weights: token budgets for a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm import arrays
from martkit.llm.columns import col, fresh

SLICE_BITS = 12  # an epoch is cut into 4096 slices, whose token sums are added up before any document is placed


@dataclass
class Node:
    """A node of the weight tree: its weight among its siblings, and its children or (a leaf) its tokens."""

    weight: float
    children: dict[object, Node]
    room: float = 0.0


def budgets(leaves: Mapping[tuple, tuple[float, float]], total: float) -> dict[tuple, float]:
    """Tokens to take from each leaf; ``leaves`` has each path's weight and the most tokens it can give.

    A node's budget is divided among its children by weight. What a child cannot give is divided among
    its siblings, again by weight; only what all children together cannot give goes back to the
    parent's siblings. A parent weighs as much as its children together.
    """
    root = Node(0.0, {})
    for path, (weight, room) in leaves.items():
        node = root
        for name in path:
            node.weight, node.room = node.weight + weight, node.room + room
            node = node.children.setdefault(name, Node(0.0, {}))
        node.weight, node.room = node.weight + weight, node.room + room
    out: dict[tuple, float] = {}

    def deal(node: Node, path: tuple, budget: float) -> None:
        if not node.children:
            out[path] = budget
            return
        given, open_ = {}, {k: c for k, c in node.children.items() if c.weight > 0}
        left = min(budget, sum(c.room for c in open_.values()))
        while open_:
            scale = left / sum(c.weight for c in open_.values())
            short = [k for k, c in open_.items() if c.room <= scale * c.weight]
            if not short:
                given |= {k: scale * c.weight for k, c in open_.items()}
                break
            for k in short:
                given[k] = open_.pop(k).room
                left -= given[k]
        for k, c in node.children.items():
            deal(c, (*path, k), given.get(k, 0.0))

    if leaves:
        deal(root, (), total)
    return out


def mix_sources(
    docs: DataFrame,
    weights: Mapping[tuple, float],
    path: tuple[str, ...],
    total_tokens: float | None = None,
    most_epochs: int = 2,
    id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    into: str = "mix",
) -> DataFrame:
    """``docs`` chosen to the target weights, with a struct column ``into``: ``epoch`` and ``tokens``.

    ``path`` names the columns that place a document in the tree, ``weights`` the weight of each leaf; a
    key may end early and then holds for each leaf below it, by tokens. Leaves without a weight are left
    out. Tokens are words. Each epoch orders a leaf's documents anew by a seeded hash; a leaf gives the
    shortest prefix of its epochs, ``most_epochs`` at most, that reaches its budget. ``total_tokens`` is
    the size of the mix, by default that of the corpus. Nulls in ``path`` are values of their own. A
    text without words costs nothing and is chosen with its neighbours. Repeated rows keep together.

    Only one sum per leaf comes to the driver. Sums per slice of the hash range place whole slices;
    documents are summed one by one only in the slice where a budget ends.
    """
    columns, t = docs.columns, fresh(docs, "tokens")
    docs = docs.withColumn(t, F.arrow_udf(arrays.count_words, "long")(col(text).cast("string")))
    leaf = F.struct(*[col(c).cast("string").alias(f"p{k}") for k, c in enumerate(path)])
    sums = docs.groupBy(leaf.alias("leaf")).agg(F.sum(t).alias("tokens")).collect()
    tokens = {tuple(r.leaf): float(r.tokens or 0) for r in sums}
    weighted: dict[tuple, tuple[float, float]] = {}
    for key, weight in weights.items():
        under = {p: n for p, n in tokens.items() if p[: len(key)] == key}
        for p, n in under.items():
            weighted[p] = weight * n / max(sum(under.values()), 1), n * most_epochs
    takes = budgets(weighted, sum(tokens.values()) if total_tokens is None else total_tokens)
    rows = [
        (p, e, takes[p] - e * tokens[p])
        for p in takes
        for e in range(most_epochs)
        if takes[p] > e * tokens[p] or (e == 0 and not tokens[p])
    ]
    names = [f"p{k}" for k in range(len(path))]
    kinds = pa.schema([*((n, pa.string()) for n in names), ("epoch", pa.int32()), ("budget", pa.float64())])
    # As an Arrow table, as executors start more Python workers to read a list of tuples.
    table = pa.Table.from_pylist([dict(zip(kinds.names, (*p, e, b))) for p, e, b in rows], kinds)
    plan = docs.sparkSession.createDataFrame(table).select(F.struct(*names).alias("leaf"), "epoch", "budget")

    # The plan has a few rows for each leaf, all from the driver, so it can go to every executor.
    at = fresh(docs, "at")
    parts = plan.withColumnsRenamed({c: f"{at}_{c}" for c in plan.columns})
    place, epoch, budget = (f"{at}_{c}" for c in plan.columns)
    found = docs.join(F.broadcast(parts), leaf.eqNullSafe(F.col(place)))
    found = found.withColumn(at, F.xxhash64(F.lit(seed), epoch, col(id).cast("string")))
    part = F.shiftrightunsigned(at, 64 - SLICE_BITS)

    slices = found.groupBy(place, epoch, budget, part.alias("slice")).agg(F.sum(t).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(place, epoch).orderBy("slice"))
    ends = slices.withColumn("before", upto - F.col("n")).filter(F.col("before") < F.col(budget))
    ends = ends.groupBy(place, epoch).agg(F.max_by(F.struct("slice", "before"), "slice").alias("end"))
    end = f"{at}_end"
    ends = ends.select(F.col(place).alias(f"{at}_l"), F.col(epoch).alias(f"{at}_e"), F.col("end").alias(end))
    found = found.join(
        F.broadcast(ends), F.col(place).eqNullSafe(F.col(f"{at}_l")) & (F.col(epoch) == F.col(f"{at}_e")), "left"
    )
    last = F.coalesce(F.col(end)["slice"], F.lit((1 << SLICE_BITS) - 1))
    before = F.coalesce(F.col(end)["before"], F.lit(0))
    order = Window.partitionBy(place, epoch).orderBy(at)
    used = F.coalesce(F.sum(t).over(order.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    border = found.filter(part == last).withColumn(f"{at}_u", before + used)
    border = border.filter((F.col(f"{at}_u") < F.col(budget)) | (F.col(budget) <= 0)).drop(f"{at}_u")
    mix = F.struct(F.col(epoch).alias("epoch"), F.col(t).alias("tokens"))
    return found.filter(part < last).union(border).withColumn(into, mix).select(*[col(c) for c in columns], into)
