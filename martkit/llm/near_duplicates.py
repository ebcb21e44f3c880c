"""Near-duplicate texts: SetSketch registers find candidates, exact set comparison decides.

A text's registers are minima of hashes of its word shingles, truncated to exponentially spaced values.
They merge by maximum and agree the more often, the more alike two sets are. Texts that agree on a whole
band of registers meet one member of that band; the likelihood of both sketches tells pairs that may be
alike from chance meetings. Members of a band that this leaves in different groups meet each other too, so
texts that only share a template with the first member still find their copies. The groups so found are
compared on their full shingle sets in blocks of bounded size, which give a spanning forest of links,
never all pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from martkit.llm import arrays
from martkit.llm.columns import col
from martkit.llm.joins import sent_if_small
from martkit.llm.components import connected_components
from martkit.session import stored

REGISTERS, BAND = 100, 5
SPACING = 1.01  # ratio of neighbouring register values
BLOCK_TEXTS, BLOCK_BYTES = 400, 2 << 20
BLOCK_SKETCHES = 1000
MAYBE = 0.5  # estimated similarity from which texts go to the same group


def _folded() -> np.ndarray:
    out = np.arange(256, dtype=np.uint8)
    out[65:91] += 32
    return out


def shingle_sets(data: np.ndarray, at: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A shorter text is one shingle; one without words has none."""
    starts, ends, first = arrays.words(data, at)
    hashes = arrays.span_hashes(_folded()[data], starts, ends)
    begin, keys = arrays.grams(hashes, first, words)
    upto = np.searchsorted(begin, first)
    out = []
    for k in range(len(at) - 1):
        a, b = first[k], first[k + 1]
        some = keys[upto[k] : upto[k + 1]]
        if a < b and not len(some):
            some = arrays.grams(hashes[a:b], np.array([0, b - a]), b - a)[1]
        out.append(np.unique(some))
    return out


@lru_cache(maxsize=1)
def _seeds() -> np.ndarray:
    return arrays.mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(arrays._BASE)) | np.uint64(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each non-empty set."""
    sizes = [len(s) for s in sets]
    every = np.concatenate(sets)
    begins = np.r_[0, np.cumsum(sizes)[:-1]]
    least = np.empty((len(sets), REGISTERS), np.uint64)
    for k, seed in enumerate(_seeds()):
        x = every * seed
        least[:, k] = np.minimum.reduceat(x ^ (x >> np.uint64(32)), begins)
    waits = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.001)
    return np.clip(1 - np.log(waits / 50) / np.log(SPACING), 0, 65535).astype(np.uint16)


def sketches(text: Column, words: int) -> Column:
    """Set size, 128-bit fingerprint of the set, registers and band keys; the last three null without words."""

    @F.arrow_udf("struct<n: long, key: binary, registers: binary, bands: array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, keys, regs, bands = [], [], [], []
        number = np.arange(REGISTERS // BAND, dtype=np.uint64)
        for _, _, data, at in arrays.text_chunks(texts):
            sets = shingle_sets(data, at, words)
            some = [s for s in sets if len(s)]
            rows = iter(registers(some) if some else ())
            for s in sets:
                sizes.append(len(s))
                if not len(s):
                    for x in (keys, regs, bands):
                        x.append(None)
                    continue
                keys.append(np.array([s.sum(), np.bitwise_xor.reduce(arrays.mix(s))]).tobytes())
                r = next(rows)
                regs.append(r.tobytes())
                h = number
                for part in r.reshape(-1, BAND).T:
                    h = arrays.mix(h * np.uint64(arrays._BASE) + part)
                bands.append(h.view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(regs, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["n", "key", "registers", "bands"],
        )

    return sketch(text.cast("string"))


@F.arrow_udf(DoubleType())
def likely_similarity(r1: pa.Array, n1: pa.Array, r2: pa.Array, n2: pa.Array) -> pa.Array:
    """The Jaccard similarity under which both sketches are likeliest, given the sets' sizes."""
    if not len(r1):
        return pa.array([], pa.float64())
    a, b = (np.frombuffer(b"".join(r.to_pylist()), np.uint16).reshape(-1, REGISTERS) for r in (r1, r2))
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = n1.to_numpy().astype(float)[:, None]
    v = n2.to_numpy().astype(float)[:, None]
    u, v = u / (u + v), v / (u + v)
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: np.clip(-np.log1p(-x * (SPACING - 1) / SPACING) / np.log(SPACING), 1e-12, 1)
    up, down = chance(u - v * j), chance(v - u * j)
    same = np.clip(1 - up - down, 1e-12, 1)
    fit = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(same)
    return pa.array(j[np.arange(len(j)), fit.argmax(1)])


def _sketch_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the guests of a block and its other groups, where enough registers agree."""
    rows = np.frombuffer(b"".join(block["registers"]), np.uint16).reshape(-1, REGISTERS)
    keys, guest = block["component"].to_numpy(), block["guest"].to_numpy()
    root = pd.factorize(block["component"].map(bytes))[0]
    hosts, out = np.flatnonzero(~guest), []
    for x in np.flatnonzero(guest):
        others = hosts[root[hosts] != root[x]]
        for y in others[(rows[others] == rows[x]).sum(1) >= MAYBE * REGISTERS]:
            if root[y] != root[x]:
                root[root == root[y]] = root[x]
                out.append((keys[x], keys[y]))
    return pd.DataFrame(out, columns=["a", "b"])


def _links_within_bands(banded: DataFrame, heads: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between groups whose members share a band but not its head's group.

    All members of a band but the largest group's visit every block of it. The head has met everyone.
    """
    rest = banded.join(heads.filter("n > 2"), "band").filter("key != head").select("band", "key")
    rest = rest.join(groups.withColumnRenamed("node", "key"), "key", "left")
    rest = stored(rest.withColumn("component", F.coalesce("component", "key")))
    sizes = rest.groupBy("band", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"))
    split = sizes.filter("n > largest.n").select(
        "band",
        F.col("largest.component").alias("largest"),
        F.ceil(F.col("n") / BLOCK_SKETCHES).alias("blocks"),
        F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_SKETCHES).alias("tours"),
    )
    rest = rest.join(split, "band").join(sets.select("key", "registers"), "key")
    rest = rest.withColumns({"home": F.pmod(F.xxhash64("key"), "blocks"), "tour": F.pmod(F.xxhash64("key", F.lit(1)), "tours")})
    cell = lambda home, tour, guest: F.struct(home.alias("home"), tour.alias("tour"), F.lit(guest).alias("guest"))
    hosts = F.transform(F.sequence(F.lit(0), F.col("tours") - 1), lambda t: cell(F.col("home"), t, False))
    guests = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: cell(b, F.col("tour"), True))
    cells = F.when(F.col("component") == F.col("largest"), hosts).otherwise(F.concat(hosts, guests))
    visits = rest.select("band", "component", "registers", F.inline(cells))
    return visits.groupBy("band", "home", "tour").applyInPandas(_sketch_links, "a binary, b binary")


def _exact_links(words: int, alike: int):
    """Links inside one block, as a spanning forest: pairs of texts of which at least ``alike`` percent of
    the joint shingles are shared. Texts that already share a component aren't compared for its sake."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        sets, kept = [], []
        texts = pa.array(block["text"], pa.string())
        for first, _, data, at in arrays.text_chunks(texts):
            for k, s in enumerate(shingle_sets(data, at, words), first):
                if len(s) and np.array([s.sum(), np.bitwise_xor.reduce(arrays.mix(s))]).tobytes() == bytes(block["key"].iat[k]):
                    sets.append(s)
                    kept.append(k)
        if len(sets) < 2:
            return pd.DataFrame({"a": [], "b": []})
        block = block.iloc[kept]
        keys = [bytes(k) for k in block["key"]]
        root = pd.factorize(block["component"].map(bytes))[0]
        guest = block["guest"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, which = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(which, kind="stable")
        by_shingle, begins = owner[order], np.r_[0, np.cumsum(np.bincount(which))]
        ends = np.cumsum(sizes)
        out = []
        for x in np.flatnonzero(guest) if guest.any() else range(len(sets)):
            mine = which[ends[x] - sizes[x] : ends[x]]
            counts = begins[mine + 1] - begins[mine]
            upto = np.cumsum(counts)
            others = by_shingle[np.repeat(begins[mine] - upto + counts, counts) + np.arange(upto[-1])]
            shared = np.bincount(others, minlength=len(sets))
            for y in np.flatnonzero((100 * shared >= alike * (sizes[x] + sizes - shared)) & (root != root[x])):
                if root[y] != root[x]:
                    root[root == root[y]] = root[x]
                    out.append((keys[x], keys[y]))
        return pd.DataFrame(out, columns=["a", "b"])

    return links


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, alike: int = 80) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are lower-cased in A to Z and split at white space; a set holds the distinct shingles of
    ``words`` words, or the whole text if it is shorter. Documents are linked if at least ``alike``
    percent of their joint shingles are shared. ``component_id`` is the smallest id reachable by links;
    ``kept`` marks the document with that id. Texts without words are linked with nothing. Documents
    with equal sets are one node throughout, however many there are. Rows that repeat an id and its text
    get equal results. Rows without an id never lead others and are kept only where no id is in reach.
    """
    docs = docs.select(col(id).alias("id"), col(text).cast("string").alias("text"))
    found = stored(docs.select("id", sketches(F.col("text"), words).alias("s")).select("id", "s.*"))
    sets = stored(
        found.filter("n > 0")
        .groupBy("key")
        .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers"), F.first("bands").alias("bands"))
    )

    # Groups of sets that may be alike: each set meets the first member of each of its bands, then those
    # of its bands' other members that are in other groups.
    banded = sets.select(F.explode("bands").alias("band"), "key")
    heads = banded.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("n")).filter("n > 1")
    met = banded.join(heads.select("band", "head"), "band").filter("key != head").select("head", "key").distinct()
    one = sets.select(F.col("key").alias("head"), F.col("n").alias("n1"), F.col("registers").alias("r1"))
    two = sets.select("key", F.col("n").alias("n2"), F.col("registers").alias("r2"))
    maybe = met.join(one, "head").join(two, "key").filter(likely_similarity("r1", "n1", "r2", "n2") >= MAYBE)
    groups = connected_components(maybe, "head", "key")
    more = _links_within_bands(banded, heads, groups, sets)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    # Their texts, in blocks of bounded size.
    ids = groups.withColumnRenamed("node", "key").join(sets.select("key", "id"), "key").withColumnRenamed("component", "grp")
    texts = ids.join(docs.withColumnRenamed("id", "i"), F.col("id").eqNullSafe(F.col("i"))).select("key", "grp", "text")
    texts = stored(texts.dropDuplicates(["key", "text"]))
    in_blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES))
    # Only groups of several blocks need their number; these are few, so texts are mostly not shuffled to learn it.
    blocks = stored(texts.groupBy("grp").agg(in_blocks.alias("blocks")).filter("blocks > 1"))
    texts = texts.join(sent_if_small(blocks), "grp", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    texts = texts.withColumn("home", F.pmod(F.xxhash64("key"), F.col("blocks")))

    compare, schema = _exact_links(words, alike), "a binary, b binary"
    inside = texts.withColumns({"component": F.col("key"), "guest": F.lit(False)})
    links = stored(inside.groupBy("grp", "home").applyInPandas(compare, schema))
    wide = texts.filter("blocks > 1")
    if wide.limit(1).count():
        # Groups of several blocks: all but the largest component so far visit every block.
        parts = connected_components(links)
        wide = wide.join(parts.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        sizes = wide.groupBy("grp", "component").count()
        largest = sizes.groupBy("grp").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
        wide = stored(wide.join(largest, "grp"))
        guests = wide.filter("component != largest")
        tours = guests.groupBy("grp").agg(in_blocks.alias("tours"))
        hosts = wide.join(tours, "grp").withColumn("tour", F.explode(F.sequence(F.lit(0), F.col("tours") - 1)))
        guests = guests.join(tours, "grp").withColumn("tour", F.pmod(F.xxhash64("key", F.lit(1)), F.col("tours")))
        guests = guests.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("`to` != home")
        columns = ["grp", "tour", "key", "text", "component"]
        visits = hosts.select(*columns, "home", F.lit(False).alias("guest")).union(
            guests.select(*columns, F.col("to").alias("home"), F.lit(True).alias("guest"))
        )
        more = visits.groupBy("grp", "home", "tour").applyInPandas(_between(compare), schema)
        links = links.union(stored(more))

    parts = connected_components(links).withColumnRenamed("node", "key")
    least = sets.select("key", "id").join(parts, "key")
    least = least.join(least.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    classes = sets.select("key", F.col("id").alias("first")).join(least.select("key", "component_id"), "key", "left")
    classes = classes.select("key", F.coalesce("component_id", "first").alias("component_id"))
    # Dealt out anew, so that a set shared by very many documents can be split between tasks.
    out = found.select("id", "n", "key").join(classes.repartition(F.rand(1)), "key", "left")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("id").alias(id),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def _between(compare):
    """Only blocks that have guests are compared."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        return compare(block) if block["guest"].any() else pd.DataFrame({"a": [], "b": []})

    return links
