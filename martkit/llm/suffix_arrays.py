"""Exact substring deduplication with suffix arrays built by induced sorting.

Every 50-byte string holds an anchor: the 20-byte string with the smallest hash among those inside it.
Equal strings have equal anchors, so only text around anchors that several documents share is compared.
Where an earlier document has the same surroundings, by their hash, all strings in them are known to repeat.
The text of the other surroundings of an anchor meets in one shard, whose suffix array shows which 50-byte
strings also start in a document with a smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm import arrays
from martkit.llm.columns import col
from martkit.session import stored

WINDOW, GRAM = 50, 20
_REACH = WINDOW - GRAM  # how far before an anchor the strings begin that it stands for
SHARD_BYTES = 512 << 10


# Induced sorting


def suffix_array(t: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``t`` in order; ties after ``depth`` values are in any order.

    ``t`` ends with its only 0. Suffixes are classed as smaller (S) or larger than the next; leftmost
    smaller ones are sorted first, and all others follow from them in two passes over the buckets. Each
    bucket is passed on in batches, one for each repetition of its value.
    """
    n = len(t)
    changes = t[1:] != t[:-1]
    after = np.flatnonzero(changes)[np.cumsum(changes) - changes]
    small = np.append(t[after + 1] > t[:-1], True)
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    first = _induced(t, small, left)
    inside = first[_member(left, n)[first]]
    # Name equal substrings between leftmost smaller suffixes alike, in order.
    ends = np.append(left[1:] + 1, n)
    hashes = arrays.span_hashes(t, left, ends)
    where = np.searchsorted(left, inside)
    names = np.empty(len(left), np.int64)
    names[where] = np.cumsum(np.append(True, hashes[where][1:] != hashes[where][:-1]))
    # The string of names is sorted by ranks of twice the length each round. A name stands for two values or more.
    width, distinct = 1, names.max()
    while 2 * width < depth and distinct < len(names):
        next_ = np.append(names[width:], np.zeros(min(width, len(names)), np.int64))[: len(names)]
        ranks, names = np.unique(names * (len(names) + 2) + next_, return_inverse=True)
        names, distinct, width = names + 1, len(ranks), width * 2
    return _induced(t, small, left[np.argsort(names, kind="stable")])


def _member(some: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, bool)
    out[some] = True
    return out


def _dealt(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key that keeps ties, each item's number among those of its key, and sizes of the keys."""
    order = np.argsort(keys, kind="stable")
    counts = np.bincount(keys)
    begins = np.cumsum(counts) - counts
    return order, np.arange(len(keys)) - begins[keys[order]], counts


def _induced(t: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that follows from ``seeds``, the leftmost smaller suffixes in order."""
    sizes = np.bincount(t)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    out = np.full(len(t), -1)
    by_value = t[seeds]
    order, _, counts = _dealt(by_value)
    seeds = seeds[order]
    upto = np.cumsum(np.append(counts, np.zeros(len(sizes) - len(counts), int)))

    def give(batch: np.ndarray, to_small: bool, front: np.ndarray) -> None:
        before = batch[batch > 0] - 1
        before = before[small[before] == to_small]
        if len(before):
            keys = t[before]
            order, number, counts = _dealt(keys)
            keys = keys[order]
            out[front[keys] - 1 - number if to_small else front[keys] + number] = before[order]
            front[: len(counts)] += -counts if to_small else counts

    heads = begins.copy()
    for v in range(len(sizes)):
        done = begins[v]
        while done < heads[v]:
            batch, done = out[done : heads[v]].copy(), heads[v]
            give(batch, False, heads)
        give(seeds[upto[v] - (counts[v] if v < len(counts) else 0) : upto[v]], False, heads)
    tails = ends.copy()
    for v in range(len(sizes) - 1, -1, -1):
        done = ends[v]
        if v == 0:
            tails[0] -= 1
            out[tails[0]] = len(t) - 1
        while done > tails[v]:
            batch, done = out[tails[v] : done][::-1].copy(), tails[v]
            give(batch, True, tails)
        give(out[begins[v] : heads[v]][::-1], True, tails)
    return out


def _common(data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the strings of WINDOW bytes at ``a`` and ``b`` are equal, eight bytes at a time."""
    eight = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    same = np.arange(len(a))
    for k in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        same = same[eight[a[same] + k] == eight[b[same] + k]]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out


def _judge(shard: pd.DataFrame) -> pd.DataFrame:
    """For each surrounding, a bit for every string in it that also starts in a document with a smaller id."""
    parts = shard["around"].map(bytes).tolist()
    sizes = np.array([len(p) + 1 for p in parts])
    data = np.frombuffer(b"\0".join(parts) + b"\0" * 9, np.uint8)
    t = data[: sizes.sum()].astype(np.int16) + np.int16(2)  # numpy sorts numbers this short by counting
    at = np.cumsum(sizes) - sizes
    t[at + sizes - 1] = 1
    suffixes = suffix_array(np.append(t, np.int16(0)), WINDOW)
    owner = np.append(np.repeat(np.arange(len(parts)), sizes), 0)
    left = np.append(np.repeat(at + sizes - 1, sizes), 0) - np.arange(len(owner))
    suffixes = suffixes[left[suffixes] >= WINDOW]
    # Common prefixes, in text order, of each suffix and the one before it in the array.
    before = np.full(len(owner), -1)
    before[suffixes[1:]] = suffixes[:-1]
    some = np.flatnonzero(before >= 0)
    equal = np.zeros(len(owner), bool)
    equal[some] = _common(data, some, before[some])
    groups = np.flatnonzero(~equal[suffixes])
    ids = shard["id"].to_numpy()[owner[suffixes]]
    least = np.repeat(np.minimum.reduceat(ids, groups), np.diff(np.append(groups, len(ids))))
    seen = suffixes[least < ids]
    bits = np.zeros(len(parts), np.int64)
    np.bitwise_or.at(bits, owner[seen], np.int64(1) << (seen - at[owner[seen]]))
    return shard[["id", "key", "start"]].assign(bits=bits)[bits != 0]


# Anchors


def _sliding(x: np.ndarray, n: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``n`` neighbours, ``len(x) - n + 1`` of them."""
    done = 1
    while done * 2 <= n:
        x, done = best(x[:-done], x[done:]), done * 2
    return best(x[: len(x) - (n - done)], x[n - done :]) if n > done else x


def _anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a run of texts, which start at ``at``."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = np.arange(len(data) - GRAM + 1)
    hashes = arrays.span_hashes(data, begins, begins + GRAM)
    least = _sliding(hashes, _REACH + 1, np.minimum)
    # A string that runs into the next text has no anchor.
    least[begins[: len(least)] + WINDOW > np.repeat(at[1:], np.diff(at))[: len(least)]] = 0
    most = _sliding(np.concatenate([np.zeros(_REACH, np.uint64), least, np.zeros(_REACH, np.uint64)]), _REACH + 1, np.maximum)
    place = np.flatnonzero(most == hashes)
    return place, hashes[place].view(np.int64)


def _lists(ends: np.ndarray, **columns: pa.Array) -> pa.Array:
    """Lists of structs that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays([*columns.values()], [*columns]))


_PLACE = pa.list_(pa.struct([("anchor", pa.int64()), ("print", pa.int64()), ("start", pa.int32()), ("size", pa.int32())]))


def anchors(texts: pa.Array) -> pa.Array:
    """The anchors of each text, with a hash of what surrounds them: all strings of WINDOW bytes that hold them."""

    def found(data: np.ndarray, at: np.ndarray) -> pa.Array:
        place, anchor = _anchors(data, at)
        text = np.searchsorted(at, place, "right") - 1
        start, end = np.maximum(place - _REACH, at[text]), np.minimum(place + WINDOW, at[text + 1])
        return _lists(
            np.searchsorted(place, at),
            anchor=pa.array(anchor),
            print=pa.array(arrays.span_hashes(data, start, end).view(np.int64)),
            start=pa.array((start - at[text]).astype(np.int32)),
            size=pa.array((end - start).astype(np.int32)),
        )

    return arrays.joined((found(data, at) for _, _, data, at in arrays.text_chunks(texts)), _PLACE)


_AROUND = pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("around", pa.binary())]))


def surroundings(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The bytes of each text at its ``places``."""
    longest = _REACH + WINDOW

    def cut(data: np.ndarray, at: np.ndarray, some: pa.Array) -> pa.Array:
        ends = np.r_[0, np.cumsum(some.value_lengths().to_numpy())]
        anchor, start, size = some.flatten().flatten()
        begin = np.repeat(at[:-1], np.diff(ends)) + start.to_numpy()
        # Each row of the view holds the longest surrounding that can start there.
        view = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(longest, np.uint8)), longest)
        around = view[begin][np.arange(longest) < size.to_numpy()[:, None]]
        edges = np.r_[0, np.cumsum(size.to_numpy())].astype(np.int32)
        around = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(edges), pa.py_buffer(around)])
        return _lists(ends, anchor=anchor, start=start, around=around)

    runs = arrays.text_chunks(texts)
    return arrays.joined((cut(data, at, places[first:end]) for first, end, data, at in runs), _AROUND)


_REST = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "spans": pa.list_(pa.list_(pa.int64())), "rest": pa.binary()}


def remaining(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Each text without the strings found, as bytes, and the removed spans as starts and ends."""

    def rest(k: int, data: np.ndarray) -> dict:
        gone = np.zeros(len(data), bool)
        if found[k].is_valid:
            start, bits = (found[k].values.field(name).to_numpy() for name in ("start", "bits"))
            row, number = np.nonzero((bits[:, None] >> np.arange(_REACH + 1)) & 1)
            starts = start[row] + number
            gone = arrays.covered(starts[starts + WINDOW <= len(data)], WINDOW, len(data))
        a, b = arrays.spans(gone, np.array([0, len(data)]))
        return {"n_bytes": len(data), "n_removed": int(gone.sum()), "spans": np.stack([a, b], 1).tolist(), "rest": data[~gone].tobytes()}

    kind = pa.struct(list(_REST.items()))
    runs = arrays.text_chunks(texts)
    parts = ([rest(first + k, data[at[k] : at[k + 1]]) for k in range(end - first)] for first, end, data, at in runs)
    return arrays.joined((pa.array(part, kind) for part in parts), kind)


def remove_repeated_substrings(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``rest`` of every text, as bytes.

    Removed is each byte covered by a string of 50 bytes that also starts in a document with a smaller
    id. Strings are judged on the texts as given. Ids are whole numbers; rows with equal ids never count
    against each other, and one without an id counts against none and loses nothing. A null text is
    empty.
    """
    docs = docs.select(col(id).cast("long").alias("id"), F.coalesce(col(text).cast("string"), F.lit("")).alias("text"))
    # Only rows with equal ids need the text's hash to tell them apart.
    docs = docs.withColumn("key", F.hash("text"))
    known = docs.filter("id is not null")
    every = F.arrow_udf(anchors, "array<struct<anchor: long, print: long, start: int, size: int>>")
    places = known.select("id", "key", F.inline(every("text"))).repartition("anchor")
    alike, anchor = Window.partitionBy("anchor", "print"), Window.partitionBy("anchor")
    places = places.withColumn("first", F.min("id").over(alike)).withColumns({
        "shared": F.min("id").over(anchor) < F.max("id").over(anchor),
        "several": F.min("print").over(anchor) < F.max("print").over(anchor),
    })
    # A later document has all strings of the first with these surroundings. What the first has is open,
    # unless the anchor has no other surroundings.
    later = F.col("id") > F.col("first")
    known_bits = F.struct("start", F.expr(f"shiftleft(1L, size - {WINDOW - 1}) - 1").alias("bits"))
    places = places.filter(F.col("shared") & (later | F.col("several"))).groupBy("id", "key").agg(
        F.collect_set(F.when(later, known_bits)).alias("found"),
        F.collect_set(F.when(~later, F.struct("anchor", "start", "size"))).alias("open"),
    )
    places = stored(places)

    some = places.filter("size(open) > 0").select("id", "key", "open")
    size = some.agg(F.sum(F.size("open"))).first()[0] or 0
    around = F.arrow_udf(surroundings, "array<struct<anchor: long, start: int, around: binary>>")
    some = known.join(some, ["id", "key"]).select("id", "key", F.inline(around("text", "open")))
    shards = F.pmod(F.xxhash64("anchor"), F.lit(size * (_REACH + WINDOW) // SHARD_BYTES + 1))
    judged = some.groupBy(shards.alias("shard")).applyInPandas(_judge, "id long, key int, start int, bits long")
    judged = stored(judged.groupBy("id", "key").agg(F.collect_list(F.struct("start", "bits")).alias("judged")))

    kind = "struct<n_bytes: long, n_removed: long, spans: array<array<long>>, rest: binary>"
    rest = docs.join(places.select("id", "key", "found"), ["id", "key"], "left").join(judged, ["id", "key"], "left")
    found = F.concat(*(F.coalesce(name, F.array()) for name in ("found", "judged")))
    rest = rest.select("id", F.arrow_udf(remaining, kind)("text", found).alias("r"))
    return rest.select(F.col("id").alias(id), "r.*")
