"""Words, lines and n-grams of Arrow text columns as numpy arrays.

All helpers work on runs of whole texts of a few megabytes, so memory stays bounded by the chunk size
or by the single longest text. Hashes are 64-bit polynomials over the characters of a span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: Bytes that separate words: space and the control characters from tab to carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

OTHER, SPACE, LETTER, NUMBER = range(4)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    out = np.full(0x110000, OTHER, np.uint8)
    for pattern, value in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for m in regex.finditer(pattern, every):
            out[m.start() : m.end()] = value
    return out


def lowered(text: str) -> str:
    """Composed and lower-cased character by character."""
    text = unicodedata.normalize("NFC", text)
    return (text.replace("Σ", "σ") if "Σ" in text else text).lower()


def code_points(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts in a row, their code points, and where each text starts in these."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return joined, codes, np.r_[0, np.cumsum([len(t) for t in texts], dtype=np.int64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(1 << bits, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for every span; equal spans have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(20, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, end row, their UTF-8 bytes, and where each text starts in these."""
    if column.null_count:  # filling copies all texts
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def joined(parts: Iterable[pa.Array], kind: pa.DataType) -> pa.Array:
    """One array of the parts made for each run of texts, so that Python objects exist for one run at a time."""
    return pa.concat_arrays([pa.array([], kind), *parts])


def spans(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, cut where a text starts."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[at] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text (and the end) the index of its first word."""
    starts, ends = spans(~SEPARATOR[data], at)
    return starts, ends, np.searchsorted(starts, at)


def count_words(texts: pa.Array) -> pa.Array:
    """How many words each text has."""
    counts = [np.diff(words(data, at)[2]) for _, _, data, at in text_chunks(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def owners(first: np.ndarray) -> np.ndarray:
    """The text to which each word (or line) belongs."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def grams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the words that start an n-word window within their text, and the windows' hashes."""
    if len(hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    last = np.repeat(first[1:], np.diff(first)) - n
    at = np.flatnonzero(np.arange(len(hashes)) <= last)
    out = hashes[at]
    for k in range(1, n):
        out = out * np.uint64(_BASE) + hashes[at + k]
    return at, mix(out + np.uint64(n))


def in_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes ^ (owner.astype(np.uint64) + np.uint64(1)) * _M2)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys that occur more than once, and which of these positions repeat an earlier one."""
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    twice = twice[np.r_[True, twice[1:] != twice[:-1]]]
    found = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    at = np.flatnonzero(found)
    by = np.argsort(keys[at], kind="stable")
    again = np.zeros(len(at), bool)
    again[by[1:]] = keys[at][by[1:]] == keys[at][by[:-1]]
    return at, again


def covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in an n-word window that starts at one of ``at``."""
    begun = np.cumsum(np.bincount(at, minlength=size + 1))[:size]
    begun[n:] -= begun[:-n].copy()
    return begun > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's words (or lines)."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
