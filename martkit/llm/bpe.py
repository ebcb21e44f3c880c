"""Byte-pair encoding and decoding with a published vocabulary.

The encoder finds every vocabulary entry in a word with one Aho-Corasick pass, takes the longest at each
position and steps back where two neighbours could not stand side by side after merging. Whether two
entries can is looked up in a pair table that fills as pairs are met. The result equals applying the
merges one by one, in time linear in the word. Decoding gathers entries from one byte table by offset.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martkit.llm import arrays

_END = "Ā"  # stands for the end of a word, after characters 0 to 255 that stand for bytes
_MOST_WORDS = 250_000  # words whose tokens a worker remembers; beyond it, it starts anew
_MOST_PAIRS = 200_000  # the same for pairs of entries
_RUN_BYTES = 512 << 10  # text encoded at once; arrays of some 100 times its size exist meanwhile


def _byte_names() -> dict[str, str]:
    """Printable names of bytes in vocabulary files, to the characters 0 to 255."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + k): chr(b) for k, b in enumerate(rest)}


class Vocabulary:
    """Entries, merges and special tokens of a tokenizer file whose words end in a marked entry."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, names = spec["model"], _byte_names()
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix or spec["decoder"] is not None:
            raise ValueError("expected byte-pair encoding with marked word ends and no decoder")

        def plain(entry: str) -> str:
            end = entry.endswith(suffix) and len(entry) > len(suffix)
            return "".join(names[c] for c in (entry[: -len(suffix)] if end else entry)) + _END * end

        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.by_text = {plain(k): v for k, v in model["vocab"].items() if k not in self.special}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}  # pair: order of the merge, what it makes
        self.made: dict[int, tuple[int, int, int]] = {}  # entry: order of its merge, left and right part
        for order, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, whole = (model["vocab"][x] for x in (a, b, a + b))
            self.merged[left, right] = order, whole
            self.made.setdefault(whole, (order, left, right))
        self.fits: dict[int, bool] = {}  # by both entries in one number
        self.search = ahocorasick.Automaton()
        for entry, token in self.by_text.items():
            self.search.add_word(entry, (token, len(entry)))
        self.search.make_automaton()
        self.sizes = {token: len(entry) for entry, token in self.by_text.items()}
        self.shorter = {
            token: next((self.by_text[entry[:k]] for k in range(len(entry) - 1, 0, -1) if entry[:k] in self.by_text), -1)
            for entry, token in self.by_text.items()
        }  # the longest other entry that begins the entry
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}  # a word's hash: its number
        self.tokens = np.zeros(1 << 16, np.int32)
        self.size, self.begins = 0, [0]

    def _spine(self, token: int, side: int) -> list[tuple[float, int]]:
        """The parts of an entry along one edge, smallest first, each with the order in which it is absorbed."""
        out, absorbed = [], inf
        while True:
            out.append((absorbed, token))
            if token not in self.made:
                return out[::-1]
            absorbed, token = self.made[token][0], self.made[token][side]

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging leaves entries ``a`` and ``b`` side by side: no merge across their border comes first."""
        pair = a << 32 | b
        if (known := self.fits.get(pair)) is not None:
            return known
        left, right = self._spine(a, 2), self._spine(b, 1)
        i = j = 0
        while True:
            (a_next, x), (b_next, y) = left[i], right[j]
            across = self.merged.get((x, y), (inf, 0))[0]
            if across < a_next and across <= b_next:
                fits = False
                break
            if a_next == b_next == inf:
                fits = True
                break
            if a_next <= b_next:
                i += 1
            else:
                j += 1
        if len(self.fits) >= _MOST_PAIRS:
            self.fits.clear()
        self.fits[pair] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word (its characters standing for bytes, then the end mark)."""
        if (token := self.by_text.get(word)) is not None:
            return [token]
        n = len(word)
        option = [-1] * (n + 1)  # the next entry to try at each position; the longest first
        for last, (token, size) in self.search.iter(word):
            option[last + 1 - size] = token
        path, ends = [], [0]
        dead = bytearray(n + 1)
        while (at := ends[-1]) < n:
            while (token := option[at]) >= 0:
                option[at] = self.shorter[token]
                end = at + self.sizes[token]
                if not dead[end] and (not path or self.compatible(path[-1], token)):
                    path.append(token)
                    ends.append(end)
                    break
            else:
                dead[ends.pop()] = 1
                path.pop()
        return path

    def number(self, key: int, word: str) -> int:
        """The number under which the word's tokens are kept."""
        found = self.encode_word(word.encode("utf-8", "replace").decode("latin-1") + _END)
        if self.size + len(found) > len(self.tokens):
            self.tokens = np.concatenate([self.tokens, np.zeros(max(len(self.tokens), len(found)), np.int32)])
        self.tokens[self.size : self.size + len(found)] = found
        self.size += len(found)
        self.begins.append(self.size)
        self.known[key] = len(self.begins) - 2
        return self.known[key]


@lru_cache(maxsize=2)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def _entry_table(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all entries in a row, each with a space after it, and where each begins; an empty one ends the table."""
    spec = json.loads(text)
    entries = {v: k for k, v in spec["model"]["vocab"].items()} | {x["id"]: x["content"] for x in spec["added_tokens"]}
    parts = [(entries[i] + " ").encode() if entries.get(i) else b"" for i in range(max(entries) + 1)] + [b""]
    return np.frombuffer(b"".join(parts), np.uint8), np.r_[0, np.cumsum([len(e) for e in parts])]


def _split(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words: contractions, runs of letters, single numbers, runs of other characters."""
    kind = arrays.character_classes()[codes]
    edge = np.ones(len(codes) + 1, bool)
    edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == arrays.NUMBER)
    edge[at] = True
    quotes = np.flatnonzero((codes[:-1] == ord("'")) & edge[:-2] & edge[1:-1] & (kind[1:] == arrays.LETTER))
    if len(quotes):
        inner = np.searchsorted(at, quotes, "right") == np.searchsorted(at, quotes + 1, "right")
        quotes = quotes[inner]
        one = codes[quotes + 1]
        two = codes[np.minimum(quotes + 2, len(codes) - 1)]
        pairs = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            pairs |= (one == ord(a)) & (two == ord(b)) & ~edge[quotes + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        edge[quotes[pairs | single] + 1] = False
        edge[quotes[single] + 2] = True
        edge[quotes[pairs] + 3] = True
    starts = np.flatnonzero(edge[:-1])
    ends = np.append(starts[1:], len(codes))
    keep = kind[starts] != arrays.SPACE
    return starts[keep], ends[keep]


def _encode(v: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and how many each text has."""
    parts, pieces = [], []  # pieces: for each, the text and the special token that follows it, or -1
    special = re.compile("|".join(map(re.escape, sorted(v.special, key=len, reverse=True)))) if v.special else None
    for k, text in enumerate(texts):
        begin = 0
        for m in special.finditer(text) if special else ():
            parts.append(arrays.lowered(text[begin : m.start()]))
            pieces.append((k, v.special[m.group()]))
            begin = m.end()
        parts.append(arrays.lowered(text[begin:] if begin else text))
        pieces.append((k, -1))
    joined, codes, at = arrays.code_points(parts)
    starts, ends = _split(codes, at) if len(codes) else (np.zeros(0, np.int64),) * 2
    keys, example, which = np.unique(
        arrays.span_hashes(codes, starts, ends), return_index=True, return_inverse=True
    )
    if len(v.known) > _MOST_WORDS:
        v.forget()
    spans = zip(keys.tolist(), starts[example].tolist(), ends[example].tolist())
    numbers = np.fromiter(
        (n if (n := v.known.get(key)) is not None else v.number(key, joined[a:b]) for key, a, b in spans),
        np.int64,
        len(keys),
    )[which]
    begins = np.array(v.begins)
    sizes = begins[numbers + 1] - begins[numbers]
    ends_at = np.cumsum(sizes)
    ids = v.tokens[np.repeat(begins[numbers] - ends_at + sizes, sizes) + np.arange(sizes.sum())]
    upto = np.r_[0, ends_at][np.searchsorted(starts, at)]
    counts = np.diff(upto)
    owner, after = np.array(pieces, np.int64).reshape(-1, 2).T
    marked = after >= 0
    ids = np.insert(ids, upto[1:][marked], after[marked])
    return ids, np.bincount(owner, counts + marked, len(texts)).astype(np.int64)


def read_vocabulary(spark: SparkSession, path: str):
    """The tokenizer file at ``path``, read once by the driver and sent to every executor (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def token_runs(v: Vocabulary, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Token ids of all texts, a run of texts at a time, so that no whole batch of them is held."""
    for texts in batches:
        for first, end, _, _ in arrays.text_chunks(texts, _RUN_BYTES):
            found, sizes = _encode(v, [t or "" for t in texts[first:end].to_pylist()])
            ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32, copy=False)))


def encode(text: Column, vocabulary) -> Column:
    """Token ids of whole texts, as an array; null and empty texts give an empty array.

    Strings of special tokens inside a text become those tokens; none are added.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = _vocabulary(vocabulary.value)
        yield from token_runs(v, batches)
        # The worker lives on for other tasks, which need the memory.
        v.forget()
        v.fits.clear()

    return ids(text.cast("string"))


def decode(ids: Column, vocabulary) -> Column:
    """Texts of token id arrays: the entries, one space between two. Unknown ids give nothing; null gives ""."""
    # Under a MB, while the tokenizer file takes many times its size to read in every worker.
    table, offsets = _entry_table(vocabulary.value)
    unknown = len(offsets) - 2

    def text(some: np.ndarray) -> bytes:
        some = np.where((some < 0) | (some >= unknown), unknown, some).astype(np.int64)
        sizes = offsets[some + 1] - offsets[some]
        upto = np.cumsum(sizes)
        where = np.repeat(offsets[some] - upto + sizes, sizes) + np.arange(sizes.sum())
        return table[where].tobytes()[:-1]

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in batches:
            values = tokens.values.to_numpy(zero_copy_only=False)
            ends = np.asarray(tokens.offsets)
            for k in range(0, len(tokens), 200):
                run = range(k, min(k + 200, len(tokens)))
                yield pa.array((text(values[ends[i] : ends[i + 1]]) for i in run), pa.binary()).cast(pa.string())

    return texts(ids)
