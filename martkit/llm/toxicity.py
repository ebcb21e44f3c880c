"""Toxicity scores from a learned lexicon, misspellings included, with quotation told from abuse.

The lexicon has words, and stems (beginnings of words), that labelled toxic texts hold and clean ones
hardly do. A trie of it is intersected with the Levenshtein automaton of each word that shares half of
an entry, so misspelled entries are found too. Each hit is judged by the words around it: between
quotation marks it counts as quoted. A logistic model weighs the hits of the whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import arrays
from martkit.llm.columns import col

STEMS = (4, 5, 6)  # lengths of the beginnings of words that may become entries
WINDOW = 8  # words on either side in which quotation marks are sought
_QUOTES = [ord(c) for c in "\"“”„«»‘’"]
_EXACT, _FUZZY = 1, 2
_WORD = regex.compile(r"[\p{L}\p{N}]+")
_MOST_WORDS = 300_000  # words whose match a worker remembers


@dataclass(frozen=True)
class Model:
    """Entries (stems end in ``*``) and the weights of the text features, the constant first."""

    entries: tuple[str, ...]
    weights: tuple[float, ...] = field(default=())


def _edits(length: int) -> int:
    """How many edits an entry of this length may be away."""
    return int(length > 4)


class Matcher:
    """The trie of a lexicon and the words looked up so far."""

    def __init__(self, entries: tuple[str, ...]):
        self.words = {e for e in entries if not e.endswith("*")}
        self.stems = {e[:-1] for e in entries if e.endswith("*")}
        self.stem_sizes = sorted({len(s) for s in self.stems})
        self.trie: dict = {}
        self.pieces: set[tuple[bool, str]] = set()
        for word in self.words:
            node = self.trie
            for c in word:
                node = node.setdefault(c, {})
            node[""] = _edits(len(word))
            if node[""]:  # one edit leaves the front or the back half as it is
                half = len(word) // 2
                self.pieces |= {(True, word[:half]), (False, word[-half:])}
        self.sizes = sorted({len(p) for _, p in self.pieces})
        self.longest = max((len(w) + _edits(len(w)) for w in self.words), default=0)  # of misspelled entries
        self.known: dict[int, int] = {}

    def near(self, word: str) -> bool:
        """Whether an entry accepts ``word`` within its number of edits: the automaton's state is the row of
        distances between the trie's path and each beginning of the word."""
        todo = [(self.trie, list(range(len(word) + 1)))]
        while todo:
            node, row = todo.pop()
            if row[-1] <= node.get("", -1):
                return True
            for c, below in node.items():
                if c:
                    new = [row[0] + 1]
                    for k, w in enumerate(word):
                        new.append(min(new[k] + 1, row[k + 1] + 1, row[k] + (w != c)))
                    if min(new) <= 1:
                        todo.append((below, new))
        return False

    def match(self, word: str) -> int:
        if word in self.words or any(word[:n] in self.stems for n in self.stem_sizes):
            return _EXACT
        if 3 < len(word) <= self.longest and any((True, word[:n]) in self.pieces or (False, word[-n:]) in self.pieces for n in self.sizes):
            return _FUZZY * self.near(word)
        return 0

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text: exact and misspelled hits, plain and quoted, as logarithms, and hits per word."""
        joined, codes, at = arrays.code_points([arrays.lowered(t) for t in texts])
        kind = arrays.character_classes()[codes]
        starts, ends = arrays.spans((kind == arrays.LETTER) | (kind == arrays.NUMBER), at)
        keys, example, which = np.unique(arrays.span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
        found = np.zeros(len(keys), np.int8)
        for k, (key, a, b) in enumerate(zip(keys.tolist(), starts[example].tolist(), ends[example].tolist())):
            if (hit := self.known.get(key)) is None:
                hit = self.known[key] = self.match(joined[a:b])
            found[k] = hit
        hits = np.flatnonzero(found[which]) if len(which) else np.zeros(0, np.int64)
        first = np.searchsorted(starts, at)
        owner = np.searchsorted(first, hits, "right") - 1
        marks = np.r_[0, np.cumsum(np.isin(codes, _QUOTES))]
        before = starts[np.maximum(hits - WINDOW, first[owner])]
        after = ends[np.minimum(hits + WINDOW, first[owner + 1] - 1)]
        quoted = (marks[starts[hits]] > marks[before]) & (marks[after] > marks[ends[hits]])
        sort = found[which[hits]] if len(hits) else np.zeros(0, np.int8)
        counts = np.stack(
            [np.bincount(owner[(sort == s) & (quoted == q)], minlength=len(texts)) for s in (1, 2) for q in (False, True)], 1
        )
        rate = counts[:, [0, 2]].sum(1) / np.maximum(np.diff(first), 1)
        return np.column_stack([np.ones(len(texts)), np.log1p(counts), np.minimum(rate * 20, 3)])


@lru_cache(maxsize=2)
def _matcher(entries: tuple[str, ...]) -> Matcher:
    return Matcher(entries)


def _features(texts: pa.Array, entries: tuple[str, ...]) -> np.ndarray:
    m = _matcher(entries)
    parts = [
        m.features([t or "" for t in texts[first:end].to_pylist()]) for first, end, _, _ in arrays.text_chunks(texts)
    ]
    return np.concatenate(parts) if parts else np.zeros((0, 6))


def learn_lexicon(
    examples: DataFrame, text: str, label: str, least: int = 4, least_share: float = 0.01, purity: float = 0.9
) -> tuple[str, ...]:
    """Words and stems that toxic texts hold and others hardly do.

    An entry needs ``least`` toxic texts and ``least_share`` of all toxic texts; of all texts with it, the
    share ``purity`` is toxic. Texts with the same smallest word hash count once, so that copies of one
    text do not make its words entries. A stem is left out if a shorter one is an entry. Whole words stay beside
    their stems: only they are matched with misspellings, also in their first letters.
    """

    @F.arrow_udf("struct<sketch: long, terms: array<string>>")
    def terms(texts: pa.Array) -> pa.Array:
        def found(t: str | None) -> dict:
            words = {w for w in _WORD.findall(arrays.lowered(t or "")) if 2 < len(w) <= 64}
            sketch = min((zlib.crc32(w.encode()) for w in words), default=0)
            return {"sketch": sketch, "terms": [*words, *{w[:n] + "*" for w in words for n in STEMS if len(w) > n}]}

        kind = pa.struct([("sketch", pa.int64()), ("terms", pa.list_(pa.string()))])
        runs = (texts[first:end].to_pylist() for first, end, _, _ in arrays.text_chunks(texts))
        return arrays.joined((pa.array(map(found, run), kind) for run in runs), kind)

    toxic = examples.filter(col(label) == 1).count()
    counts = (
        examples.select(terms(col(text).cast("string")).alias("t"), col(label).cast("int").alias("y"))
        .select("t.sketch", "y", F.explode("t.terms").alias("term"))
        .groupBy("term", "sketch")
        .agg(F.max("y").alias("y"))
        .groupBy("term")
        .agg(F.sum("y").alias("toxic"), F.count("y").alias("texts"))
        .filter((F.col("toxic") >= max(least, least_share * toxic)) & (F.col("toxic") >= purity * F.col("texts")))
        .select("term")
        .collect()
    )
    found = {r.term for r in counts}
    shorter = lambda stem: any(stem[:n] + "*" in found for n in STEMS if n < len(stem) - 1)
    return tuple(sorted(t for t in found if not (t.endswith("*") and shorter(t))))


def fit(examples: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Learn the lexicon and the weights from labelled texts (label 1: toxic, 0: not; nulls are skipped).

    The examples are a bounded sample: their features, six numbers each, go to the driver. Without any
    toxic example the model gives every text the share of toxic ones, 0.
    """
    examples = examples.filter(col(label).isNotNull())
    entries = learn_lexicon(examples, text, label)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_features(texts, entries)), pa.list_(pa.float64()))

    rows = examples.select(features(col(text).cast("string")).alias("x"), col(label).cast("int").alias("y")).toPandas()
    if not len(rows) or not rows.y.any():
        return Model(entries, (-10.0, *[0.0] * 5))
    x, y = np.stack(rows.x), rows.y.to_numpy(float)
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return Model(entries, tuple(w.tolist()))


def toxicity_scores(docs: DataFrame, model: Model, into: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``into``: from 0 to 1, higher where the text is likelier to be toxic.

    A null or empty text has no hits and gets the score of a text without any.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            logit = _features(texts, model.entries) @ np.array(model.weights)
            yield pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        _matcher(model.entries).known.clear()  # the worker lives on for other tasks, which need the memory

    return docs.withColumn(into, score(col(text).cast("string")))
