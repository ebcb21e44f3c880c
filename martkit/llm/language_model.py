"""Scoring documents by the cross-entropy difference of two matched bigram models.

Both models know every word and every pair of neighbouring words of the corpus. The counts are Spark
tables that grow with it. A text's logarithmic chance is a sum of one term for each of its words and
pairs, so frequent ones can be looked up in every task, and a join finds all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm import arrays
from martkit.llm.columns import col, fresh
from martkit.llm.joins import MOST_SENT
from martkit.session import stored

_EDGE = np.uint64(0)  # stands before the first and after the last word of a text
_FLOOR, _SINGLE = 0.5, 5.0  # counts added: to every word, and to the words after another by their own chance
_PRIOR = 5.0  # occurrences of a pair that the target model takes from the corpus
_BOTH = ("target", "background")


def _steps(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of all words, each text's end included, and of their pairs with the word before; words per text."""
    for _, _, data, at in arrays.text_chunks(texts):
        starts, ends, first = arrays.words(data, at)
        n = np.diff(first)
        edges = np.r_[first[:-1][n > 0], first[1:][n > 0]]
        hashes = np.insert(arrays.span_hashes(data, starts, ends), edges, _EDGE)
        before, pairs = arrays.grams(hashes, first + 2 * np.r_[0, np.cumsum(n > 0)], 2)
        yield hashes[before + 1], pairs, n


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _counted(docs: DataFrame, text: str) -> DataFrame:
    """How often each word and pair occurs, in one or more rows; a word's own row has it as ``entry`` too."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, pairs, _ in _steps(batch.column(0)):
                for hashes in (words, pairs):
                    entries, at, n = np.unique(hashes, return_index=True, return_counts=True)
                    columns = [_signed(words[at]), _signed(entries), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, names=["word", "entry", "n"])

    return docs.select(col(text).cast("string").alias("text")).mapInArrow(count, "word long, entry long, n long")


@dataclass(frozen=True)
class Models:
    """What each word and pair adds to a text's logarithmic chance in both models.

    ``frequent`` has the sorted hashes of frequent ones and their terms, ``rare`` is a table of all others.
    ``unknown`` is the logarithmic chance of a word that the corpus doesn't have.
    """

    frequent: tuple[np.ndarray, np.ndarray]
    rare: DataFrame
    unknown: float


def _level(n: str) -> Column:
    """Counts in steps of about nine percent."""
    return F.floor(8 * F.log2(n))


def _least_level(counts: DataFrame, most: int) -> int:
    """The lowest level of counts that at most ``most`` rows reach."""
    least, rows = 8 * 64, 0  # above every count
    for level, n in counts.groupBy(_level("n").alias("level")).count().orderBy(F.desc("level")).collect():
        rows += n
        if rows > most:
            break
        least = level
    return least


def matched_models(target: DataFrame, others: DataFrame, text: str = "text", most_sent: int = MOST_SENT) -> Models:
    """Models of the target texts and of all texts, others included, from the counts of all words and pairs.

    One occurrence is taken off every count, as a text says nothing about itself: what occurs once has no
    term of its own, and its chance is that of an unknown word, or of the pair's second word. The
    background's counts are scaled to the size of the target's, so that both models are smoothed alike.
    The target model is the background's, with each pair's chance changed by how much more or less often
    than expected the target has it. Where it has too few to tell, the pair's second word decides, so no
    pair is ruled out because the target, a part of the corpus, happens to lack it. The terms of the most frequent words and pairs, up to
    ``most_sent``, are sent to every task.
    """
    counted = _counted(target, text).withColumn("target", F.col("n")).union(
        _counted(others, text).withColumn("target", F.lit(0).cast("long"))
    )
    counted = counted.groupBy("word", "entry").agg(F.sum("n").alias("n"), F.sum("target").alias("target")).filter("n > 1")
    left = 1 - 1 / F.col("n")
    both = (F.col("target") * left).alias("target"), (F.col("n") * left).alias("background")
    counts = stored(counted.select("word", "entry", "n", *both))

    is_word = F.col("word") == F.col("entry")
    size, all_, distinct = counts.filter(is_word).agg(*(F.coalesce(F.sum(m), F.lit(0.0)) for m in _BOTH), F.count("*")).first()
    total = size + _FLOOR * (distinct + 1)
    expected = F.col("background") * (size / max(all_, 1.0))
    counts = counts.select("word", "entry", "n", "target", expected.alias("background"))

    def of_word(model: str) -> Column:
        return F.log1p(F.col(model) / _FLOOR) - F.log1p(F.col("background") / _SINGLE)

    def of_pair(model: str) -> Column:
        n = F.col("p.background")
        if model == "target":
            of_its_word = (F.col("w.target") + _FLOOR) / (F.col("w.background") + _FLOOR)
            n = n * (F.col("p.target") + _PRIOR * of_its_word) / (n + _PRIOR)
        return F.log1p(n / (_SINGLE * (F.col(f"w.{model}") + _FLOOR) / total))

    words, pairs = counts.filter(is_word), counts.filter(~is_word)
    pairs = pairs.alias("p").join(words.alias("w"), "word")
    terms = words.select("entry", "n", *(of_word(m).cast("float").alias(m) for m in _BOTH)).union(
        pairs.select("p.entry", "p.n", *(of_pair(m).cast("float") for m in _BOTH))
    )
    frequent = _level("n") >= _least_level(counts, most_sent)
    found = terms.filter(frequent).drop("n").toArrow().sort_by("entry")
    sent = found["entry"].to_numpy(), np.stack([found[m].to_numpy() for m in _BOTH])
    return Models(sent, terms.filter(~frequent).drop("n"), float(np.log(_FLOOR / total)))


def _looked_up(keys: np.ndarray, values: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted hashes are among the keys, and these hashes' values."""
    if not len(keys):
        return np.zeros(len(hashes), bool), values[:, :0]
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = keys[at] == hashes
    return known, values[:, at[known]]


def score_documents(docs: DataFrame, models: Models, into: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_tokens``, both models' loss per token, and ``score``.

    A loss is the mean negative logarithm of the chance of each word, and of the text's end, after the
    word before it. ``score`` is background loss less target loss: the higher, the more a text is like
    the target. Texts without words have null losses and score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models.frequent)
    names = ["text", "entry", "n_tokens", *_BOTH]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums of each text's frequent words and pairs, and a row for each rare one."""
        keys, values = shared.value
        for batch in batches:
            ids, row = batch.column(0).to_numpy(), 0
            for words, pairs, n in _steps(batch.column(1)):
                own, row = ids[row : row + len(n)], row + len(n)
                owner = np.repeat(np.arange(len(n)), n + (n > 0))
                sums = np.zeros((2, len(n)))
                for hashes in (words.view(np.int64), pairs.view(np.int64)):
                    order = np.argsort(hashes)  # neighbours are looked up much faster
                    known, found = _looked_up(keys, values, hashes[order])
                    for total, terms in zip(sums, found):
                        total += np.bincount(owner[order[known]], terms, len(n))
                    missed = np.sort(order[~known])
                    rare = [pa.array(own[owner[missed]]), pa.array(hashes[missed])]
                    empty = [pa.nulls(len(rare[0]), kind) for kind in (pa.int64(), pa.float64(), pa.float64())]
                    yield pa.RecordBatch.from_arrays([*rare, *empty], names=names)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own, own, n, *sums)], names=names)

    key = fresh(docs, "text_hash")
    docs = docs.withColumn(key, F.xxhash64(col(text).cast("string")))
    parts = docs.select(key, col(text).cast("string")).mapInArrow(
        score, "text long, entry long, n_tokens long, target double, background double"
    )
    # A text's own sums need no partner; their text's hash as entry spreads them over the tasks.
    rare = models.rare.alias("r")
    parts = parts.alias("p").join(rare, (F.col("p.entry") == F.col("r.entry")) & F.col("p.n_tokens").isNull(), "left")
    sums = parts.groupBy("p.text").agg(
        F.max("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_tokens") + 1).alias("steps"),  # of all copies of the text, as are the sums
        *(F.sum(F.coalesce(f"p.{m}", f"r.{m}", F.lit(0.0))).alias(m) for m in _BOTH),
    )
    target, background = (F.when(F.col("n_tokens") > 0, -models.unknown - F.col(m) / F.col("steps")) for m in _BOTH)
    result = F.struct(
        "n_tokens", target.alias("target_loss"), background.alias("background_loss"), (background - target).alias("score")
    )
    found = fresh(docs, "found")
    scored = docs.join(sums.select(F.col("text").alias(key), result.alias(found)), key, "left")
    return scored.withColumn(into, F.col(found)).drop(*({key, found} - {into}))
