"""Substring deduplication by sentences: runs of consecutive sentences seen earlier in the corpus go."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import arrays
from martkit.llm.columns import col
from martkit.session import stored

_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True
#: Within a sentence, one of so many pairs of neighbouring words parts two clauses.
CLAUSE = 8


def _sentences(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where clauses start and end, first and past-last word of each, the text of each, and the sentence of each.

    A sentence ends after a stop followed by white space, or at a line's end; white space after it
    belongs to it. Every byte belongs to a sentence. Sentences are cut into clauses between words whose hashes say
    so: equal passages are cut alike wherever they stand, also if they begin within a sentence or have no stops.
    """
    edge = np.zeros(len(data) + 1, bool)
    stops = np.flatnonzero(_STOP[data[:-1]] & arrays.SEPARATOR[data[1:]]) + 1 if len(data) else np.zeros(0, np.int64)
    edge[stops] = True
    edge[np.flatnonzero(data == 0x0A)] = True
    word_starts, word_ends, _ = arrays.words(data, at)
    after = np.searchsorted(word_starts, np.flatnonzero(edge))
    begin = np.zeros(len(data) + 1, bool)
    begin[word_starts[after[after < len(word_starts)]]] = True
    begin[at] = True
    sentence = np.cumsum(begin)
    hashes = arrays.span_hashes(data, word_starts, word_ends)
    parted = arrays.mix(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(CLAUSE) == 0
    parted |= hashes[:-1] == hashes[1:]  # a word said over and over has no other place to cut
    begin[word_starts[1:][parted]] = True
    starts = np.flatnonzero(begin[:-1])
    ends = np.append(starts[1:], len(data))
    return starts, ends, np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends), np.searchsorted(at, starts, "right") - 1, sentence[starts]


def _runs(first: np.ndarray, past: np.ndarray, begins: np.ndarray, owner: np.ndarray, length: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The clauses that start a run, and the last one of each run.

    A run goes on until it has ``length`` clauses and ``least_words`` words. A text with fewer clauses but enough
    words is one run.
    """
    last = np.maximum(np.arange(len(first)) + length - 1, np.searchsorted(past, first + least_words))
    end = begins[owner + 1] - 1
    short = (last > end) & (np.arange(len(first)) == begins[owner]) & (past[end] - first >= least_words)
    starts = np.flatnonzero((last <= end) | short)
    return starts, np.minimum(last, end)[starts]


def run_hashes(length: int, least_words: int):
    """Hashes of every run of clauses of a text, by the number of the run's first clause."""

    @F.arrow_udf("array<struct<sentence: int, run: long>>")
    def hashes(texts: pa.Array) -> pa.Array:
        sizes, sentence, run = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, _, data, at in arrays.text_chunks(texts):
            starts, _, first, past, owner, _ = _sentences(data, at)
            word_starts, word_ends, _ = arrays.words(data, at)
            begins = np.searchsorted(starts, at)
            heads, last = _runs(first, past, begins, owner, length, least_words)
            words = arrays.span_hashes(data, word_starts, word_ends)
            sentence.append((heads - begins[owner[heads]]).astype(np.int32))
            run.append(arrays.span_hashes(words, first[heads], past[last]).view(np.int64))
            sizes.append(np.bincount(owner[heads], minlength=len(at) - 1))
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(sentence)), pa.array(np.concatenate(run))], names=["sentence", "run"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), rows)

    return hashes


def _without(length: int, least_words: int):
    @F.arrow_udf("struct<text: string, n_sentences: int, n_removed: int>")
    def rest(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kind = pa.struct([("text", pa.string()), ("n_sentences", pa.int32()), ("n_removed", pa.int32())])
        parts = []
        for row, end, data, at in arrays.text_chunks(texts):
            out, repeated = [], runs.slice(row, end - row)
            starts, ends, first, past, owner, sentence = _sentences(data, at)
            begins = np.searchsorted(starts, at)
            heads, last = _runs(first, past, begins, owner, length, least_words)
            until = np.zeros(len(starts), np.int64)
            until[heads] = last + 1
            sizes = repeated.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            found = np.repeat(begins[:-1], sizes) + repeated.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            covers = np.bincount(found, minlength=len(starts) + 1) - np.bincount(until[found], minlength=len(starts) + 1)
            gone = np.cumsum(covers)[:-1] > 0
            touched = np.zeros(sentence[-1] + 1 if len(sentence) else 1, bool)
            touched[sentence[gone]] = True
            for k in range(len(at) - 1):
                a, b = begins[k], begins[k + 1]
                text, removed, sentences = data[at[k] : at[k + 1]], 0, 0
                if a < b:
                    removed, sentences = int(touched[sentence[a] : sentence[b - 1] + 1].sum()), int(sentence[b - 1] - sentence[a]) + 1
                if removed:
                    text = text[~np.repeat(gone[a:b], (ends - starts)[a:b])]
                out.append({"text": text.tobytes().decode(), "n_sentences": sentences, "n_removed": removed})
            parts.append(pa.array(out, kind))
        return arrays.joined(parts, kind)

    return rest


def remove_repeated_spans(
    docs: DataFrame, id: str = "doc_id", text: str = "text", sentences: int = 3, least_words: int = 16
) -> DataFrame:
    """``id``, the text left, and how many sentences each document had and lost text of.

    Sentences are cut into clauses at places that their words choose, so that passages which begin within a
    sentence are found too. From every clause on, the words of ``sentences`` consecutive ones are hashed, and of more
    until there are ``least_words`` words: shorter repeats count as chance. A text with fewer is one run. Of equal
    runs anywhere in the corpus, the one with the smallest id, then place, stays; what lies inside any other is
    removed. Rows that repeat an id and its text are one document and get equal results. A null text
    gives an empty one.
    """
    docs = docs.select(col(id).alias("id"), F.coalesce(col(text).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("print", F.xxhash64("text"))
    runs = docs.select("id", "print", F.inline(run_hashes(sentences, least_words)("text")))
    place = F.struct("id", "print", "sentence")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    # Read back from files, the first places can be joined with very frequent runs split between tasks.
    first = stored(first.select("run", "first"))
    later = runs.join(first, "run").filter(~place.eqNullSafe(F.col("first")))
    later = later.groupBy("id", "print").agg(F.collect_set("sentence").alias("runs"))
    later = later.select(F.col("id").alias("i"), F.col("print").alias("p"), "runs")
    rest = docs.join(later, F.col("id").eqNullSafe(F.col("i")) & (F.col("print") == F.col("p")), "left")
    return rest.select(F.col("id").alias(id), _without(sentences, least_words)("text", "runs").alias("r")).select(col(id), "r.*")
