"""Quality rules on repetition: how much of a text lies in duplicated n-grams and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import arrays
from martkit.llm.columns import col

#: Largest share of a text's word characters inside n-grams that repeat an earlier one, by n-gram length.
MOST_IN_GRAMS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: Largest share of lines, and of word characters in lines, that repeat an earlier line.
MOST_LINES, MOST_IN_LINES = 0.30, 0.20
#: Most symbols (``#*$%&|<>``) per word.
MOST_SYMBOLS = 0.10

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "dup_line_chars")


def _measure(data: np.ndarray, at: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    starts, ends, first = arrays.words(data, at)
    owner, n_texts = arrays.owners(first), len(at) - 1
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    word_chars = chars[ends] - chars[starts]
    hashes = arrays.span_hashes(data, starts, ends)

    line_starts, line_ends = arrays.spans(data != 0x0A, at)
    first_word = np.searchsorted(starts, line_starts)
    has_word = first_word < np.searchsorted(starts, line_ends)
    line_starts, line_ends, first_word = line_starts[has_word], line_ends[has_word], first_word[has_word]
    line_owner = np.searchsorted(at, line_starts, "right") - 1
    lines, again = arrays.repeated(
        arrays.in_text(arrays.span_hashes(data, line_starts, line_ends), line_owner)
    )
    dup = lines[again]
    sums = np.r_[0, np.cumsum(word_chars)]
    line_chars = sums[np.searchsorted(starts, line_ends[dup])] - sums[first_word[dup]]
    out = [
        np.diff(first),
        arrays.per_text(word_chars, first),
        np.diff(np.r_[0, np.cumsum(_SYMBOL[data])][at]),
        np.bincount(line_owner[dup], minlength=n_texts),
    ]

    def in_repeats(n: int, first_too: bool) -> np.ndarray:
        begin, keys = arrays.grams(hashes, first, n)
        found, later = arrays.repeated(arrays.in_text(keys, owner[begin]))
        return arrays.covered(begin[found if first_too else found[later]], n, len(hashes))

    out.append(arrays.per_text(in_repeats(3, True), first))
    out.append(np.bincount(line_owner, minlength=n_texts))
    out.append(np.bincount(line_owner[dup], line_chars, n_texts).astype(np.int64))
    out.append(np.stack([arrays.per_text(in_repeats(n, False) * word_chars, first) for n in lengths], 1))
    return out


def repetition_measures(lengths: tuple[int, ...]):
    """An Arrow function from texts to a struct of counts over each whole text.

    ``dup_gram_chars`` has, for each n-gram length, the word characters inside n-grams that repeat an
    earlier one of the same text; overlapping n-grams count a character once.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNTS) + ", dup_gram_chars array<long>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measure(data, at, lengths) for _, _, data, at in arrays.text_chunks(texts)]
        flat = [np.concatenate(p) if parts else np.zeros(0, np.int64) for p in zip(*parts)] or [
            np.zeros(0, np.int64)
        ] * (len(_COUNTS) + 1)
        grams = np.ascontiguousarray(flat[-1], np.int64).ravel()
        every = np.arange(0, len(grams) + 1, len(lengths), dtype=np.int32)
        columns = [pa.array(x.astype(np.int64)) for x in flat[:-1]]
        columns.append(pa.ListArray.from_arrays(pa.array(every), pa.array(grams)))
        return pa.StructArray.from_arrays(columns, names=[*_COUNTS, "dup_gram_chars"])

    return measure


def repetition_rules(
    docs: DataFrame,
    into: str,
    text: str = "text",
    most_in_grams: dict[int, float] = MOST_IN_GRAMS,
    most_lines: float = MOST_LINES,
    most_in_lines: float = MOST_IN_LINES,
    most_symbols: float = MOST_SYMBOLS,
    least_words: int = 50,
    most_repeat_words: float = 0.5,
) -> DataFrame:
    """``docs`` with a struct column ``into``: the measures of each text and its verdict.

    ``base_failed`` holds for texts under ``least_words`` words, or with more than ``most_repeat_words``
    of them inside 3-word windows found twice or more. ``kept`` is false for these and for texts with
    too large a share of repeated lines, of characters inside repeated lines or n-grams, or of symbols.
    A null or empty text has no words and fails.
    """
    lengths = tuple(sorted(most_in_grams))
    found = docs.withColumn(into, repetition_measures(lengths)(col(text).cast("string")))
    r = col(into)
    chars = F.greatest(r["word_chars"], F.lit(1))
    failed = (r["n_words"] < least_words) | (r["n_repeat_words"] > most_repeat_words * r["n_words"])
    in_grams = F.lit(False)
    for k, n in enumerate(lengths):
        in_grams = in_grams | (r["dup_gram_chars"][k] > most_in_grams[n] * chars)
    repeats = in_grams | (r["dup_line_chars"] > most_in_lines * chars)
    repeats = repeats | (r["n_symbols"] > most_symbols * r["n_words"]) | (r["n_dup_lines"] > most_lines * r["n_lines"])
    return found.withColumn(
        into,
        r.withField("base_failed", failed).withField("kept", ~failed & ~repeats),
    )
