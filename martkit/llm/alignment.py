"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Texts are shuffled whole, so that each distinct text is tokenized and aligned once, however many documents
hold it. Tokens of both kinds are cut into groups wherever a token of each ends at the same byte; tokens of one
group are linked. A pair of tokens counts once for every document that links it, so the pairs of a text
count as often as the text occurs. The measures of a text then go to all documents that hold it.

Both tokenizers treat words apart: no entry reaches from a word into the space after it. So a word's groups
are the same in every text, and each run of texts aligns its different words once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm import arrays
from martkit.llm.columns import col
from martkit.llm.joins import MOST_SENT, sent_if_small
from martkit.session import stored

_WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")  # up to the next space that follows a printed character
_RUN_BYTES = 1 << 20  # of texts whose different words are aligned together; arrays of many times its size exist meanwhile
_WORDS_AT_ONCE = 4096  # the tokenizer holds far more than the ids of each word until these are read
_BITS = 22  # room for a token id in a link's key

_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_FOUND = ", ".join(f"{name} long" for name in _MEASURES) + ", groups string, links array<struct<a int, b int, times long>>"


def _byte_level_entries(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes of each entry whose characters are printable names of bytes."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printed)]
    names = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}
    return {i: bytes(names[c] for c in entry) for entry, i in vocabulary.items() if all(c in names for c in entry)}


def _piece_bytes(piece: str) -> bytes:
    """The bytes of a piece: one named byte, or text in which U+2581 stands for a space."""
    named = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(named[1], 16)]) if named else piece.replace("▁", " ").encode()


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begin, begin + 1, ...`` for every range, one after another."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Aligner:
    """Two tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, a_file: str, b_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Spark runs a task on every core: more threads would only take more memory and time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(a_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_file)
        entries = _byte_level_entries(self.a.get_vocab(with_added_tokens=False))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces) or max(len(pieces), *entries) >= 1 << _BITS:
            raise ValueError("expected vocabularies of moderate size whose entries do not reach across words")
        self.bytes = [entries.get(i, b"") for i in range(max(entries) + 1)], [_piece_bytes(p) for p in pieces]
        self.sizes = [np.array([len(x) for x in side]) for side in self.bytes]
        self.names = [f"{i}{after}" for i in range(max(map(len, self.bytes))) for after in ",|;"]

    def tokens(self, words: list[str]) -> list[list[list[int]]]:
        """Each word's tokens of both kinds; none if they do not spell the word."""
        runs = (words[k : k + _WORDS_AT_ONCE] for k in range(0, len(words), _WORDS_AT_ONCE))
        a = [x.ids for run in runs for x in self.a.encode_batch_fast(run, add_special_tokens=False)]
        b = self.b.encode([w[1:] for w in words], num_threads=1)
        if " " in words:  # a single space at a text's end; the model adds none to nothing
            b[words.index(" ")] = [self.b.piece_to_id("▁")]
        spelt = lambda side, ids: b"".join(map(self.bytes[side].__getitem__, ids))
        if not spelt(0, chain(*a)) == spelt(1, chain(*b)) == "".join(words).encode("utf-8", "replace"):
            for k, w in enumerate(words):
                if not spelt(0, a[k]) == spelt(1, b[k]) == w.encode("utf-8", "replace"):
                    a[k], b[k] = [], []
        return [a, b]

    def align(self, texts: list[str], keep: Callable[[str], str]) -> pa.StructArray:
        """Measures, groups and links of every text; zeros and nothing for texts without tokens."""
        split = [_WORD.findall(" " + t) if t else [] for t in texts]
        number = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        coded = self.tokens(list(number))
        if lost := {w for w, a in zip(number, coded[0]) if not a}:
            split = [[] if lost.intersection(s) else s for s in split]

        # Tokens of all different words in a row; a group ends wherever a token of each kind does.
        counts = [np.fromiter(map(len, side), np.int64, len(number)) for side in coded]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(coded, counts)]
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        borders = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(borders, e) for e in ends]
        in_group = [np.bincount(g, minlength=len(borders)) for g in group]
        upto = np.r_[0, ends[0]][np.cumsum(np.r_[0, counts[0]])]  # where each word ends
        first = np.searchsorted(borders, upto, "right")  # each word's first group
        first[0] = 0

        texts_of_words = self._written(ids, group, in_group, first)
        groups = [keep("".join([texts_of_words[number[w]] for w in s])[:-1]) if s else "" for s in split]

        # Different tokens of a group with how often each occurs; links join each of one kind with all of the other.
        (a_key, a_often), (b_key, b_often) = (np.unique(g << _BITS | i, return_counts=True) for g, i in zip(group, ids))
        b_first = np.searchsorted(b_key, np.arange(len(borders) + 1) << _BITS)
        a_group = a_key >> _BITS
        partners = np.diff(b_first)[a_group]
        b_at = _ranges(b_first[a_group], partners)
        low = (1 << _BITS) - 1
        links = np.repeat(a_key & low, partners) << _BITS | b_key[b_at] & low
        often = np.repeat(a_often, partners) * b_often[b_at]
        link_first = np.r_[0, np.cumsum(partners)][np.searchsorted(a_group, first)]

        owner = np.repeat(np.arange(len(split)), [len(s) for s in split])
        word = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, len(owner))
        pairs = np.r_[0, np.cumsum(in_group[0] * in_group[1])][first]
        measures = [np.bincount(owner, x[word], len(split)).astype(np.int64) for x in (*counts, np.diff(first), np.diff(pairs))]

        seen, times = np.unique(owner * max(len(number), 1) + word, return_counts=True)
        owner, word = np.divmod(seen, max(len(number), 1))
        sizes = np.diff(link_first)[word]
        at = _ranges(link_first[word], sizes)
        key, which = np.unique(np.repeat(owner, sizes) << 2 * _BITS | links[at], return_inverse=True)
        times = np.bincount(which, often[at] * np.repeat(times, sizes), len(key)).astype(np.int64)
        ends = np.searchsorted(key, np.arange(len(split) + 1) << 2 * _BITS).astype(np.int32)
        a, b = (pa.array((x & low).astype(np.int32)) for x in (key >> _BITS, key))
        rows = pa.StructArray.from_arrays([a, b, pa.array(times)], names=["a", "b", "times"])
        columns = [*map(pa.array, measures), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends), rows)]
        return pa.StructArray.from_arrays(columns, names=[*_MEASURES, "groups", "links"])

    def _written(self, ids: list, group: list, in_group: list, first: np.ndarray) -> list[str]:
        """Each word's groups as text, every group closed by a semicolon."""
        before = [np.r_[0, np.cumsum(n)] for n in in_group]
        code = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        for side, other in ((0, before[1][:-1]), (1, before[0][1:])):
            last = np.zeros(len(ids[side]), np.int64)
            last[before[side][1:] - 1] = 1 + side
            code[np.arange(len(last)) + other[group[side]]] = ids[side] * 3 + last
        names = list(map(self.names.__getitem__, code.tolist()))
        at = (before[0] + before[1])[first].tolist()
        return ["".join(names[x:y]) for x, y in zip(at, at[1:])]


@lru_cache(maxsize=1)
def _aligner(a_file: str, b_file: bytes) -> Aligner:
    return Aligner(a_file, b_file)


def read_tokenizers(spark: SparkSession, a_path: str, b_path: str):
    """A byte-level tokenizer file and a piece model, read once by the driver and sent to every executor (a few MB)."""
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def _print(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def align_tokens(
    docs: DataFrame,
    tokenizers,
    into: str = "tokens",
    id: str = "doc_id",
    text: str = "text",
    keep: Callable[[str], str] = str,
    most_sent: int = MOST_SENT,
) -> DataFrame:
    """The ids of ``docs``, one row for each row, with a struct ``into`` about each text's tokens.

    ``n_a``, ``n_b``: tokens of each kind; ``n_groups``, ``groups``: the groups, written ``a1,a2|b1;a3|b2`` and passed
    through ``keep``, which may shorten them; ``n_links``: linked pairs of tokens in the text. A pair's count is the
    number of documents that link it. ``count_sum`` adds up the counts of all links, ``n_best`` has how many
    links have the highest count of their first token.

    Null and empty texts, and texts that the tokens do not spell byte for byte, have zeros and an empty string.
    Repeated rows and ids each keep their row. Other columns are left out.
    """

    @F.arrow_udf(_FOUND)
    def align(texts: pa.Array) -> pa.Array:
        aligner = _aligner(*tokenizers.value)
        parts = [aligner.align(texts[first:end].to_pylist(), keep) for first, end, _, _ in arrays.text_chunks(texts, _RUN_BYTES)]
        return pa.concat_arrays(parts or [aligner.align([], keep)])

    body = F.coalesce(col(text).cast("string"), F.lit(""))
    texts = docs.select(body.alias("body")).filter("body != ''").groupBy("body").agg(F.count("*").alias("copies"))
    found = texts.select("copies", _print(F.col("body")).alias("print"), align("body").alias("r")).select("copies", "print", "r.*")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()))

    counts = found.select("copies", F.inline("links")).groupBy("a", "b").agg(F.sum("copies").alias("held"))
    best = F.col("held") == F.max("held").over(Window.partitionBy("a"))  # at most one row for each entry of the other vocabulary
    counts = stored(counts.withColumn("best", best))
    sums = (
        found.select("row", F.inline("links"))
        .join(sent_if_small(counts, most_sent), ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("held")).alias("count_sum"))
    )
    numbers = [*_MEASURES, "n_best", "count_sum"]
    measures = found.drop("links", "copies").join(sums, "row", "left").select("print", F.struct(*numbers, "groups").alias("m"))
    ids = docs.select(col(id), _print(body).alias("print"))
    m = F.col("m")
    result = F.struct(
        *[F.coalesce(m[n], F.lit(0).cast("long")).alias(n) for n in numbers], F.coalesce(m["groups"], F.lit("")).alias("groups")
    )
    return ids.join(measures, "print", "left").select(col(id), result.alias(into))
