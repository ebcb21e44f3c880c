"""Fill-in-the-middle examples: documents whose middle part moves to their end, behind markers.

A document is cut twice between its units (words with the white space before them). Its parts are emitted as
pieces of bounded size, keyed by document and place in the output. Spark deals the pieces out by document
and sorts them within each partition, so a task streams every output text piece by piece, whatever its
length. To restore the originals, the streamed pieces are sorted again, by what the markers in the output say.
Documents that stay as they are take no part in this.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm import arrays
from martkit.llm.columns import col

MARKERS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
PIECE_UNITS = 8192

_ORIGINAL = ["prefix", "middle", "suffix"]
_OUTPUT = {"psm": ["prefix", "suffix", "middle"], "spm": ["suffix", "prefix", "middle"]}
_PART = 1 << 40  # places of one part of a document; the pieces within it are numbered
_END = 3 * _PART

_CUT = pa.struct(
    {
        **dict.fromkeys(("n", "prefix_chars", "middle_chars"), pa.int64()),
        "pieces": pa.list_(pa.struct({"place": pa.int64(), "piece": pa.binary()})),
    }
)
_CUT_DDL = "n long, prefix_chars long, middle_chars long, pieces array<struct<place: long, piece: binary>>"
_PIECE = "doc string, print long, form string, n long, prefix_chars long, middle_chars long, place long, piece binary"
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


class Text(io.BytesIO):
    """A text written piece by piece."""

    def value(self) -> str:
        return self.getvalue().decode("utf-8", "replace")


class Digest:
    """The SHA-256 digest of a text written piece by piece."""

    def __init__(self):
        self._sum = hashlib.sha256()
        self.write, self.value = self._sum.update, self._sum.hexdigest


def _draws(id: Column, seed: int) -> list[Column]:
    """Four numbers under 2**32, drawn from the seed and a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def _pieces(data: np.ndarray, at: np.ndarray, draws: np.ndarray, forms: list[str]) -> Iterator[dict]:
    """Each text's number of units, the lengths of its parts, and its output in pieces."""
    _, word_ends, first = arrays.words(data, at)
    for k, form in enumerate(forms):
        text, ends = data[at[k] : at[k + 1]], word_ends[first[k] : first[k + 1]] - at[k]
        ends = np.r_[0, ends, len(text)] if len(text) > (ends[-1] if len(ends) else 0) else np.r_[0, ends]
        n = len(ends) - 1
        low, high = sorted(int(h) % (n + 1) for h in draws[k])
        parts = dict(zip(_ORIGINAL, [(0, low), (low, high), (high, n)]))
        chars = {x: int(np.count_nonzero(text[ends[a] : ends[b]] & 0xC0 != 0x80)) for x, (a, b) in parts.items()}
        pieces = []
        for rank, name in enumerate(_OUTPUT[form]):
            marker, (a, b) = MARKERS[name].encode(), parts[name]
            for number, begin in enumerate(range(a, max(b, a + 1), PIECE_UNITS)):
                some = text[ends[begin] : ends[min(begin + PIECE_UNITS, b)]].tobytes()
                pieces.append({"place": rank * _PART + number, "piece": some if number else marker + some})
        yield {"n": n, "prefix_chars": chars["prefix"], "middle_chars": chars["middle"], "pieces": pieces}


def _cut(texts: pa.Array, h1: pa.Array, h2: pa.Array, forms: pa.Array) -> pa.Array:
    draws, forms = np.stack([np.asarray(h1), np.asarray(h2)], 1), forms.to_pylist()
    runs = arrays.text_chunks(texts)
    return arrays.joined((pa.array(_pieces(data, at, draws[a:b], forms[a:b]), _CUT) for a, b, data, at in runs), _CUT)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The pieces of one document after another."""
    rows = (row for batch in batches for some in _slices(batch) for row in some.to_pylist())
    return (pieces for _, pieces in groupby(rows, itemgetter("doc", "print")))


def _slices(batch: pa.RecordBatch, rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))


def _assembled(batches: Iterable[pa.RecordBatch], sink: Callable) -> Iterator[dict]:
    """Streams every output text and gives its pieces the places that they have in the original.

    A last row for each document has the output's value, and how many equal rows the document came in.
    """
    parts, part = {m.encode(): _ORIGINAL.index(name) for name, m in MARKERS.items()}, 0
    for pieces in _documents(batches):
        out = sink()
        for place, same in groupby(pieces, itemgetter("place")):
            row = next(same)
            piece, copies = row["piece"], 1 + sum(1 for _ in same)
            out.write(piece)
            if piece[:3] in parts:
                part, piece = parts[piece[:3]], piece[3:]
            yield row | {"place": part * _PART + place % _PART, "piece": piece}
        yield row | {"place": _END, "piece": b"", "output": out.value(), "copies": copies}


def _restored(batches: Iterable[pa.RecordBatch], sink: Callable) -> Iterator[dict]:
    """Streams every original text; its value joins the document's last row."""
    for pieces in _documents(batches):
        text = sink()
        for row in pieces:
            text.write(row["piece"])
        yield row | {"restored": text.value()}


def _streamed(pieces: DataFrame, step: Callable, sink: Callable, columns: str) -> DataFrame:
    """The rows that ``step`` makes of the pieces of each partition, sorted by document and place."""
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in columns.split(", "))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in step(batches, sink):
            held.append(row)
            size += 500 + len(row["piece"]) + len(row.get("output") or "")
            if size > arrays.CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return pieces.sortWithinPartitions("doc", "print", "place").mapInArrow(run, columns)


def fill_in_middle(
    docs: DataFrame,
    into: str = "example",
    id: str = "doc_id",
    text: str = "text",
    seed: int = 42,
    changed: int = 50,
    suffix_first: int = 80,
    sink: Callable = Text,
) -> DataFrame:
    """The ids of ``docs``, one row for each row, with a struct ``into``: each document's example and how it was made.

    ``changed`` percent of the documents are rearranged, ``suffix_first`` percent of these in the form ``spm`` (suffix,
    prefix, middle), the others as ``psm``; seed and id decide. ``output`` is the example and ``restored`` the original
    read back from it, each as a ``sink`` returns it: the text, or with ``Digest`` its digest. ``n`` counts units;
    ``prefix_chars`` and ``middle_chars`` are the lengths of these parts.

    Null texts count as empty. Empty texts, and texts that hold a marker, stay as they are (``plain``, without lengths of
    parts). Repeated rows each get a row; rows that share only an id don't mix. Other columns are left out.
    """
    body, (h1, h2, h3, h4) = F.coalesce(col(text).cast("string"), F.lit("")), _draws(col(id), seed)
    plain = (body == "") | (h3 % 100 >= changed)
    for marker in MARKERS.values():
        plain = plain | F.contains(body, F.lit(marker))
    rows = docs.select(col(id).cast("string").alias("doc"), body.alias("body"), plain.alias("plain"), h1.alias("h1"), h2.alias("h2"), h4.alias("h4"))

    form = F.when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.filter("not plain").withColumn("form", form).withColumn("r", F.arrow_udf(_cut, _CUT_DDL)("body", "h1", "h2", "form"))
    pieces = cut.select("doc", F.xxhash64("body").alias("print"), "form", "r.*").select("*", F.inline("pieces")).drop("pieces")
    assembled = _streamed(pieces.repartition("doc", "print"), _assembled, sink, f"{_PIECE}, output string, copies long")
    moved = _streamed(assembled, _restored, sink, f"{_PIECE}, output string, copies long, restored string")
    moved = moved.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))

    same = F.col("body") if sink is Text else F.sha2("body", 256)
    nothing = F.lit(None).cast("long")
    kept = rows.filter("plain").select(
        "doc", F.regexp_count("body", F.lit(UNIT)).cast("long").alias("n"), F.lit("plain").alias("form"),
        nothing.alias("prefix_chars"), nothing.alias("middle_chars"), same.alias("output"), same.alias("restored"),
    )
    every = moved.select(*kept.columns).unionByName(kept)
    return every.select(F.col("doc").cast(docs.schema[id].dataType).alias(id), F.struct(*kept.columns[1:]).alias(into))
