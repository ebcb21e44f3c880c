"""Finding benchmark passages in training texts with a positional inverted index.

The index has one posting for every place where a training text has a word of the benchmark, sorted by word.
Windows of consecutive benchmark words are looked up from their rarest words: the posting lists of the two
rarest are shifted by the words' places in the item and intersected, and only where both agree are the other
words' postings looked up. Words in place make an exact phrase; words that are all there, but moved a
little, make a proximity match. Everything is made of DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.columns import col
from martkit.llm.joins import MOST_SENT, sent_if_small
from martkit.session import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
REACH = 8
BLOCK = 64  # positions of a document that are looked up together

_DOC = ["doc", "print"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN_WORDS), "")


def _folded(word: Column) -> Column:
    """The word with A to Z in lower case, and nothing else changed."""
    return F.when(word == F.lower(word), word).otherwise(F.translate(word, _UPPER, _LOWER))


def _rows(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Ids and words of all rows. The print tells rows apart that share an id or have none."""
    doc = F.coalesce(col(id), F.lit(0).cast(docs.schema[id].dataType))
    return docs.select(doc.alias("doc"), F.xxhash64(col(id), col(text)).alias("print"), _words(col(text)).alias("words"), col(id).alias("id"))


def benchmark_words(items: DataFrame, id: str = "item_id", text: str = "text") -> DataFrame:
    """Every word of every item: ``item, item_id, size, at, word``."""
    split = items.select(col(id).cast("string").alias("item_id"), _words(col(text)).alias("words"))
    split = split.filter("size(words) > 0").withColumn("item", F.monotonically_increasing_id())
    return stored(
        split.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
        .withColumn("word", _folded(F.col("word")))
    )


def build_index(docs: DataFrame, words: DataFrame, id: str = "doc_id", text: str = "text", most_sent: int = MOST_SENT) -> DataFrame:
    """A posting ``term, doc, print, pos`` for each place in ``docs`` that has one of ``words`` (``term, word``)."""
    places = _rows(docs, id, text).select(*_DOC, F.posexplode("words").alias("pos", "word"))
    found = places.withColumn("word", _folded(F.col("word"))).join(sent_if_small(words, most_sent), "word")
    return stored(found.select("term", *_DOC, "pos").sortWithinPartitions("term"))


def _rarest(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The places of the two rarest words of each window whose words all occur in the index."""
    often = index.groupBy("term").agg(F.count("*").alias("often"))
    n = F.least(F.lit(window), F.col("size"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - n + 1), F.least(F.col("at"), F.col("size") - n))
    spread = items.join(often, "term").select("item", "size", n.alias("n"), F.explode(starts).alias("start"), F.struct("often", "at", "term").alias("w"))
    chosen = spread.groupBy("item", "size", "start", "n").agg(F.sort_array(F.collect_list("w")).alias("ws"))
    return chosen.filter("size(ws) = n").select("item", "size", F.inline(F.slice("ws", 1, 2))).drop("often").distinct()


def find_passages(
    index: DataFrame, items: DataFrame, window: int = WINDOW, reach: int = REACH, most_sent: int = MOST_SENT
) -> DataFrame:
    """Where the index's documents have windows of the items.

    One row for each run of consecutive item words: ``doc, print, item``, the run's first word ``at`` and its length
    ``n_words``, and ``exact``. An exact run stands in the document word for word, from ``pos`` on. In a proximity
    match each word is there, but up to ``reach`` words, and never over twice as many, nearer or farther than the
    others (``pos`` is the first of them); exact runs are in both kinds. Runs have ``window`` words or more, or all
    words of a shorter item.
    """
    anchors = stored(_rarest(items, index, window))
    shift = F.col("pos") - F.col("at")
    # Bands of shifts, twice and half overlapping, so that shifts up to ``reach`` apart share one.
    width = 2 * reach
    bands = F.array(*[F.floor((F.col("shift") + half * reach) / width) * 2 + half for half in (0, 1)])
    lists = index.join(sent_if_small(anchors, most_sent), "term").select(*_DOC, "item", "size", "at", shift.alias("shift"))
    places = (
        lists.select(*_DOC, "item", "size", "at", F.explode(bands).alias("band"))
        .groupBy(*_DOC, "item", "size", "band")
        .agg(F.min("at").alias("low"), F.max("at").alias("high"))
        .filter("low < high or size = 1")
    )
    # The stretch of positions where the item's words around these may stand, in blocks.
    start = F.floor(F.col("band") / 2) * width - F.pmod("band", F.lit(2)) * reach
    places = places.select("*", start.alias("start"), (F.col("low") - window + 1).alias("from"), (F.col("high") + window - 1).alias("to"))
    block = lambda pos: F.floor(pos / BLOCK)
    blocks = F.sequence(block(F.col("from") + F.col("start")), block(F.col("to") + F.col("start") + width - 1))
    places = stored(places.drop("low", "high").withColumn("block", F.explode(blocks)))
    there = F.col("at").between(F.col("from"), F.col("to")) & (shift >= F.col("start")) & (shift < F.col("start") + width)
    hits = stored(
        index.withColumn("block", block(F.col("pos")))
        .join(sent_if_small(places, most_sent), [*_DOC, "block"])
        .join(sent_if_small(items.select("item", "at", "term"), most_sent), ["item", "term"])
        .filter(there)
        .select(*_DOC, "item", "size", "band", "at", "pos", shift.alias("shift"))
    )
    exact = _runs(hits, [*_DOC, "item", "size", "shift"], window).withColumn("exact", F.lit(True))
    moved = _runs(hits, [*_DOC, "item", "size", "band"], window).withColumn("exact", F.lit(False))
    return exact.drop("shift").unionByName(moved.drop("band")).drop("size").distinct()


def _runs(hits: DataFrame, by: list[str], window: int) -> DataFrame:
    """Runs of consecutive item words among the hits of each group, if they are long enough."""
    once = hits.groupBy(*by, "at").agg(F.min("pos").alias("pos"))
    order = Window.partitionBy(*by).orderBy("at")
    run = F.col("at") - F.row_number().over(order)
    runs = once.withColumn("run", run).groupBy(*by, "run")
    found = runs.agg(F.min("at").alias("at"), F.min("pos").alias("pos"), F.count("*").alias("n_words")).drop("run")
    return found.filter(F.col("n_words") >= F.least(F.lit(window), F.col("size")))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str = "leaks",
    id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    reach: int = REACH,
    most_sent: int = MOST_SENT,
) -> DataFrame:
    """The ids of ``docs``, one row for each row, with a struct ``into``: what each text shares with the benchmark.

    ``n_words``: the text's words; ``n_hit``: those inside an exact match; ``items`` and ``near_items``: sorted ids of the items
    with exact and with proximity matches (the latter include the former).

    Null and empty texts have no words and no matches, and items without words match nothing. Items may repeat ids.
    Repeated rows get equal results; other columns are left out.
    """
    items = benchmark_words(benchmark)
    words = stored(items.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    items = stored(items.join(words, "word").drop("word"))
    index = build_index(docs, words, id, text, most_sent)
    found = stored(find_passages(index, items, window, reach, most_sent))
    inside = F.sequence(F.col("pos"), F.col("pos") + F.col("n_words").cast("int") - 1)
    hit = found.filter("exact").select(*_DOC, F.explode(inside).alias("pos")).distinct().groupBy(*_DOC).agg(F.count("*").alias("n_hit"))
    names = items.select("item", "item_id").distinct()
    ids = lambda which: F.sort_array(F.collect_set(F.when(which, F.col("item_id"))))
    matched = found.select(*_DOC, "item", "exact").distinct().join(sent_if_small(stored(names), most_sent), "item")
    matched = matched.groupBy(*_DOC).agg(ids(F.col("exact")).alias("items"), ids(F.lit(True)).alias("near_items"))
    rows = _rows(docs, id, text).select(*_DOC, "id", F.size("words").cast("long").alias("n_words"))
    every = rows.join(matched.join(hit, _DOC, "left"), _DOC, "left")
    none = F.array().cast("array<string>")
    leaks = F.struct("n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), *[F.coalesce(c, none).alias(c) for c in ("items", "near_items")])
    return every.select(F.col("id").alias(id), leaks.alias(into))
