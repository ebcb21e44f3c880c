"""The operators applied to whole tables, with production settings.

Each function takes a session and the folder that holds the tables, and returns the operator's full
result for every row.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (
    alignment,
    bpe,
    fill_in_middle,
    language_model,
    mixing,
    near_duplicates,
    pivot_index,
    positional_index,
    pseudonyms,
    repetition,
    sentence_spans,
    suffix_arrays,
    toxicity,
)
from martkit.llm.joins import sent_if_small
from martkit.session import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repetition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repetition.repetition_rules(docs, into="found").select("doc_id", "found.*")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = bpe.read_vocabulary(spark, path)
    docs = _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_examples(spark: SparkSession, folder: str, docs: DataFrame, most: int = 12_000) -> DataFrame:
    """About ``most`` labelled texts at most, none of the held-out quarter, chosen by a hash of their id."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    labels = labels.filter(F.col("toxic").isNotNull() & (_remainder(F.col("doc_id")) != 2))
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def _remainder(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(toxicity_examples(spark, folder, docs))
    return toxicity.toxicity_scores(docs, model, "score").select(
        "doc_id",
        (_remainder(F.col("doc_id")) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, alike=85)


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the sentence runs that an earlier document, or place, has."""
    return sentence_spans.remove_repeated_spans(_table(spark, folder, "documents"))


def cross_entropy_difference(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document is like the documents labelled good than like the whole corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    good = sent_if_small(_table(spark, folder, "labels").filter("quality = 1").select("doc_id"))
    models = language_model.matched_models(*(docs.join(good, "doc_id", how) for how in ("left_semi", "left_anti")))
    return language_model.score_documents(docs, models, "found").select("doc_id", "found.*")


#: Relative weight of each language in the mix; all others, null included, share one. Sources are grouped into domains by the end of their name.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, "other": 0.05}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "forums": 0.2}


def with_domain(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with a domain for every source: numbered sources take turns, those without a number are web."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d{1,9})$", 1)
    number = F.when(number == "", 0).otherwise(number.try_cast("int"))
    return docs.withColumn(into, F.element_at(F.array(*map(F.lit, DOMAIN_WEIGHTS)), 1 + number % len(DOMAIN_WEIGHTS)))


def with_language_group(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with the language that has a weight of its own, or ``other``."""
    return docs.withColumn(into, F.when(F.col("lang").isin(*LANGUAGE_WEIGHTS), F.col("lang")).otherwise("other"))


def mix_weights() -> dict[tuple, float]:
    """The target weight of every language in every domain."""
    return {(d, k): a * b for d, a in DOMAIN_WEIGHTS.items() for k, b in LANGUAGE_WEIGHTS.items()}


def mixed_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, once or more, that make up a mix of the corpus's size with the target weights."""
    docs = with_domain(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"), "domain")
    docs = with_language_group(docs, "language")
    mixed = mixing.mix_sources(docs, mix_weights(), ("domain", "language", "lang", "source"))
    return mixed.select("doc_id", "domain", "lang", "source", "mix.*")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the session's setting ``spark.martkit.pseudonymKey``, or else one drawn at random.

    With a random key equal values stay linked within the run, and nobody can lead pseudonyms back to them later.
    """
    return spark.conf.get("spark.martkit.pseudonymKey", None) or secrets.token_hex(32)


def documents_with_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with keyed pseudonyms in place of personal data, and how many each has."""
    key = key or pseudonym_key(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key, count="n_replaced")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with equal labels and a cosine of 0.93 or more."""
    return pivot_index.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to 50-byte strings of earlier documents, and a digest of what is left."""
    rest = suffix_arrays.remove_repeated_substrings(_table(spark, folder, "documents"))
    return rest.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256")
    )


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest()


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, with a digest of the groups."""
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(home, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = _table(spark, folder, "documents")
    found = alignment.align_tokens(docs, alignment.read_tokenizers(spark, *files), keep=_digest).select("doc_id", "tokens.*")
    return found.withColumnRenamed("groups", "groups_sha256")


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle example: its form, and digests of it and of the text restored from it."""
    docs = _table(spark, folder, "documents")
    made = fill_in_middle.fill_in_middle(docs, sink=fill_in_middle.Digest).select("doc_id", "example.*")
    return made.withColumnsRenamed({"output": "output_sha256", "restored": "restored_sha256"})


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with benchmark items, by windows of ten words."""
    leaks = positional_index.decontaminate(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    r = F.col("leaks")
    return leaks.select(
        "doc_id",
        r["n_words"].alias("n_words"),
        r["n_hit"].alias("n_hit"),
        F.size(r["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(r["items"], ","), 256).alias("items_sha256"),
        (r["n_hit"] > 0).alias("contaminated"),
        F.size(r["near_items"]).cast("long").alias("n_near_items"),
    )
