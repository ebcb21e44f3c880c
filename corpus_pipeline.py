"""From raw documents to token ids: five stages, each stored as Parquet and read by the next.

Toxic documents go, one of each group of near duplicates stays, personal data gets pseudonyms, sources
are mixed to their target weights, and the texts become token ids. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, mixing, near_duplicates, pseudonyms, queries, toxicity
from martkit.llm.columns import fresh
from martkit.session import stored

TOXIC = 0.3  # documents with this score or more are rejected


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score under ``TOXIC``; the model learns from the labelled ones."""
    score = fresh(docs, "score")
    model = toxicity.fit(queries.toxicity_examples(spark, folder, docs))
    return toxicity.toxicity_scores(docs, model, score).filter(F.col(score) < TOXIC).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the smallest id.

    Of rows that repeat an id and its text, one stays.
    """
    kept = near_duplicates.near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    text = fresh(docs, "print")
    left = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return left.withColumn(text, F.xxhash64("text")).dropDuplicates(["doc_id", text]).drop(text)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data and the new length in ``n_chars``, if there is one."""
    found = pseudonyms.pseudonymize(docs, queries.pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return found
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many tokens as before, with each domain and language at its target weight."""
    domain, language, mix = fresh(docs, "domain"), fresh(docs, "language"), fresh(docs, "mix")
    grouped = queries.with_language_group(queries.with_domain(docs, domain), language)
    mixed = mixing.mix_sources(grouped, queries.mix_weights(), (domain, language, "lang", "source"), into=mix)
    return mixed.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    The ids are stored before they are decoded: in one step, each task would keep two Python workers.
    """
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = stored(docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), vocabulary).alias("ids")))
    return ids.withColumns({"n_tokens": F.size("ids"), "decoded": bpe.decode(F.col("ids"), vocabulary)})


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
