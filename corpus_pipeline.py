"""From raw documents to training sequences.

Texts in no known language go, lines and documents that repeat earlier ones go,
secrets are masked, and what is left is packed into sequences of tokens. Every
stage takes all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import language_id, line_dedup, packing, secret_scan, simhash
from farelake.llm.queries import vocabulary
from farelake.llm.texts import stored
from farelake.sources.tables import read_table


def measured(docs: DataFrame) -> DataFrame:
    """`docs` with `n_chars` as their texts now have them."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach; all, if none has a label.

    Null texts and those without a letter are in no language and go. Repeated rows
    are judged alike.
    """
    models = language_id.learn(docs)
    return docs.where(~language_id.language(F.col("text"), models)["rejected"]) if models.names else docs


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already has."""
    return measured(line_dedup.without_repeated_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return measured(secret_scan.redacted(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of equal length."""
    return packing.packed_sequences(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language_id", in_known_languages),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("secret_scan", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
