"""The corpus operators applied to a folder of tables, with results in a few plain columns.

Each function takes a Spark session and the folder, works on the whole
`documents` or `embeddings` table, and returns one row for each document, piece
of a document or neighbour.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm import (
    bpe,
    conversation_tree,
    decontamination,
    fertility,
    language_id,
    licenses,
    line_dedup,
    packing,
    secret_scan,
    sharding,
    simhash,
    topk,
    vector_codes,
)
from farelake.llm.texts import stored, struct_array, struct_of, text_slices
from farelake.sources.tables import read_table

SHARDS = 16


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file in `folder`, by default that in TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = secret_scan.scanned(read_table(spark, sf_dir, "documents"), keep=("doc_id",))
    counts = (secret_scan.count_of(kind).alias(f"n_{kind}") for kind in secret_scan.FORMS)
    return found.select(
        "doc.doc_id", *counts, F.sha2(secret_scan.listed(F.col("known")), 256).alias("base_sha256"),
        secret_scan.listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in shards whose row counts are at most one apart."""
    placed = sharding.sharded(read_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether it reads like its language.

    Documents of under 50 words, or with more than half of their words in
    repeated runs, fail whatever their tokens say.
    """
    found = fertility.judged(read_table(spark, sf_dir, "documents"), fertility.read_model(os.environ["TOKENIZER_DIR"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"),
        *fertility.MEASURES,
    )


ENCODED = struct_of(n_tokens=T.LongType(), ids_sha256=T.StringType(), decoded_sha256=T.StringType())


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer_json = vocabulary("byte_bpe_50k.json")

    @F.arrow_udf(ENCODED)
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = bpe.codec(tokenizer_json)
        for batch in batches:
            rows = []
            for part in text_slices(batch):
                for ids in codec.encode([t or "" for t in part.to_pylist()]):
                    listed = ",".join(map(str, ids.tolist())).encode()
                    decoded = codec.decode(ids).encode()
                    rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield struct_array(rows, ENCODED)

    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = packing.packed_sequences(docs, vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", licenses.license_statements("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    held_out = F.coalesce(third == 1, F.lit(False))
    models = language_id.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), models).alias("p"))
    return found.select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected", "p.cross_entropy"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 closest vectors to every twentieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document has and which of them repeat an earlier line."""
    docs = read_table(spark, sf_dir, "documents")
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1))
    each = docs.select("doc_id", line_dedup.identity().alias("doc"), lines.alias("n_lines"))
    found = each.join(line_dedup.removed_by_document(docs), "doc", "left")
    removed = F.coalesce("removed", F.array().cast("array<struct<line:int,copy_of:bigint>>"))
    return found.select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    docs, benchmark = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.shared_passages(docs, benchmark)
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's code and error, and the error of all vectors with its label."""
    vectors = read_table(spark, sf_dir, "embeddings")
    found, codebooks = vector_codes.compressed(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"))
    found = stored(found.select("id", "label", "code", "error"), "vector-codes")
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256")
    )


def branched_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as branches of one another: rows for `conversation_tree.prefix_tree`.

    The first turns of each conversation, none to five of them by a checksum of its
    id, are those of the conversation whose id is the next lower multiple of 100.
    Turns go by number, missing ones first; equal numbers by what they say.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select(
        "conv_id", "turn", conversation_tree.turn_digest(role, text).alias("said"), F.length(text).cast("long").alias("chars")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    said = said.withColumn("place", F.row_number().over(order))
    taken = F.crc32(F.col("conv_id").cast("string")) % 6
    starts = turns.select("conv_id").distinct()
    first = said.where("conv_id % 100 = 0 and place <= 5").select(F.col("conv_id").alias("base"), "place", "said", "chars")
    shared = starts.withColumn("base", F.expr("conv_id - conv_id % 100")).join(first, "base").where(F.col("place") <= taken)
    own = said.where(F.col("place") > taken).withColumn("place", F.col("place") + 5)
    columns = "conv_id", "place", F.col("said").alias("turn"), "chars"
    begin = starts.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("binary").alias("turn"), F.lit(0).cast("long").alias("chars"))
    return begin.unionByName(shared.select(*columns)).unionByName(own.select(*columns))


def conversation_beginnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tree of beginnings that branched conversations share."""
    return conversation_tree.prefix_tree(branched_conversations(read_table(spark, sf_dir, "conversations")))
