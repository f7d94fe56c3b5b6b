"""Ready-to-run jobs over a folder of corpus tables: documents, labels and embeddings.

Each job is a function (spark, folder) -> DataFrame. It applies one operator, with its
production settings, to every row and every whole text of its table. Tokenizer files lie
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm import (
    alignment,
    byte_bpe,
    compression_rules,
    cover_tree,
    language_id,
    merkle,
    minmax_dedup,
    packing,
    personal_data,
    quality_model,
    slot_shards,
    token_counts,
)
from medallion.llm.sampling import hash_limit
from medallion.llm.shared_storage import new_path, saved

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, from which no model learns."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str, max_labels: int = 12_000) -> DataFrame:
    """A quality score for every document, learned from at most about `max_labels` labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels = _table(spark, folder, "labels").where(~held_out() & F.col("quality").isNotNull())
    chosen = labels.where(F.xxhash64("doc_id") <= hash_limit(max_labels, labels.count())).select("doc_id", "quality").distinct()
    model = quality_model.train(
        documents.join(F.broadcast(chosen), "doc_id"), "quality", metadata_cols=("n_chars",), max_rows=max_labels
    )
    scored = quality_model.score(documents, model, metadata_cols=("n_chars",))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return cover_tree.near_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(documents.where(~held_out()))
    found = language_id.identify(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_char", "accepted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return minmax_dedup.near_duplicates(_table(spark, folder, "documents"))


def compression_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Structure counts, compression ratios and the verdict for every document."""
    judged = compression_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.drop("text")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; copies of a text stay together while a shard can hold them."""
    text = F.coalesce("text", F.lit(""))
    records = saved(
        _table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    slotted = saved(slot_shards.with_slots(records, "text_hash", "doc_id"))
    slot_map = slot_shards.edit_map(saved(slot_shards.slot_sizes(slotted, SHARDS)), SHARDS)
    stored = slot_shards.store_map(slot_map, new_path(spark, "slot-map"), version=1)
    placed = slot_shards.place(slotted, stored, ("doc_id", "text_crc32"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof of every document, tried on documents of which a third had their capitals changed."""
    documents = _table(spark, folder, "documents")
    other = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents.select(
        "doc_id",
        "lang",
        merkle.leaf_hash(*other, text).alias("leaf"),
        F.when(tampered, merkle.leaf_hash(*other, lowered)).alias("changed_leaf"),
    )
    found = merkle.build(leaves, "lang", "doc_id", "leaf")
    folded = found.withColumn("folded_root", merkle.fold(F.coalesce("changed_leaf", "leaf"), F.col("steps")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(merkle.siblings(F.col("steps")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.drop("text")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of fixed forms and other identifiers in every document."""
    return personal_data.find(_table(spark, folder, "documents").select("doc_id", "text"))
