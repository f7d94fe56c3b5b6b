"""From raw documents to packed training sequences, in four stages.

Each stage is a function (spark, docs, sf_dir) -> DataFrame. Its result is written to
shared storage and read again as the next stage's documents, so a lost executor costs
one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medallion.llm import compression_rules, language_id, minmax_dedup, packing
from medallion.llm.corpus_jobs import tokenizer_file
from medallion.llm.shared_storage import new_path

ROWS_AT_ONCE = 500


def hand_over_few(spark: SparkSession) -> None:
    """Hand at most ROWS_AT_ONCE documents at a time to a Python process.

    Spark holds each such batch outside its heap and in the process, and whole documents are large.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_AT_ONCE:
        spark.conf.set(key, str(ROWS_AT_ONCE))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that repeat themselves or don't compress like prose."""
    hand_over_few(spark)
    return compression_rules.keep_good(docs, rules=compression_rules.CompressionRules(unspaced_letters=2))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that fit none of the languages named in the `lang` column."""
    hand_over_few(spark)
    return language_id.keep_accepted(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    hand_over_few(spark)
    return minmax_dedup.keep_first(docs, rules=minmax_dedup.NearDuplicates(percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    hand_over_few(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("compression rules", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
