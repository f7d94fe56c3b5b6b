"""Exact token counts of texts without their ids.

A piece never goes on after a space that follows another character, so a text falls
apart into pre-tokens, each a run of spaces with what follows. Every distinct pre-token
is encoded once and only its number of pieces is kept. A text's count is the sum of
those numbers over its pre-tokens, each as often as it occurs.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from medallion.llm.text_batches import with_text_columns
from medallion.llm.word_tokens import WordTokens, cut_before

COLUMNS = StructType(
    [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
)
MARK = "▁"  # what the library writes for a space; the character itself counts as one


@lru_cache(1)
def _counter(model: bytes) -> WordTokens:
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(words: list[str]) -> list:
        # the library puts a space before every text: it stands for the one that each word begins with
        found = pieces.encode([w[1:] for w in words], num_threads=1)
        return [range(len(x)) if w != " " else range(1) for w, x in zip(words, found)]

    return WordTokens(lambda texts: cut_before(texts, b" ", (MARK,)), encode)


def count_tokens(df: DataFrame, model_path: str, text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Append n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) to every row.

    `model_path` is a sentencepiece BPE model that keeps spaces and puts one before each
    text; the driver reads it and sends it along. A null or empty text has no tokens.
    Nothing is shuffled. Columns of df named like an added one are replaced.
    """
    model = Path(model_path).read_bytes()

    def make():
        counter = _counter(model)

        def compute(texts: pa.Array, _) -> list:
            size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            spaced = pc.if_else(pa.array(size > 0), pc.binary_join_element_wise(" ", texts, ""), texts)
            count = counter.counts(spaced)
            return [size, count, count > limit]

        return compute

    return with_text_columns(df, text_col, COLUMNS, make)
