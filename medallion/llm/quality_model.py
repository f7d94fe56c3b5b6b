"""Text quality scores from a factorisation machine.

Features are the hashed words of a text, statistics of its structure and metadata
columns. Besides a weight, every feature has a short vector, and the product of two
features' vectors weighs their joint presence: a low-rank model of all pairs. The sum
over pairs is half of the square of the sum less the sum of squares, so a text is
scored in time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from medallion.llm.compression_rules import structure
from medallion.llm.sampling import hash_limit
from medallion.llm.text_batches import Texts, mixed, with_text_columns

BITS = 16
_OTHER = 1 << BITS  # statistics and metadata lie above the hashed words
_PLACES = 1024
SIZE = _OTHER + 64 * _PLACES


def _magnitude(values: np.ndarray) -> np.ndarray:
    """Quarter steps of the binary logarithm."""
    return (4 * np.log2(1 + np.maximum(values, 0))).astype(np.int64)


def _statistics(texts: Texts) -> list[np.ndarray]:
    """A small class number per text for each statistic of its structure."""
    found = structure(texts)
    words, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    data = texts.data
    shares = [
        found["n_symbols"] / chars,
        found["n_dup_lines"] / words,
        found["n_repeat_words"] / words,
        texts.per_text((data >= 65) & (data <= 90)) / chars,
        texts.per_text((data >= 48) & (data <= 57)) / chars,
        texts.per_text((data == 33) | (data == 63)) / chars,
        texts.per_text(data == 10) / words,
    ]
    return [
        _magnitude(found["n_words"]),
        np.minimum((4 * found["word_chars"] / words).astype(np.int64), 200),
        *(_magnitude(100 * x) for x in shares),
    ]


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of all texts: the text, the feature's number and its value.

    The words of a text have values of length 1 together, damped by the logarithm of
    their counts; each statistic and each metadata value is a feature of value 1.
    """
    seen = Texts.of(texts, lower=True)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(seen.word_bounds))
    word = (seen.hashes(*seen.words) & np.uint64(_OTHER - 1)).astype(np.int64)
    key, count = np.unique((owner << BITS) | word, return_counts=True)
    owner, value = key >> BITS, np.log1p(count)
    length = np.sqrt(np.bincount(owner, weights=value**2, minlength=n))
    others = [_OTHER + i * _PLACES + c for i, c in enumerate(_statistics(Texts.of(texts)))]
    for i, column in enumerate(metadata):
        values = column.to_pylist()
        # numbers count by their magnitude, all else by its hash
        codes = [
            0 if v is None else 1 + int(4 * np.log2(1 + abs(v))) if isinstance(v, int | float) and v == v
            else int(mixed(np.frombuffer(str(v).encode()[:64].ljust(64), np.uint64)).sum() % np.uint64(_PLACES))
            for v in values
        ]
        others.append(_OTHER + (32 + i) * _PLACES + np.minimum(codes, _PLACES - 1))
    rows = np.concatenate([owner, np.tile(np.arange(n), len(others))])
    columns = np.concatenate([key & (_OTHER - 1), *others]).astype(np.int64)
    values = np.concatenate([value / length[owner], np.ones(n * len(others))]).astype(np.float32)
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order], values[order]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, columns: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Score of each row, whose features begin at `starts`; every row has one at least."""
        scaled = self.factors[columns] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat((scaled**2).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[columns] * values, starts)
        return self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares)


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rank: int = 8,
    epochs: int = 12,
    batch: int = 128,
    rate: float = 0.1,
    decay: float = 1e-4,
) -> FactorisationMachine:
    """Minimise the logistic loss by AdaGrad over (columns, values) of each row."""
    rng = np.random.default_rng(0)
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(SIZE, np.float32),
        rng.normal(0, 0.02, (SIZE, rank)).astype(np.float32),
    )
    past = np.full((SIZE, rank + 1), 1e-2, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for a in range(0, len(order), batch):
            own = order[a : a + batch]
            columns = np.concatenate([rows[i][0] for i in own])
            values = np.concatenate([rows[i][1] for i in own])
            sizes = np.array([len(rows[i][0]) for i in own])
            starts = np.cumsum(sizes) - sizes
            error = 1 / (1 + np.exp(-model.logits(columns, values, starts))) - labels[own]
            slope = np.repeat(error / len(own), sizes)[:, None].astype(np.float32)
            scaled = model.factors[columns] * values[:, None]
            sums = np.repeat(np.add.reduceat(scaled, starts, axis=0), sizes, axis=0)
            each = slope * values[:, None] * np.concatenate([np.ones((len(values), 1), np.float32), sums - scaled], axis=1)
            used, place = np.unique(columns, return_inverse=True)
            step = np.zeros((len(used), rank + 1), np.float32)
            np.add.at(step, place, each)
            step[:, 0] += decay * model.weights[used]
            step[:, 1:] += decay * model.factors[used]
            past[used] += step**2
            step *= rate / np.sqrt(past[used])
            model.weights[used] -= step[:, 0]
            model.factors[used] -= step[:, 1:]
    return model


def train(
    labelled: DataFrame,
    label_col: str,
    text_col: str = "text",
    metadata_cols: tuple[str, ...] = (),
    key_col: str = "doc_id",
    max_rows: int = 8000,
) -> FactorisationMachine:
    """Fit a model on about `max_rows` labelled rows, chosen by a hash of `key_col`, or on all if fewer.

    `label_col` holds 1 for good and 0 for bad texts; rows with a null label are ignored.
    Without any labelled row the model scores every text 0.5.
    """
    known = labelled.where(F.col(label_col).isNotNull())
    total = known.count()
    chosen = known.where(F.xxhash64(F.col(key_col)) <= hash_limit(max_rows, total))
    columns = StructType(
        [StructField("features", ArrayType(IntegerType())), StructField("amounts", ArrayType(FloatType()))]
    )

    def make():
        def compute(texts: pa.Array, part: pa.RecordBatch) -> list:
            rows, places, values = features(texts, [part.column(part.schema.get_field_index(c)) for c in metadata_cols])
            bounds = np.append(np.searchsorted(rows, np.arange(len(texts))), len(rows)).astype(np.int32)
            return [
                pa.ListArray.from_arrays(bounds, pa.array(places.astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(values)),
            ]

        return compute

    source = chosen.select(F.col(label_col).cast("double").alias("_label"), text_col, *metadata_cols)
    found = with_text_columns(source, text_col, columns, make).select("_label", "features", "amounts").toArrow()
    if not found.num_rows:
        return FactorisationMachine(0.0, np.zeros(SIZE, np.float32), np.zeros((SIZE, 1), np.float32))
    rows = [
        (np.asarray(c.values), np.asarray(v.values))
        for c, v in zip(found["features"], found["amounts"])
    ]
    return fit(rows, found["_label"].to_numpy())


SCORE = StructType([StructField("score", DoubleType())])


def score(
    df: DataFrame, model: FactorisationMachine, text_col: str = "text", metadata_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Append `score`, the modelled probability from 0 to 1 that a text is good.

    A null text counts as empty and is scored by its structure alone; a null in a
    metadata column is a value of its own. A column named `score` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        machine = shared.value

        def compute(texts: pa.Array, part: pa.RecordBatch) -> list:
            rows, places, values = features(texts, [part.column(part.schema.get_field_index(c)) for c in metadata_cols])
            starts = np.searchsorted(rows, np.arange(len(texts)))
            return [1 / (1 + np.exp(-np.clip(machine.logits(places, values, starts), -60, 60).astype(float)))]

        return compute

    return with_text_columns(df, text_col, SCORE, make)
