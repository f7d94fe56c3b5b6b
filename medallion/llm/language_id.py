"""Language identification with interpolated Kneser-Ney character models.

One model of character n-grams per language is learned from labelled texts. The
n-grams of all languages share one sorted array of hashes per order, with a column
of log probabilities for each language beside it, so one binary search scores a
character under every language. A text gets the language with the lowest mean
cross-entropy. A text that fits even that language far worse than held-back texts
of the language do is not accepted.

Letters are compared in lower case; every run of other characters counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from medallion.llm.sampling import hash_limit
from medallion.llm.text_batches import slices, with_text_columns

SPACE = 32
UNKNOWN = "und"
USUAL = 0.98  # share of held-back texts that sets the limit; at least one is left out
_MIX = np.random.default_rng(3).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Lower-case code point of every letter, SPACE for all else."""
    if not _letters:
        table = np.full(0x110000, SPACE, np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _letters.append(table)
    return _letters[0]


def letters(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all texts, each text after order - 1 spaces and before one.

    Returns the characters, the positions to score and the text that each of those is in.
    """
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = "".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass")
    chars = _letter_table()[np.frombuffer(raw, np.uint32)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    bounds = np.cumsum(sizes) - sizes
    is_space = chars == SPACE
    again = np.zeros(len(chars), bool)
    again[1:] = is_space[1:] & is_space[:-1]
    first = bounds[sizes > 0]
    again[first] = is_space[first]  # the spaces before a text already stand for it
    chars, owner = chars[~again], owner[~again]
    out = np.full(len(chars) + order * len(sizes), SPACE, np.uint32)
    at = np.arange(len(chars)) + order * owner + order - 1
    out[at] = chars
    return out, at, owner


def _keys(grams: np.ndarray) -> np.ndarray:
    """Hash of each row of characters."""
    total = np.full(len(grams), grams.shape[1], np.uint64)
    for i in range(grams.shape[1]):
        total += grams[:, -1 - i].astype(np.uint64) * _MIX[i]
    return total


@dataclass
class Model:
    """Per order: sorted n-gram hashes, log2 probabilities and log2 back-off weights by language."""

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    back_off: list[np.ndarray]
    floor: float
    centre: np.ndarray
    spread: np.ndarray
    between: np.ndarray
    limit: np.ndarray

    @property
    def order(self) -> int:
        return len(self.keys)

    def log_likelihood(self, chars: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log2 probability of the characters at `at`, one column per language."""
        out = np.zeros((len(at), len(self.languages)), np.float32)
        left = np.arange(len(at))
        key = np.zeros(len(at), np.uint64)
        hashes = []
        for i in range(self.order):
            key = key + chars[at - i] * _MIX[i]
            hashes.append(key + np.uint64(i + 1))
        for k in range(self.order - 1, -1, -1):
            row, found = _find(self.keys[k], hashes[k][left])
            out[left[found]] += self.log_p[k][row[found]]
            left = left[~found]
            if not len(left) or not k:
                break
            context = np.full(len(left), k, np.uint64)
            for i in range(k):
                context += chars[at[left] - 1 - i] * _MIX[i]
            row, found = _find(self.keys[k - 1], context)
            out[left[found]] += self.back_off[k - 1][row[found]]
        out[left] += self.floor
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy in bits per character by language, characters scored, letters seen."""
        entropy = np.zeros((len(texts), len(self.languages)))
        chars, at, owner = letters(texts, self.order)
        scored = np.bincount(owner, minlength=len(texts))
        for a in range(0, len(at), 1 << 20):  # bounds memory for very long texts
            part = self.log_likelihood(chars, at[a : a + (1 << 20)])
            who = owner[a : a + (1 << 20)]
            starts = np.flatnonzero(np.append(True, who[1:] != who[:-1]))
            entropy[who[starts]] -= np.add.reduceat(part, starts, axis=0, dtype=np.float64)
        seen = np.bincount(owner, weights=chars[at] != SPACE, minlength=len(texts))
        return entropy / np.maximum(scored, 1)[:, None], scored, seen

    def excess(self, bits: np.ndarray, best: np.ndarray | int, scored: np.ndarray) -> np.ndarray:
        """How far the best language's entropy lies above its usual value, in usual deviations.

        Chance evens out over a long text, but its topic and style don't: `between` stays.
        """
        usual = np.sqrt(self.between[best] ** 2 + self.spread[best] ** 2 / np.maximum(scored, 1))
        return (bits - self.centre[best]) / usual


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return row, keys[row] == wanted


def estimate(languages: list[str], grams: np.ndarray, counts: np.ndarray, discount: float = 0.75) -> Model:
    """Interpolated Kneser-Ney models from the n-gram counts of each language.

    `grams` holds one distinct n-gram of characters per row and `counts` how often each
    language has it. Lower orders count in how many distinct contexts an n-gram occurs.
    """
    levels = [(grams, counts.astype(np.float64), None)]
    while levels[-1][0].shape[1] > 1:
        above, seen, _ = levels[-1]
        shorter, parent = np.unique(above[:, 1:], axis=0, return_inverse=True)
        contexts = np.zeros((len(shorter), len(languages)))
        np.add.at(contexts, parent.ravel(), seen > 0)
        levels[-1] = (above, seen, parent.ravel())
        levels.append((shorter, contexts, None))

    letters_known = len(levels[-1][0])
    lower = np.full((1, len(languages)), 1 / (letters_known + 1))
    keys, log_p, back_off = [], [], []
    for grams_k, seen, parent in reversed(levels):
        context, group = np.unique(grams_k[:, :-1], axis=0, return_inverse=True)
        group = group.ravel()
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, group, seen)
        np.add.at(kinds, group, seen > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        below = lower[parent] if parent is not None else lower
        lower = np.maximum(seen - discount, 0) / np.maximum(total, 1)[group] + weight[group] * below
        if keys:  # the weights belong to the n-grams one shorter that act as contexts
            row, found = _find(keys[-1], _keys(context))
            back_off[-1][row[found]] = np.log2(weight[found])
        hashed = _keys(grams_k)
        ranked = np.argsort(hashed)
        keys.append(hashed[ranked])
        log_p.append(np.log2(lower[ranked]).astype(np.float32))
        back_off.append(np.zeros((len(ranked), len(languages)), np.float32))
    none, floor = np.zeros(len(languages)), float(-np.log2(letters_known + 1))
    return Model(languages, keys, log_p, back_off, floor, none, none + 1, none.copy(), none + np.inf)


def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    key_col: str = "doc_id",
    max_docs: int = 1500,
    order: int = 4,
    tolerance: float = 2.0,
) -> Model | None:
    """Learn a model from about `max_docs` texts of each language, or all where there are fewer.

    The texts are chosen by a hash of `key_col`, so the choice doesn't depend on how
    the rows are stored. Four fifths give the counts, the rest calibrates: a text is
    rejected when its excess is over `tolerance` times what nearly all of those of its
    language reach, so a few wrong labels don't matter. A language of fewer than ten texts
    is learned from all of them, and the same texts show its usual entropy.
    Rows without language or text are ignored; without any other row there is no model.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    totals = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not totals:
        return None
    highest = F.create_map(
        *[x for k, n in totals.items() for x in (F.lit(k), F.lit(hash_limit(max_docs, n)).cast("long"))]
    )
    enough = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(n, max_docs) >= 10)])
    chosen = known.where(F.xxhash64(F.col(key_col)) <= highest[F.col(lang_col)]).select(
        F.col(lang_col).alias("lang"),
        F.col(text_col).alias("text"),
        (enough[F.col(lang_col)] & (F.pmod(F.xxhash64(F.col(key_col), F.lit(1)), F.lit(5)) == 0)).alias("check"),
        enough[F.col(lang_col)].alias("enough"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                names = part.column(0).to_pylist()
                chars, at, owner = letters(part.column(1), order)
                grams = np.stack([chars[at - i] for i in range(order - 1, -1, -1)], axis=1)
                codes, lang = np.unique(np.array(names, object), return_inverse=True)
                key = _keys(grams) ^ (lang[owner].astype(np.uint64) << np.uint64(56))
                _, first, n = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(codes[lang[owner[first]]], pa.string()),
                        pa.array(np.ascontiguousarray(grams[first].astype(np.int32)).tolist(), pa.list_(pa.int32())),
                        pa.array(n),
                    ],
                    names=["lang", "gram", "n"],
                )

    counted = (
        chosen.where(~F.col("check")).select("lang", "text")
        .mapInArrow(count, "lang string, gram array<int>, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not counted.num_rows:
        return None
    languages = sorted(set(counted["lang"].to_pylist()))
    column = np.searchsorted(languages, counted["lang"].to_pylist())
    flat = np.asarray(counted["gram"].combine_chunks().flatten()).reshape(-1, order)
    grams, row = np.unique(flat, axis=0, return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    np.add.at(counts, (row.ravel(), column), counted["n"].to_numpy())
    model = estimate(languages, grams, counts)
    return _calibrate(model, chosen.where("check or not enough"), tolerance)


def _calibrate(model: Model, held_back: DataFrame, tolerance: float) -> Model:
    entropies = StructType(
        [StructField("best", StringType()), StructField("bits", DoubleType()), StructField("n", DoubleType())]
    )

    def make():
        def compute(texts: pa.Array, _) -> list:
            bits, scored, _seen = model.score(texts)
            best = bits.argmin(axis=1)
            return [pa.array([model.languages[i] for i in best]), bits.min(axis=1), scored.astype(float)]

        return compute

    found = with_text_columns(held_back.select("text"), "text", entropies, make).drop("text").where("n > 0").toArrow()
    best, bits, n = (found[c].to_numpy() for c in ("best", "bits", "n"))
    at = np.searchsorted(model.languages, best.astype(str))
    own = [np.flatnonzero(at == i) for i in range(len(model.languages))]
    for i, rows in enumerate(own):
        if len(rows) >= 2:
            model.centre[i] = np.median(bits[rows])
    known = np.concatenate([rows for rows in own if len(rows) >= 2] or [np.zeros(0, int)])
    if len(known) < 20:
        return model
    away = bits - model.centre[at]
    for i, rows in enumerate(own):
        if len(rows) < 2:  # too few to show deviations, so those of the other languages count
            model.centre[i] = np.median(bits[rows if len(rows) else known])
        if len(rows) < 20:
            rows = known
        # half of all deviations are within 0.6745 standard deviations, whatever the outliers
        model.spread[i] = max(1e-3, np.median(np.abs(away[rows]) * np.sqrt(n[rows])) / 0.6745)
        longest = rows[n[rows] >= np.median(n[rows])]
        model.between[i] = np.median(np.abs(away[longest])) / 0.6745
        excess = model.excess(model.centre[i] + away[rows], i, n[rows])
        model.limit[i] = tolerance * max(3.0, float(np.quantile(excess, USUAL, method="lower")))
    return model


COLUMNS = StructType(
    [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("bits_per_char", DoubleType()),
        StructField("accepted", BooleanType()),
    ]
)


def _predictor(model: Model | None):
    def compute(texts: pa.Array, _) -> list:
        if model is None:
            n = len(texts)
            return [pa.array([UNKNOWN] * n), np.zeros(n), np.zeros(n), np.zeros(n, bool)]
        bits, scored, seen = model.score(texts)
        best, some = bits.argmin(axis=1), seen > 0
        least = bits.min(axis=1)
        odds = np.exp2(-(bits - least[:, None]) * np.sqrt(np.maximum(scored, 1))[:, None]).sum(axis=1)
        names = [model.languages[i] if known else UNKNOWN for i, known in zip(best, some)]
        accepted = some & (model.excess(least, best, scored) <= model.limit[best])
        return [pa.array(names, pa.string()), np.where(some, 1 / odds, 0.0), np.where(some, least, 0.0), accepted]

    return compute


def identify(df: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Append the predicted language, a score from 0 to 1, the entropy and `accepted`.

    A null text, or one without letters, gets `und`, score 0 and isn't accepted, as
    does every text when there is no model. The whole text counts, however long.
    Columns of df named like an added one are replaced. Nothing is shuffled.
    """
    return with_text_columns(df, text_col, COLUMNS, lambda: _predictor(model))


def keep_accepted(df: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """The rows of df whose language is accepted, with df's own columns."""
    return with_text_columns(df, text_col, COLUMNS, lambda: _predictor(model), keep="accepted")
