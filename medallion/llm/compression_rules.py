"""Quality rules on repetition and compressibility.

Text that repeats itself compresses far better than prose, and encoded or random
characters compress far worse. Each text is compressed as a whole and in fixed
chunks, and the ratios (plain bytes over compressed bytes) of the text and of most of
its chunks must lie in a band. Short texts compress less, so the bands depend on the
length. Chunks find repetitive passages that an otherwise varied long text would hide;
a small share of them, such as a table or a list of sources, doesn't spoil a text.

Before compression, the first bytes that UTF-8 repeats for every letter of an alphabet
other than Latin are removed. They alone would make clean Greek, Hindi or Thai compress
like a table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from medallion.llm.text_batches import Texts, mixed, with_text_columns

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


@dataclass(frozen=True)
class Band:
    """Ratios allowed for texts (or chunks) of up to `max_bytes`, without repeated first bytes."""

    max_bytes: float
    lowest: float
    highest: float


@dataclass(frozen=True)
class CompressionRules:
    """The limits. `bands` are in rising order of max_bytes and the last one has no bound.

    Prose of any length lies inside the default bands, about 5 % below their upper ends:
    it reaches 1.7 at 400 bytes, 2.2 at 2 KB, 2.3 at 4 KB and 2.5 at 30 KB. Tables and texts
    strewn with marks can't be told from prose by this measure while they are short: with
    the same words, tables of up to 2 KB reach 1.6 to 2.4 and prose 1.5 to 2.2, at 2 to 8 KB
    2.1 to 2.6 and 1.9 to 2.3. From 8 KB on, tables lie above 2.5 and prose below. Base64
    and random letters stay below 1.36.
    Scripts with many characters or without spaces compress less, so the lower limits
    fall by up to `other_scripts`, in proportion to the bytes outside ASCII.

    Chinese, Japanese, Thai and other texts without spaces have few words between spaces.
    With `unspaced_letters`, so many letters of such scripts count as a word for `min_words`.
    """

    bands: tuple[Band, ...] = (
        Band(256, 0.6, 1.85),
        Band(512, 1.05, 1.9),
        Band(1024, 1.3, 2.12),
        Band(2048, 1.4, 2.28),
        Band(4096, 1.45, 2.36),
        Band(16384, 1.5, 2.55),
        Band(65536, 1.5, 2.7),
        Band(float("inf"), 1.5, 2.9),
    )
    other_scripts: float = 0.2
    chunk_bytes: int = 4096
    max_odd_chunk_percent: int = 20
    level: int = 3
    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    unspaced_letters: int | None = None


COLUMNS = StructType(
    [StructField(c, LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("text_ratio", DoubleType()), StructField("lowest_chunk_ratio", DoubleType())]
    + [StructField("highest_chunk_ratio", DoubleType())]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def structure(texts: Texts, window: int = 5) -> dict[str, np.ndarray]:
    """Counts of words, symbols, repeated lines and repeated passages for each text."""
    n = len(texts.bounds) - 1
    bounds = texts.word_bounds
    salt = mixed(np.arange(1, n + 1, dtype=np.uint64))
    found = {"n_words": np.diff(bounds)}
    found["word_chars"] = texts.per_text(texts.in_word & ((texts.data & 0xC0) != 0x80))
    found["n_symbols"] = texts.per_text(_IS_SYMBOL[texts.data])

    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    owner = np.searchsorted(texts.bounds[1:], starts, side="right")
    # a line that starts at a text's end is empty; so is every line without a word
    ends = np.minimum(np.append(starts[1:], len(texts.data)), np.append(texts.bounds[1:], len(texts.data))[owner])
    ends -= (ends > starts) & (texts.data[np.maximum(ends - 1, 0)] == 10) if len(texts.data) else 0
    filled = np.searchsorted(texts.words[0], ends) > np.searchsorted(texts.words[0], starts)
    starts, ends, owner = starts[filled], ends[filled], owner[filled]
    lines = texts.hashes(starts, ends) ^ salt[owner]
    first = np.unique(lines, return_index=True)[1]
    found["n_dup_lines"] = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    runs, at = texts.windows(window)
    again = at[_repeated(runs ^ np.repeat(salt, np.diff(bounds))[at])]
    cover = np.zeros(bounds[-1] + window + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + window, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[: bounds[-1]] > 0)])
    found["n_repeat_words"] = covered[bounds[1:]] - covered[bounds[:-1]]
    return found


def without_first_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of all texts, with one byte for each letter of other alphabets than Latin.

    Such a letter keeps the lower seven bits of its code point, which tell the letters of
    one alphabet apart. Kana keep two bytes. Latin letters, most of them ASCII, ideographs
    and Hangul syllables stay as they are.
    """
    data = texts.data
    first = np.flatnonzero((data >= 0xCD) & (data <= 0xE3))
    after = np.append(data, np.zeros(2, np.uint8))
    lead, second, third = data[first], after[first + 1], after[first + 2]
    two = (lead < 0xE0) & ((second & 0xC0) == 0x80)
    whole = (lead >= 0xE0) & ((second & 0xC0) == 0x80) & ((third & 0xC0) == 0x80)
    three, kana = whole & (lead < 0xE3), whole & (lead == 0xE3) & (second < 0x84)
    last = np.concatenate([first[two] + 1, first[three] + 2])
    out, kept = data.copy(), np.ones(len(data), bool)
    out[last] = 0x80 | ((data[last - 1] & 1) << 6) | (data[last] & 0x3F)
    kept[first[two | three | kana]] = False
    kept[last - 1] = False
    return out[kept], np.concatenate([[0], np.cumsum(kept)])[texts.bounds]


def unspaced(texts: Texts) -> np.ndarray:
    """How many letters of scripts without spaces each text has.

    These are the blocks of Thai, Lao, Burmese and Khmer, kana and ideographs, by their first bytes in UTF-8.
    """
    data, second = texts.data, np.append(texts.data[1:], 0)[: len(texts.data)]
    southeast = ((data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)) | (
        (data == 0xE1) & ((second == 0x80) | (second == 0x81) | (second == 0x82) | (second == 0x9E) | (second == 0x9F))
    )
    east = ((data == 0xE3) & (second >= 0x81)) | ((data >= 0xE4) & (data <= 0xE9))
    return texts.per_text(southeast | east)


def _scorer(rules: CompressionRules):
    packer = zstandard.ZstdCompressor(level=rules.level)
    tops = np.array([b.max_bytes for b in rules.bands])
    lowest, highest = (np.array([getattr(b, k) for b in rules.bands]) for k in ("lowest", "highest"))

    def ratio(raw) -> float:
        return len(raw) / len(packer.compress(raw))

    def inside(raw, found: float) -> bool:
        band = np.searchsorted(tops, len(raw))
        relief = rules.other_scripts * np.count_nonzero(raw & 0x80) / max(len(raw), 1)
        return bool(lowest[band] * (1 - relief) <= found <= highest[band])

    def ratios(raw) -> tuple[float, float, float, bool]:
        whole = ratio(raw) if len(raw) else 0.0
        fine = inside(raw, whole)
        size = rules.chunk_bytes
        if len(raw) < 2 * size:
            return whole, whole, whole, fine
        # the last chunk takes the remainder, so that none is short
        cuts = [*range(0, len(raw) - size + 1, size)]
        chunks = [raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)])]
        parts = np.array([ratio(x) for x in chunks])
        odd = len(chunks) - sum(map(inside, chunks, parts))
        fine = fine and 100 * odd <= rules.max_odd_chunk_percent * len(chunks)
        return whole, float(parts.min()), float(parts.max()), fine

    def compute(column: pa.Array, _) -> list:
        texts = Texts.of(column)
        found = structure(texts, rules.window)
        data, bounds = without_first_bytes(texts)
        whole, low, high, fine = zip(*(ratios(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])))
        words = found["n_words"] + (unspaced(texts) // rules.unspaced_letters if rules.unspaced_letters else 0)
        failed = (words < rules.min_words) | (
            100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"]
        )
        return [*found.values(), np.array(whole), np.array(low), np.array(high), failed, ~failed & np.array(fine)]

    return compute


def judge(df: DataFrame, text_col: str = "text", rules: CompressionRules = CompressionRules()) -> DataFrame:
    """Append the counts, the ratios, `base_failed` and `kept` to every row.

    A null text counts as empty: it has no words, ratio 0 and fails. Nothing is shuffled,
    and repeated rows are judged alike. Columns of df named like an added one are replaced.
    """
    return with_text_columns(df, text_col, COLUMNS, lambda: _scorer(rules))


def keep_good(df: DataFrame, text_col: str = "text", rules: CompressionRules = CompressionRules()) -> DataFrame:
    """The rows of df whose text passes, with df's own columns."""
    return with_text_columns(df, text_col, COLUMNS, lambda: _scorer(rules), keep="kept")
