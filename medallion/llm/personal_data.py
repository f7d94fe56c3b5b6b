"""Personal data in texts: fixed forms, and identifiers that stand where such data stands.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.
They are the seeds of a graph: the words before a seed are a pattern, and whatever else
stands after the same words may be personal data too. A pattern is worth as much as the
share of its fillers that are known or likely data, and an identifier as much as its best
good pattern. After a few rounds, the identifiers of good patterns are reported wherever they
occur, such as a customer number after "my account number is".

Patterns are weighed against everything that follows them in the whole corpus, so common
words before a seed prove nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from medallion.llm.shared_storage import saved
from medallion.llm.text_batches import Texts, free_memory, mixed, slices, with_text_columns

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"

# The part of an address after its @, four numbers with dots, digits with single separators, and a + with digits.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile(r"[^0-9]+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

FILTER_BITS = 24
# Pairs of a pattern and a word that a task holds before it passes them on; some 16 MB.
HELD_PAIRS = 1_000_000


@dataclass(frozen=True)
class Discovery:
    """When a pattern is good enough, and what counts as an identifier.

    A pattern needs `support` different seeds or likely identifiers, which make up at least
    `share` of all that follows it. An identifier is a word of at least `digits` digits and
    at most `longest` bytes.
    """

    support: int = 3
    share: float = 0.5
    rounds: int = 3
    digits: int = 3
    longest: int = 64


def _passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def seeds(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all data of a fixed form, by kind and then by start.

    Matches of one kind don't overlap. One whose numbers fail the kind's test is dropped as a whole.
    """
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGITS.sub("", m[0]) if m.end() - m.start() <= 37 else ""
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NO_DIGITS.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[48:58] = True
_IS_INNER = _IS_DIGIT.copy()
_IS_INNER[97:123] = True
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


@dataclass
class Marked:
    """Seeds and other identifiers of some texts, with the words before them.

    All arrays have an item for each identifier, in the texts' order. `near` and `far` are
    hashes of the two and three words before it, or 0 where the text has fewer.
    """

    spans: list[list[tuple[str, int, int]]]
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    known: np.ndarray
    thing: np.ndarray
    near: np.ndarray
    far: np.ndarray
    other_words: np.ndarray
    other_patterns: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, rules: Discovery) -> Marked:
        texts = Texts.of(column, lower=True)
        digit = np.concatenate([[0], np.cumsum(_IS_DIGIT[texts.data], dtype=np.int64)])
        bounds = texts.bounds
        likely = (digit[bounds[1:]] - digit[bounds[:-1]] > 3) | (texts.per_text(texts.data == 64) > 0)
        spans = [seeds(column[i].as_py()) if likely[i] else [] for i in range(len(column))]

        # seeds are counted in characters, words in bytes
        character = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
        base = character[bounds[:-1]]
        seed_owner = np.repeat(np.arange(len(spans)), list(map(len, spans)))
        ends_of = np.array([s[1:] for own in spans for s in own], np.int64).reshape(-1, 2) + base[seed_owner, None]
        seed_start, seed_end = (np.searchsorted(character, x, side="right") - 1 for x in ends_of.T)
        starts, ends = texts.words
        first = np.searchsorted(ends, seed_start, side="right")
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, first, 1)
        np.add.at(cover, np.searchsorted(starts, seed_end), -1)
        free = np.cumsum(cover)[:-1] == 0

        found = np.flatnonzero(free & (digit[ends] - digit[starts] >= rules.digits))
        inner = np.flatnonzero(_IS_INNER[texts.data])
        low = inner[np.searchsorted(inner, starts[found])]
        high = inner[np.searchsorted(inner, ends[found]) - 1] + 1
        short = high - low <= rules.longest
        found, low, high = found[short], low[short], high[short]

        words = texts.hashes(starts, ends)
        count = np.diff(texts.word_bounds)
        place = np.arange(len(words)) - np.repeat(texts.word_bounds[:-1], count)
        before = np.zeros((2, len(words)), np.uint64)
        for row, width in enumerate((2, 3)):
            total = np.zeros(max(len(words) - width, 0), np.uint64)
            for i in range(width):
                total += words[i : i + len(total)] * _STEPS[i]
            before[row, width:] = mixed(total) | np.uint64(1)
            before[row, place < width] = 0
        free[found] = False
        word = np.concatenate([first, found])
        owner = np.concatenate([seed_owner, np.searchsorted(bounds[1:], low, side="right")])
        low, high = np.concatenate([seed_start, low]), np.concatenate([seed_end, high])
        order = np.lexsort((low, owner))
        word, owner, low, high = word[order], owner[order], low[order], high[order]
        return cls(
            spans, owner, character[low] - base[owner], character[high] - base[owner], order < len(first),
            texts.hashes(low, high), *before[:, word], words[free], before[:, free],
        )


_THINGS = ArrayType(
    StructType(
        [StructField("start", LongType()), StructField("end", LongType()), StructField("known", BooleanType())]
        + [StructField(c, LongType()) for c in ("thing", "near", "far")]
    )
)
COUNTS = [StructField(f"n_{kind}", LongType()) for kind in KINDS]
BASE = StructType([*COUNTS, StructField("base_sha256", StringType()), StructField("spans", StringType())])
ADDED = StructType([*COUNTS, StructField("n_other", LongType()), *BASE[len(KINDS) :]])


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _marked(df: DataFrame, text_col: str, rules: Discovery) -> DataFrame:
    """Append the counts and spans of seeds, and all identifiers as the list `_things`."""

    def compute(texts: pa.Array, _) -> list:
        found = Marked.of(texts, rules)
        counts = [np.array([sum(s[0] == kind for s in own) for own in found.spans], np.int64) for kind in KINDS]
        written = [_written(own) for own in found.spans]
        parts = (found.start, found.end, found.known, *(x.view(np.int64) for x in (found.thing, found.near, found.far)))
        things = pa.StructArray.from_arrays([pa.array(x) for x in parts], names=_THINGS.elementType.names)
        bounds = np.searchsorted(found.owner, np.arange(len(texts) + 1)).astype(np.int32)
        return [*counts, [sha256(w.encode()).hexdigest() for w in written], written, pa.ListArray.from_arrays(bounds, things)]

    return with_text_columns(df, text_col, StructType([*BASE, StructField("_things", _THINGS)]), lambda: compute)


def _merged(pairs: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Distinct (pattern, word) pairs, with a single pair (pattern, 0) for a pattern of too many words."""
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    pairs = pairs[:, np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[: pairs.shape[1]]]
    pattern, first, count = np.unique(pairs[0], return_index=True, return_counts=True)
    full = (count >> limits[pattern >> np.uint64(64 - FILTER_BITS)] > 0) | (pairs[1, first] == 0)
    closed = np.stack([pattern[full], np.zeros(full.sum(), np.uint64)])
    return np.concatenate([pairs[:, ~np.repeat(full, count)], closed], axis=1)


def _other_fillers(df: DataFrame, text_col: str, patterns: DataFrame, rules: Discovery) -> DataFrame:
    """How many different words, other than identifiers, follow each of `patterns` in the corpus.

    `patterns` has the number of identifiers (things) that follow each. Others that outnumber
    them so far that the pattern can never be good are infinitely many: a task that has seen
    enough of them says so in one row, so common words before a seed cost little.
    """
    # eight bits for each pattern, by the start of its hash: too many is two to the power of these, or more
    most = F.ceil(F.col("things") * (1 - rules.share) / rules.share)
    slot = F.shiftrightunsigned("pattern", 64 - FILTER_BITS)
    sized = patterns.select(slot.alias("at"), F.length(F.bin(most)).cast("long").alias("size"))
    held = sized.groupBy(F.shiftright("at", 3).alias("word")).agg(
        F.expr("bit_or(shiftleft(size, cast(8 * (at & 7) AS int)))").alias("sizes")
    ).toArrow()  # at most 2 ** (FILTER_BITS - 3) rows
    limits = np.zeros(2 ** (FILTER_BITS - 3), "<i8")
    limits[held["word"].to_numpy()] = held["sizes"].to_numpy()
    shared = df.sparkSession.sparkContext.broadcast(limits.view(np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits, seen = shared.value, [np.zeros((2, 0), np.uint64)]

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in seen[0]], names=["pattern", "word"])

        for batch in batches:
            for part in slices(batch, 0):
                found = Marked.of(pc.fill_null(part.column(0), ""), rules)
                for pattern in found.other_patterns:
                    hit = limits[pattern >> np.uint64(64 - FILTER_BITS)] > 0
                    seen.append(np.stack([pattern[hit], found.other_words[hit]]))
                if sum(x.shape[1] for x in seen[1:]) > max(HELD_PAIRS, seen[0].shape[1]):
                    seen = [_merged(np.concatenate(seen, axis=1), limits)]
                    if seen[0].shape[1] > HELD_PAIRS:
                        yield written()
                        seen = [np.zeros((2, 0), np.uint64)]
        seen = [_merged(np.concatenate(seen, axis=1), limits)]
        yield written()
        free_memory()

    pairs = df.select(text_col).mapInArrow(run, "pattern long, word long").distinct()
    others = F.when(F.max(F.col("word") == 0), float("inf")).otherwise(F.count("*"))
    return pairs.groupBy("pattern").agg(others.alias("others"))


def _likely(df: DataFrame, text_col: str, marked: DataFrame, rules: Discovery) -> DataFrame | None:
    """The identifiers (thing) that good patterns lead to, or None where no pattern has enough support.

    Only patterns of enough seeds or likely identifiers are weighed against the corpus,
    each of them once.
    """
    each = marked.select(F.explode("_things").alias("t")).select("t.*")
    pairs = each.select("thing", "known", F.explode(F.array("near", "far")).alias("pattern")).where("pattern != 0")
    edges = saved(pairs.groupBy("pattern", "thing").agg(F.max("known").alias("known")))
    seeds_worth = edges.where("known").select("thing", F.lit(1.0).alias("worth")).distinct()
    worth, judged = seeds_worth, None
    for _ in range(rules.rounds):
        weighed = edges.join(worth, "thing", "left").groupBy("pattern").agg(
            F.count("worth").alias("likely"),
            F.sum(F.coalesce("worth", F.lit(0.0))).alias("total"),
            F.count("*").alias("things"),
        )
        weighed = saved(weighed.where(F.col("likely") >= rules.support))
        new = weighed.select("pattern", "things")
        if judged is not None:
            new = new.join(judged, "pattern", "left_anti")
        if not new.isEmpty():
            others = new.select("pattern").join(_other_fillers(df, text_col, new, rules), "pattern", "left").na.fill(0, ["others"])
            judged = saved(others if judged is None else judged.union(others))
        elif judged is None:
            return None
        share = F.col("total") / (F.col("things") + F.col("others"))
        good = weighed.join(judged, "pattern").select("pattern", share.alias("worth")).where(F.col("worth") >= rules.share)
        led_to = saved(edges.where("not known").join(good, "pattern").select("thing", "worth"))
        if led_to.isEmpty():
            return None
        worth = saved(led_to.union(seeds_worth).groupBy("thing").agg(F.max("worth").alias("worth")))
    return worth.select("thing").join(seeds_worth, "thing", "left_anti")


def find(df: DataFrame, text_col: str = "text", rules: Discovery = Discovery()) -> DataFrame:
    """Append the personal data of each text to every row.

    Added are the numbers of each fixed form (n_email, n_ip, n_card, n_phone) and of other
    identifiers (n_other), `spans` as `kind:start:end` in characters, by kind and start with
    commas between, and base_sha256, a digest of the spans of fixed forms alone. Null and
    empty texts have none. Repeated rows and copies of a text don't add to the worth of a
    pattern. Columns named like an added one are replaced.
    """
    kept = [c for c in df.columns if c not in ADDED.names and c != text_col]
    slim = df.select(*kept, text_col)
    marked = _marked(slim, text_col, rules).drop(text_col).withColumn("_row", F.monotonically_increasing_id())
    marked = saved(marked)
    likely = _likely(df, text_col, marked, rules)
    if likely is None:
        return marked.withColumn("n_other", F.lit(0).cast("long")).select(*kept, *ADDED.names)
    each = marked.select("_row", F.explode("_things").alias("t")).where("not t.known")
    each = each.select("_row", "t.thing", "t.start", "t.end").join(likely, "thing", "left_semi")
    span = F.struct("start", F.concat_ws(":", F.lit(OTHER), "start", "end").alias("text"))
    more = each.groupBy("_row").agg(F.count("*").alias("n_other"), F.array_sort(F.collect_list(span)).alias("_more"))
    spans = F.concat_ws(",", F.when(F.col("spans") != "", F.col("spans")), F.col("_more.text"))
    found = marked.join(more, "_row", "left").withColumn("spans", spans).na.fill(0, ["n_other"])
    return found.select(*kept, *ADDED.names)
