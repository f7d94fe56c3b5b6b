"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text's bytes without gaps. Tokens that overlap belong together, and
so does whatever overlaps with them: the groups end where a token of each ends at the
same byte. To label them, every token points to the overlapping token of the other side
that reaches farthest right. Following pointers of pointers doubles the distance at each
step, so that after a few steps every token knows the last token of its group.

Both tokenizers also cut before a space that follows another character, so no group goes
beyond one. Texts therefore fall apart into words, of which each distinct one is aligned
once; a text's figures are put together from those of its words.

How often two ids are linked is counted in documents over the whole corpus, in a first
pass. A second pass looks up the counts of each document's links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from medallion.llm.byte_bpe import SPACES, WIDE_SPACES
from medallion.llm.shared_storage import saved
from medallion.llm.text_batches import Texts, slices, with_text_columns
from medallion.llm.token_counts import MARK
from medallion.llm.word_tokens import Words, WordTokens, cut_before, spread

# Id pairs whose counts are sent to every task, 16 bytes each. Beyond them, links are joined to the counts.
SHARED_PAIRS = 4_000_000
# Id pairs that a task counts before it passes them on.
HELD_PAIRS = 2_000_000
# Distinct words and their links that a process remembers.
HELD_LINKS = 4_000_000


def _byte_of_character() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes.

    Printable Latin-1 bytes stand for themselves, all others for the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


@dataclass
class Tokens:
    """A tokenizer of words, with the length in bytes of each of its ids, and those bytes."""

    ids: Callable[[list[str]], list]
    sizes: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, ids: Callable[[list[str]], list], pieces: list[bytes]) -> Tokens:
        return cls(ids, _lengths(pieces), np.frombuffer(b"".join(pieces), np.uint8))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, where each word's begin, and the bytes that they stand for."""
        found = self.ids(words)
        bounds = np.concatenate([[0], np.cumsum(_lengths(found))])
        ids = np.fromiter(chain.from_iterable(found), np.int32, bounds[-1])
        first = np.cumsum(self.sizes) - self.sizes
        return ids, bounds, self.data[spread(first[ids], self.sizes[ids])]


def _lengths(values: list) -> np.ndarray:
    return np.fromiter(map(len, values), np.int64, len(values))


def _byte_level(definition: str) -> Tokens:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # strings of special tokens are ordinary text
    byte_of = _byte_of_character()
    pieces = []
    for i in range(tokenizer.get_vocab_size()):
        piece = tokenizer.id_to_token(i) or ""
        pieces.append(bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode())

    def encode(words: list[str]) -> list:
        # one by one: the library would spread a batch over threads, which takes more time of the cores in all
        return [tokenizer.encode(w, add_special_tokens=False).ids for w in words]

    return Tokens.of(encode, pieces)


def _pieces(model: bytes) -> Tokens:
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    space = [library.piece_to_id(MARK)]
    pieces = [
        bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(MARK, " ").encode()
        for i, p in ((i, library.id_to_piece(i)) for i in range(library.get_piece_size()))
    ]

    def encode(words: list[str]) -> list:
        # the library puts a space before every text: it stands for the one that each word begins with
        found = library.encode([w[1:] for w in words], num_threads=1)
        return [x if w != " " else space for w, x in zip(words, found)]

    return Tokens.of(encode, pieces)


def group_labels(over_a: np.ndarray, over_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, the last token of its group, as an index of `ends_b`.

    `ends_a` and `ends_b` are the rising ends of the tokens of the same bytes, `over_a` and
    `over_b` the token over each byte.
    """
    n = len(ends_b)
    # tokens of b come first, then those of a; each points to the other side's token over its last byte
    ahead = over_a[ends_b - 1]
    last = ends_a[ahead] == ends_b
    follow = np.concatenate([np.where(last, np.arange(n), n + ahead), over_b[ends_a - 1]])
    while True:
        farther = follow[follow]
        if np.array_equal(farther, follow):
            return follow[n:], follow[:n]
        follow = farther


@dataclass
class Aligned:
    """The tokens of some words side by side. `bounds_*` say where each word's tokens begin."""

    whole: np.ndarray
    ids_a: np.ndarray
    ids_b: np.ndarray
    bounds_a: np.ndarray
    bounds_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    @classmethod
    def of(cls, words: list[str], a: Tokens, b: Tokens) -> Aligned:
        """Words that either tokenizer doesn't keep byte by byte aren't `whole` and have no tokens."""
        made = [t.encode(words) for t in (a, b)]
        sizes = [np.add.reduceat(np.append(t.sizes[i], 0), bounds[:-1]) * (np.diff(bounds) > 0) for t, (i, bounds, _) in zip((a, b), made)]
        want = Texts.of(pa.array(words, pa.large_string()))
        whole = np.ones(len(words), bool)
        for (_, _, data), size in zip(made, sizes):
            whole &= size == np.diff(want.bounds)
            if not np.array_equal(size, np.diff(want.bounds)) or not np.array_equal(data, want.data):
                ends = np.cumsum(size)
                for i in np.flatnonzero(whole):
                    whole[i] = np.array_equal(data[ends[i] - size[i] : ends[i]], want.data[want.bounds[i] : want.bounds[i + 1]])
        kept = []
        for ids, bounds, _ in made:
            count = np.diff(bounds)
            kept += [ids[np.repeat(whole, count)], np.concatenate([[0], np.cumsum(count * whole)])]
        ids_a, bounds_a, ids_b, bounds_b = kept
        ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
        over_a, over_b = (np.repeat(np.arange(len(i), dtype=np.int32), t.sizes[i]) for t, i in ((a, ids_a), (b, ids_b)))
        group_a, group_b = group_labels(over_a, over_b, ends_a, ends_b)
        # a token is linked with all of the other side from the one over its first byte to the one over its last
        first = over_b[ends_a - a.sizes[ids_a]].astype(np.int64)
        count = over_b[ends_a - 1] - first + 1
        links = np.repeat(np.arange(len(ids_a)), count), spread(first, count)
        return cls(whole, ids_a, ids_b, bounds_a, bounds_b, group_a, group_b, *links)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The two ids of each link as one number, and where each word's links begin."""
        pairs = self.ids_a[self.link_a].astype(np.int64) << 32 | self.ids_b[self.link_b]
        return pairs, np.searchsorted(self.link_a, self.bounds_a)

    def figures(self) -> np.ndarray:
        """Tokens of both sides and groups of each word."""
        ends = np.flatnonzero(self.group_b == np.arange(len(self.group_b)))
        return np.stack([np.diff(x) for x in (self.bounds_a, self.bounds_b, np.searchsorted(ends, self.bounds_b))], 1)

    def written(self) -> list[bytes]:
        """Each word's groups as `a1,a2|b1;a3|b2,b3`."""
        n = len(self.ids_b)
        last = self.group_b == np.arange(n)
        number_b = np.cumsum(last) - last
        number_a = number_b[self.group_a]
        # a group's tokens of a stand after all tokens of earlier groups, its tokens of b after those
        ends_a = np.cumsum(np.bincount(number_a, minlength=1))
        first_b = np.concatenate([[0], np.flatnonzero(last) + 1])
        at_a = np.arange(len(self.ids_a)) + first_b[number_a]
        at_b = np.arange(n) + ends_a[number_b]
        ids = np.zeros(len(at_a) + n, np.int64)
        ids[at_a], ids[at_b] = self.ids_a, self.ids_b
        after = np.full(len(ids), ord(","), np.uint8)
        after[at_b[last]] = ord(";")
        after[at_a[np.append(number_a[1:] != number_a[:-1], True)[: len(at_a)]]] = ord("|")
        digits, first, size = _decimals(int(ids.max()) + 1 if n else 1)
        length = size[ids] + 1
        data = np.zeros(length.sum(), np.uint8)
        ends = np.cumsum(length)
        inside = np.ones(len(data), bool)
        inside[ends - 1] = False
        data[inside] = digits[spread(first[ids], size[ids])]
        data[ends - 1] = after
        bounds = np.concatenate([[0], ends])[self.bounds_a + self.bounds_b].tolist()
        text = data.tobytes()
        return [text[x : y - 1] if y > x else b"" for x, y in zip(bounds[:-1], bounds[1:])]


@lru_cache(4)
def _decimals(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digits of 0 to count - 1, one after another, where each begins and how many it has."""
    written = [str(i).encode() for i in range(count)]
    size = np.array([len(x) for x in written], np.int64)
    return np.frombuffer(b"".join(written), np.uint8), np.cumsum(size) - size, size


def _cut(texts: Texts) -> Words:
    """Words that each begin with a space, where both tokenizers cut."""
    starts, _ = cut_before(texts, SPACES, (*WIDE_SPACES, MARK))
    starts = starts[texts.data[starts] == ord(" ")]
    return starts, np.append(starts[1:], len(texts.data))


@dataclass
class AlignedTexts:
    """The words of some texts by number, and their links by the number of the pair. `*bounds` say where each text's begin."""

    words: np.ndarray
    bounds: np.ndarray
    links: np.ndarray
    link_bounds: np.ndarray


class AlignedWords:
    """Aligns texts by their distinct words, which it remembers until `forget`.

    Words are numbered as they come, and so are the distinct pairs of linked ids, `pairs`.
    """

    def __init__(self, a: Tokens, b: Tokens):
        self.sides = a, b
        self.forget()

    def forget(self) -> None:
        self.words = WordTokens(_cut, self._learn, limit=2**31)
        self.whole = np.zeros(0, bool)
        self.figures = np.zeros((0, 3), np.int64)
        self.written: list[bytes] = []
        self.links = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)
        self.pairs, self._sorted = np.zeros((2, 0), np.int64)
        self._number = np.zeros(0, np.int32)

    def full(self) -> bool:
        return len(self.links) + len(self.written) > HELD_LINKS

    def _learn(self, words: list[str]) -> list[tuple[int]]:
        found = Aligned.of(words, *self.sides)
        pairs, bounds = found.pairs()
        self.whole = np.append(self.whole, found.whole)
        self.figures = np.concatenate([self.figures, found.figures()])
        self.bounds = np.append(self.bounds, self.bounds[-1] + bounds[1:])
        self.links = np.append(self.links, self._numbered(pairs))
        first = len(self.written)
        self.written += found.written()
        return [(i,) for i in range(first, len(self.written))]

    def _numbered(self, pairs: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(pairs, return_inverse=True)
        at = np.searchsorted(self._sorted, distinct)
        new = np.append(self._sorted, -1)[at] != distinct
        self._number = np.insert(self._number, at[new], len(self.pairs) + np.arange(new.sum()))
        self._sorted = np.insert(self._sorted, at[new], distinct[new])
        self.pairs = np.append(self.pairs, distinct[new])
        return self._number[at + np.cumsum(new) - new][which]

    def align(self, texts: pa.Array) -> AlignedTexts:
        """Texts that are empty, or that have a word which isn't whole, have no words here."""
        filled = pc.greater(pc.binary_length(texts), 0)
        numbers, bounds = self.words.tokens(pc.if_else(filled, pc.binary_join_element_wise(" ", texts, ""), texts))
        count = np.diff(bounds)
        whole = _sums(~self.whole[numbers], bounds) == 0
        numbers, bounds = numbers[np.repeat(whole, count)], np.concatenate([[0], np.cumsum(count * whole)])
        first = self.bounds[numbers]
        size = self.bounds[numbers + 1] - first
        return AlignedTexts(numbers, bounds, self.links[spread(first, size)], np.concatenate([[0], np.cumsum(size)])[bounds])

    def columns(self, found: AlignedTexts) -> list:
        """n_a, n_b, n_groups, n_links and groups_sha256 of each text."""
        numbers, bounds, written = found.words.tolist(), found.bounds.tolist(), self.written
        digests = [
            sha256(b";".join([written[i] for i in numbers[x:y]])).hexdigest() if y > x else ""
            for x, y in zip(bounds[:-1], bounds[1:])
        ]
        return [*_sums(self.figures[found.words], found.bounds).T, np.diff(found.link_bounds), digests]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each range of values."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@lru_cache(1)
def _tokenizers(definition: str, model: bytes) -> AlignedWords:
    return AlignedWords(_byte_level(definition), _pieces(model))


def _per_text(texts: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct pairs: the text, the pair, and how often the text has it."""
    distinct, which = np.unique(pairs, return_inverse=True)
    keys, often = np.unique(texts * len(distinct) + which, return_counts=True)
    return keys // max(len(distinct), 1), distinct[keys % max(len(distinct), 1)], often


PAIR_COUNTS = StructType([StructField("pair", LongType()), StructField("documents", LongType())])


def pair_counts(df: DataFrame, tokenizers: Callable[[], AlignedWords], text_col: str = "text") -> DataFrame:
    """How many rows of df have each pair of ids linked, and `best`, whether none of its first id has more.

    Each task adds up its pairs before they are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizers()
        counts = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            seen = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays([pa.array(words.pairs[seen]), pa.array(counts[seen])], names=PAIR_COUNTS.names)

        for batch in batches:
            for part in slices(batch, 0):
                if len(words.pairs) > HELD_PAIRS or words.full():
                    yield counted()
                    words.forget()
                    counts = np.zeros(0, np.int64)
                found = words.align(pc.fill_null(part.column(0), ""))
                counts = np.append(counts, np.zeros(len(words.pairs) - len(counts), np.int64))
                for x, y in zip(found.link_bounds[:-1], found.link_bounds[1:]):
                    counts[found.links[x:y]] += 1  # adds 1 to each pair, however often the text has it
        yield counted()

    counted = df.select(text_col).mapInArrow(run, PAIR_COUNTS).groupBy("pair").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counted.withColumn("best", F.col("documents") == most)


ALIGNED = StructType(
    [StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    + [StructField("groups_sha256", StringType())]
)


def align(
    df: DataFrame, byte_level_path: str, pieces_path: str, text_col: str = "text", shared_pairs: int = SHARED_PAIRS
) -> DataFrame:
    """Append the figures of each text's alignment to every row.

    The first tokenizer (a) is a byte-level BPE definition, the second (b) a sentencepiece
    model that puts a space before each text; the driver reads both files and sends them
    along. Added are the tokens n_a and n_b, n_groups, n_links (pairs of tokens that
    overlap), n_best (links whose ids are linked in as many texts as any pair of the first
    id), count_sum (over the links, how many texts link their ids) and groups_sha256. Null
    and empty texts, and those that a tokenizer doesn't keep byte by byte, have zeros and
    an empty digest. Repeated rows count each time. Columns named like an added one are replaced.

    Up to `shared_pairs` id pairs are sent to the tasks with their counts. With more of
    them, each text's links are joined to the counts instead.
    """
    definition, model = Path(byte_level_path).read_text(), Path(pieces_path).read_bytes()

    def tokenizers() -> AlignedWords:
        return _tokenizers(definition, model)

    counts = saved(pair_counts(df, tokenizers, text_col))
    if counts.count() > shared_pairs:
        return _joined(df, tokenizers, text_col, counts)
    known = counts.select("pair", (F.col("documents") * 2 + F.col("best").cast("int")).alias("figure")).orderBy("pair").toArrow()
    pairs, figures = (c.to_numpy() for c in known.columns)
    shared = df.sparkSession.sparkContext.broadcast((pairs, np.append(figures, 0)))

    def make():
        words = tokenizers()
        pairs, figures = shared.value
        known = np.zeros(0, np.int64)  # the figure of each of the words' pairs

        def compute(texts: pa.Array, _) -> list:
            nonlocal known
            if words.full():
                words.forget()
                known = known[:0]
            found = words.align(texts)
            # pairs of words that only other tables have get some figure that no text here needs
            known = np.append(known, figures[np.searchsorted(pairs, words.pairs[len(known) :])])
            figure = known[found.links]
            *columns, digests = words.columns(found)
            return [*columns, *(_sums(x, found.link_bounds) for x in (figure & 1, figure >> 1)), digests]

        return compute

    return with_text_columns(df, text_col, ALIGNED, make)


def _joined(df: DataFrame, tokenizers, text_col: str, counts: DataFrame) -> DataFrame:
    """The same figures by a join of all links with the counts."""
    kept = [c for c in df.columns if c not in ALIGNED.names]
    added = [f for f in ALIGNED if f.name not in ("n_best", "count_sum")]
    links = [StructField(c, ArrayType(LongType())) for c in ("_pairs", "_often")]

    def make():
        words = tokenizers()

        def compute(texts: pa.Array, _) -> list:
            if words.full():
                words.forget()
            found = words.align(texts)
            texts_of_links = np.repeat(np.arange(len(texts)), np.diff(found.link_bounds))
            owner, pairs, often = _per_text(texts_of_links, words.pairs[found.links])
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int64))) for x in (pairs, often)]
            return [*words.columns(found), *lists]

        return compute

    rows = saved(
        with_text_columns(df.select(*kept), text_col, StructType([*added, *links]), make).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    each = rows.select("_row", F.explode(F.arrays_zip("_pairs", "_often")).alias("link"))
    sums = (
        each.select("_row", F.col("link._pairs").alias("pair"), F.col("link._often").alias("often"))
        .join(counts, "pair")
        .groupBy("_row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("often")).otherwise(0)).alias("n_best"),
            F.sum(F.col("often") * F.col("documents")).alias("count_sum"),
        )
    )
    filled = rows.join(sums, "_row", "left").na.fill(0, ["n_best", "count_sum"])
    return filled.select(*kept, *ALIGNED.names)
