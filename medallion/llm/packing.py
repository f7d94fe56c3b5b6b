"""Packing of training examples into sequences under several limits at once.

An example is a vector: its tokens, one segment, and its tokens that bear loss. A
sequence is a bin with a limit for each. The next example for a sequence is the one that
fits and whose vector has the largest dot product with the room left, each measured as
a share of its limit, so that whatever there is most room for is used up first. When no
example fits as a whole, one is cut to fill the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from medallion.llm.text_batches import Texts, free_memory, slices
from medallion.llm.word_tokens import Words, WordTokens


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold: tokens (a power of two), segments and tokens that bear loss."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Packer:
    """Places examples one after another; `pool` of them are compared for each place.

    `placed` gets (example, start, length, sequence, offset) for every piece. Sequences
    are padded to the limit unless their length is a power of two. One that isn't full
    is therefore dealt out again to shorter ones whose lengths are powers of two.
    """

    limits: Limits
    first_sequence: int = 0
    pool: int = 256
    placed: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.sequence = self.first_sequence
        self.most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        # per waiting example: tokens, segments, loss tokens; and its number, start and first token with loss
        self.vectors = np.zeros((0, 3))
        self.waiting = np.zeros((0, 3), np.int64)
        self.room = self.most.copy()
        self.current: list[tuple[int, int, int]] = []

    def add(self, numbers: np.ndarray, tokens: np.ndarray, without_loss: np.ndarray) -> None:
        """Take examples with some tokens each, the first `without_loss` of which bear no loss."""
        for a in range(0, len(numbers), self.pool):
            part = slice(a, a + self.pool)
            loss = np.maximum(tokens[part] - without_loss[part], 0)
            self.vectors = np.concatenate([self.vectors, np.stack([tokens[part], np.ones_like(loss), loss], axis=1)])
            rows = np.stack([numbers[part], np.zeros_like(loss), without_loss[part]], axis=1)
            self.waiting = np.concatenate([self.waiting, rows])
            self._pack(self.pool)

    def finish(self) -> None:
        self._pack(0)
        self._close()

    def _pack(self, left: int) -> None:
        """Place examples until at most `left` wait."""
        while len(self.vectors) > left:
            fits = (self.vectors <= self.room).all(axis=1)
            use = self.vectors @ (self.room / self.most**2)
            if fits.any():
                best = int(np.where(fits, use, -1.0).argmax())
                self._put(best, int(self.vectors[best, 0]))
                continue
            best = int(use.argmax())
            number, start, free = self.waiting[best]
            # tokens before the loss begins, then as many as the loss limit allows
            length = min(self.room[0], self.vectors[best, 0], max(free - start, 0) + self.room[2])
            if self.room[1] >= 1 and length >= 1:
                self._put(best, int(length))
            else:
                self._close()

    def _put(self, which: int, length: int) -> None:
        number, start, free = self.waiting[which].tolist()
        self.current.append((number, start, length))
        loss = max(start + length - max(start, free), 0)
        self.room -= (length, 1, loss)
        if length == self.vectors[which, 0]:
            self.vectors[which], self.waiting[which] = self.vectors[-1], self.waiting[-1]
            self.vectors, self.waiting = self.vectors[:-1], self.waiting[:-1]
        else:
            self.vectors[which] -= (length, 0, loss)
            self.waiting[which, 1] += length
        if not self.room[0]:
            self._close()

    def _close(self) -> None:
        used = sum(length for _, _, length in self.current)
        size = offset = 0
        for number, start, length in self.current:
            while length:
                if offset == size:
                    self.sequence += size > 0
                    size, offset = 1 << (used.bit_length() - 1), 0
                    used -= size
                part = min(length, size - offset)
                self.placed.append((number, start, part, self.sequence, offset))
                start, length, offset = start + part, length - part, offset + part
        self.sequence += size > 0
        self.current, self.room = [], self.most.copy()


_LETTER, _MARK = np.zeros((2, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[i for i in range(33, 127) if not _LETTER[i] and chr(i) != "|"]] = True  # "|" may belong to a special token


def _words(texts: Texts) -> Words:
    """Words between white space, cut once more where a digit or mark follows a Latin letter."""
    starts, ends = texts.words
    data = texts.data
    letter = _LETTER[data]
    # two bytes: U+00C0 to U+024F, but for the signs for times and divided by
    lead, tail = data[:-1], data[1:]
    letter[1:] |= (lead >= 0xC3) & (lead <= 0xC9) & ~((lead == 0xC3) & ((tail == 0x97) | (tail == 0xB7)))
    cuts = np.flatnonzero(_MARK[data[1:]] & letter[:-1]) + 1
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


@lru_cache(1)
def _encoder(definition: str) -> WordTokens:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    by_model = tokenizer.model.tokenize
    # how byte-level models write bytes: visible Latin-1 characters as they are, others from U+0100 on
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    written = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in visible)}

    def encode(words: list[str]) -> list:
        found: list = [None] * len(words)
        others = []
        for i, word in enumerate(words):
            low = word.lower()
            # a word of composed Latin letters is one pre-token in lower case; the rest takes the full way
            if low.isalpha() and max(word) < "\u0250":
                found[i] = [t.id for t in by_model(low.encode().decode("latin-1").translate(written))]
            else:
                others.append(i)
        batch = tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, x in zip(others, batch):
            found[i] = x.ids
        return found

    return WordTokens(_words, encode)


ADDED = StructType(
    [StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    + [StructField("ids", BinaryType())]
)


def pack(
    df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_id: int = 2,
    limits: Limits = Limits(),
) -> DataFrame:
    """Pack every row of df into sequences; returns one row per piece.

    An example is the ids of `prompt_col`, if given, which bear no loss, then those of
    `text_col` and `end_id`. `tokenizer_path` is a tokenizers file with a byte-level BPE
    of lower-case words that drops white space; the driver reads it and sends it along. Null and empty texts
    have the end id only. Each piece has the row's id, its `start` in the example, its
    `length`, the example's length as `doc_tokens`, its sequence and its offset there,
    and its `ids` as little-endian unsigned 32-bit integers.

    Each task fills its own sequences, so nothing is shuffled, and waits with at most a
    few hundred examples at a time. Repeated rows and ids are packed like any other.
    """
    definition = Path(tokenizer_path).read_text()
    texts = df.select(df[id_col].alias("id"), df[text_col].alias("text"), (df[prompt_col] if prompt_col else df[text_col].substr(1, 0)).alias("prompt"))
    schema = StructType([df.schema[id_col], *ADDED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        held: dict[int, tuple[object, np.ndarray, int]] = {}  # id, tokens and how many of them aren't placed yet
        seen = 0

        def pieces() -> pa.RecordBatch:
            rows, packer.placed = packer.placed, []
            ids = []
            for number, start, length, _, _ in rows:
                name, tokens, left = held[number]
                ids.append((name, len(tokens), tokens[start : start + length].tobytes()))
                held[number] = (name, tokens, left - length)
                if left == length:
                    del held[number]
            names, sizes, raw = zip(*ids) if ids else ((), (), ())
            _, start, length, sequence, offset = zip(*rows) if rows else ((),) * 5
            columns = [pa.array(x, pa.int64()) for x in (start, length, sizes, sequence, offset)]
            kind = pa.null() if not names else None
            first = pa.array(names, kind).cast(id_type)
            return pa.RecordBatch.from_arrays([first, *columns, pa.array(raw, pa.binary())], names=schema.names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for part in slices(batch, 1):
                prompts, own = (encoder.tokens(pc.fill_null(part.column(i), "")) for i in (2, 1))
                free = np.diff(prompts[1])
                for i, name in enumerate(part.column(0).to_pylist()):
                    tokens = np.concatenate(
                        [prompts[0][prompts[1][i] : prompts[1][i + 1]], own[0][own[1][i] : own[1][i + 1]], [end_id]]
                    ).astype("<u4")
                    held[seen + i] = (name, tokens, len(tokens))
                packer.add(np.arange(seen, seen + len(free)), free + np.diff(own[1]) + 1, free)
                seen += len(free)
                yield pieces()
        packer.finish()
        yield pieces()
        free_memory()

    return texts.mapInArrow(run, schema)
