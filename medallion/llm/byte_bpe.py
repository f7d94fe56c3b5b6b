"""Byte-level BPE encoding and decoding by ranked merges.

Texts are split into words by a pattern. The bytes of all distinct words of a batch lie
in one array, and every step merges, in each word, the adjacent pair with the lowest
rank, until no pair of any word has a rank. Decoding puts the tokens' bytes together.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from medallion.llm.text_batches import slices, with_text_columns
from medallion.llm.word_tokens import WordTokens, cut_before, spread

# Characters with Unicode's white space property, one byte long and longer.
SPACES = b"\t\n\v\f\r "
WIDE_SPACES = tuple("\x85\xa0     　") + tuple(map(chr, range(0x2000, 0x200B)))
_S = "\\t-\\r " + "".join(WIDE_SPACES)
# Contractions, then letters, numbers and other characters, each with a space before, then white space.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
NONE = np.int32(2**31 - 1)


class RankedMerges:
    """A table of byte strings with their ranks, which are also their ids."""

    def __init__(self, table: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in table.splitlines() if x.strip())}
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = {
            (left << 32) | right: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (left := self.ranks.get(token[:i])) is not None and (right := self.ranks.get(token[i:])) is not None
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        self.pieces = np.full(max(self.ranks.values()) + 1, b"", object)
        for token, rank in self.ranks.items():
            self.pieces[rank] = token
        self.piece_size = np.array([len(x) for x in self.pieces], np.int64)
        self.piece_first = np.cumsum(self.piece_size) - self.piece_size
        self.piece_bytes = np.frombuffer(b"".join(self.pieces), np.uint8)

    def _rank(self, ids: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of each id together with the next, or NONE."""
        rank = np.full(len(ids), NONE)
        keys = (ids[:-1].astype(np.int64) << 32) | ids[1:]
        row = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[row] == keys) & (word[1:] == word[:-1])
        rank[:-1][found] = self.merged[row[found]]
        return rank

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, word after word, and how many each has."""
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int32)
        open_ = np.flatnonzero(whole < 0)
        size = np.array([len(words[i]) for i in open_], np.int64)
        ids = self.single[np.frombuffer(b"".join(words[i] for i in open_), np.uint8)]
        word = np.repeat(open_, size)
        ended = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        while len(ids):
            rank = self._rank(ids, word)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(starts, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, starts), length)
            going = best < NONE
            ended.append((word[~going], ids[~going]))
            at = np.flatnonzero(going & (rank == best))
            # pairs of the same rank that overlap: the first, the third, ... are merged
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1), np.arange(len(at)), 0)) if len(at) else at
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = rank[at]
            going[at + 1] = False
            ids, word = ids[going], word[going]
        owner, ids = (np.concatenate(x) for x in zip(*ended))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self.piece_bytes[spread(self.piece_first[ids], self.piece_size[ids])]


@lru_cache(1)
def _merges(table: bytes) -> RankedMerges:
    return RankedMerges(table)


@lru_cache(1)
def _encoder(table: bytes) -> WordTokens:
    merges, split = _merges(table), regex.compile(PATTERN).findall

    def encode(units: list[str]) -> list:
        parts = [split(u) for u in units]
        words = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        ids, size = merges.encode([w.encode() for w in words])
        ends = np.cumsum(size)
        by_word = [ids[a:b].tolist() for a, b in zip(ends - size, ends)]
        return [by_word[words[p[0]]] if len(p) == 1 else [i for w in p for i in by_word[words[w]]] for p in parts]

    return WordTokens(lambda texts: cut_before(texts, SPACES, WIDE_SPACES), encode)


ENCODED = StructType([StructField("n_tokens", LongType()), StructField("ids", BinaryType())])


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each range of `values`."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(pa.binary())


def encode(df: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Append n_tokens and ids (little-endian unsigned 32-bit integers) to every row.

    `ranks_path` is a file with a base64 token and its rank on each line; the driver
    reads it and sends it along. A null or empty text has no ids. Strings of special
    tokens are ordinary text. Nothing is shuffled. Columns named like an added one are replaced.
    """
    table = Path(ranks_path).read_bytes()

    def make():
        encoder = _encoder(table)

        def compute(texts: pa.Array, _) -> list:
            ids, bounds = encoder.tokens(texts)
            return [np.diff(bounds), binary_rows(ids.astype("<u4"), bounds)]

        return compute

    return with_text_columns(df, text_col, ENCODED, make)


def decode(df: DataFrame, ranks_path: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Append the bytes that the ids in `ids_col` stand for, as the binary column `to`.

    Null ids give null. Bytes are not checked to be a text, as a cut sequence may end
    within a character.
    """
    table = Path(ranks_path).read_bytes()
    base = [c for c in df.columns if c != to]
    at = base.index(ids_col)

    def run(batches):
        merges = _merges(table)
        for batch in batches:
            for part in slices(batch, at):
                column = part.column(at)
                size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) // 4
                ids = np.frombuffer(b"".join(x for x in column.to_pylist() if x), "<u4")
                bounds = np.concatenate([[0], np.cumsum(size)])
                lengths = np.concatenate([[0], np.cumsum(merges.piece_size[ids])])
                made = binary_rows(merges.decode(ids), lengths[bounds])
                made = pc.if_else(pc.is_null(column), pa.scalar(None, pa.binary()), made)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(base))), made], names=[*base, to])

    return df.select(*base).mapInArrow(run, StructType([df.schema[c] for c in base]).add(to, BinaryType()))
