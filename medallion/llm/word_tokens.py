"""Values of whole texts that follow from their words, worked out once for each distinct word.

Word frequencies are steep: a few megabytes of text hold about a tenth as many distinct
words as words. The slow part of a tokenizer therefore runs on distinct words only, and
the rest is array work on their hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from medallion.llm.text_batches import Texts

Words = tuple[np.ndarray, np.ndarray]


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range in turn, `size` of them."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def cut_before(texts: Texts, spaces: bytes, also: tuple[str, ...] = ()) -> Words:
    """Cut each text before every run of `spaces` that follows another character.

    Characters in `also` are spaces too, but no cut is made next to them.
    """
    table = np.zeros(256, bool)
    table[list(spaces)] = True
    is_space = table[texts.data]
    cut = is_space.copy()
    cut[1:] &= ~is_space[:-1]
    for code in (c.encode() for c in also):
        if code[-1] in texts.data:
            ends = np.ones(len(texts.data), bool)
            for i, byte in enumerate(reversed(code)):
                ends[i:] &= texts.data[: len(texts.data) - i] == byte
            cut[1:] &= ~ends[:-1]
    filled = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    cut[filled] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(texts.data))


class WordTokens:
    """Encodes texts word by word.

    `cut` gives the first byte of each word and the byte after its last; no token may
    span two words. `encode` returns the ids of every word in a list. Between batches,
    words with up to `limit` ids together are remembered.
    """

    def __init__(self, cut: Callable[[Texts], Words], encode: Callable[[list[str]], list], limit: int = 4_000_000):
        self.cut, self.encode, self.limit = cut, encode, limit
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first, self.size = np.zeros((2, 0), np.int64)
        self.ids = np.zeros(0, np.int32)

    def _rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return row, self.keys[row] == keys

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For every word in turn: the text that it is in, and its row in `first` and `size`."""
        seen = Texts.of(texts)
        starts, ends = self.cut(seen)
        owner = np.searchsorted(seen.bounds[1:], starts, side="right")
        distinct, example, which = np.unique(seen.hashes(starts, ends), return_index=True, return_inverse=True)
        row, known = self._rows(distinct)
        if not known.all():
            if len(self.ids) > self.limit:
                self._forget()
                known[:] = False
            new = example[~known]
            raw = seen.data.tobytes()
            found = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new], ends[new])])
            size = np.fromiter(map(len, found), np.int64, len(found))
            first = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
            keys = np.concatenate([self.keys, distinct[~known]])
            order = np.argsort(keys)
            self.keys = keys[order]
            self.first = np.concatenate([self.first, first])[order]
            self.size = np.concatenate([self.size, size])[order]
            row, _ = self._rows(distinct)
        return owner, row[which]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        owner, row = self.words(texts)
        return np.bincount(owner, weights=self.size[row], minlength=len(texts)).astype(np.int64)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and where each text's begin; the last bound is their number."""
        owner, row = self.words(texts)
        sizes = np.bincount(owner, weights=self.size[row], minlength=len(texts)).astype(np.int64)
        return self.ids[spread(self.first[row], self.size[row])], np.concatenate([[0], np.cumsum(sizes)])
