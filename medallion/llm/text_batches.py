"""Arrow batches of texts: appending computed columns and reading words from UTF-8 bytes.

Every operator here that reads whole texts in Python goes through `with_text_columns`,
so that memory stays bounded by `max_bytes` of text plus the longest single text,
however many rows Spark puts into one Arrow batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def free_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Python processes serve one task after another, of all steps of a job. Without this,
    each would hold on to the most that any of them has needed.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # other C libraries than glibc do so by themselves
        ctypes.CDLL(None).malloc_trim(0)


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most max_bytes, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def with_text_columns(
    df: DataFrame,
    text_col: str,
    added: StructType,
    make: Callable[[], Callable[[pa.Array, pa.RecordBatch], list]],
    keep: str | None = None,
) -> DataFrame:
    """Append the columns of `added`, computed from the texts of `text_col`.

    `make` runs once per task and returns a function from an array of texts, and the
    rows that they stand in, to one array per added column. A null text is passed as
    an empty one. A column of df that has the name of an added one is
    replaced. With `keep`, the added columns only decide: rows whose column of that
    name is false are removed and df's own columns return unchanged.
    """
    names = added.names
    base = list(df.columns) if keep else [c for c in df.columns if c not in names]
    source = df if keep or text_col in base else df.withColumn("_text", df[text_col])
    picked = base if text_col in base else [*base, "_text"]
    at = picked.index(text_col if text_col in base else "_text")
    schema = StructType([df.schema[c] for c in base] + ([] if keep else list(added)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, at):
                made = compute(pc.fill_null(part.column(at), ""), part)
                if keep:
                    yield part.filter(pa.array(made[names.index(keep)], pa.bool_()))
                else:
                    columns = [part.column(i) for i in range(len(base))]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, *(x if isinstance(x, pa.Array) else pa.array(x) for x in made)],
                        names=[*base, *names],
                    )
        free_memory()

    return source.select(*picked).mapInArrow(run, schema)


# Bytes that separate words: space, and tab to carriage return.
SEPARATORS = b" \t\n\v\f\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C13)  # 3 mod 4, so that swapped bytes change the hash
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_WINDOW = np.random.default_rng(2).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Texts:
    """The UTF-8 bytes of some texts with the bounds of their words, found all at once.

    A word is a run of bytes other than space and tab to carriage return; no word spans two texts.
    """

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Texts:
        """`lower` turns A-Z, and no other letters, into lower case."""
        texts = texts.cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
        if lower:
            data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        return cls(data, bounds - bounds[0])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    @cached_property
    def in_word(self) -> np.ndarray:
        return _IS_WORD[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word and the byte after its last."""
        inside = self.in_word
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        starts = inside & edge[:-1]
        starts[1:] |= inside[1:] & ~inside[:-1]
        ends = inside & edge[1:]
        ends[:-1] |= inside[:-1] & ~inside[1:]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def _prefix(self) -> np.ndarray:
        power = _power_tables(len(self.data) + 1)[0]
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * power[: len(self.data)], out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes have equal hashes in every text."""
        inverse = _power_tables(len(self.data) + 1)[1]
        return mixed((self._prefix[ends] - self._prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `width` words within a text, and the index of each run's first word."""
        words, bounds = self.hashes(*self.words), self.word_bounds
        n = len(words) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for i in range(width):
            total += words[i : i + n] * _WINDOW[i]
        left = np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n)
        whole = left >= width
        return mixed(total[whole]), np.flatnonzero(whole)
