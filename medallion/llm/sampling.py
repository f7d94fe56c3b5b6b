"""Samples of rows by a hash of their key, which don't depend on how the rows are stored."""

from __future__ import annotations


def hash_limit(wanted: int, total: int) -> int:
    """The highest xxhash64 value in a sample of about `wanted` of `total` rows, or of all if fewer.

    The whole range of the hash counts, so the sample isn't empty however many rows there are.
    """
    return min(2**63 - 1, (wanted << 64) // max(total, 1) - 2**63)
