"""Landing file names and load periods as column expressions.

A period (``YYYY-MM``) is the unit of loading. It is read from the name of the
file that delivered a row, never from the trip's own timestamps, because late and
early trips travel in the file of the month they were billed in.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name of a yellow-taxi monthly export: exact case, two-digit month 01-12. The
# patterns end in \z, as $ would also match before a final line break.
YELLOW_FILE_REGEX = r"^yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet\z"
# Folder that holds corrected files for months already delivered.
REDELIVERY_FOLDER = "redelivery"
_PERIOD = "[0-9]{4}-(0[1-9]|1[0-2])"
PERIOD_REGEX = rf"^{_PERIOD}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """The last segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path: str | Column) -> Column:
    """Name of the folder holding the file, or NULL for a bare name."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def is_yellow_file(path: str | Column) -> Column:
    """True when the path names a yellow-taxi monthly export; NULL path gives false.

    The suffix and substring tests come first: Parquet scans push them down and
    skip row groups of other files by dictionary, and they are cheap per row;
    the exact pattern then runs only on candidate names.
    """
    return F.coalesce(yellow_file_filter(path), F.lit(False))


def yellow_file_filter(path: str | Column) -> Column:
    """Row filter form of :func:`is_yellow_file` (NULL for a NULL path).

    Without the NULL guard the suffix and substring conjuncts reach the Parquet
    scan as pushed filters.
    """
    p = _col(path)
    return p.endswith(".parquet") & p.contains("yellow_tripdata_") & file_name(p).rlike(
        YELLOW_FILE_REGEX
    )


# Offsets of YYYY and MM in a yellow file name, 1-based: yellow_tripdata_YYYY-MM.parquet.
_YEAR_AT, _MONTH_AT = 17, 22


def yellow_year(path: str | Column) -> Column:
    """``YYYY`` of a path already known to name a yellow file (no pattern match)."""
    return F.substring(file_name(path), _YEAR_AT, 4)


def yellow_month(path: str | Column) -> Column:
    """``MM`` of a path already known to name a yellow file (no pattern match)."""
    return F.substring(file_name(path), _MONTH_AT, 2)


def file_year(path: str | Column) -> Column:
    """``YYYY`` of a yellow file name, NULL for any other file."""
    name = file_name(path)
    return F.when(name.rlike(YELLOW_FILE_REGEX), F.regexp_extract(name, YELLOW_FILE_REGEX, 1))


def file_month(path: str | Column) -> Column:
    """``MM`` of a yellow file name, NULL for any other file."""
    name = file_name(path)
    return F.when(name.rlike(YELLOW_FILE_REGEX), F.regexp_extract(name, YELLOW_FILE_REGEX, 2))


def file_period(path: str | Column) -> Column:
    """``YYYY-MM`` of a yellow file name, NULL for any other file."""
    name = file_name(path)
    return F.when(
        name.rlike(YELLOW_FILE_REGEX),
        F.regexp_extract(name, r"^yellow_tripdata_([0-9]{4}-[0-9]{2})\.parquet\z", 1),
    )


def is_redelivery(path: str | Column) -> Column:
    """True when the file sits in a folder named ``redelivery``."""
    return F.coalesce(parent_folder(path) == F.lit(REDELIVERY_FOLDER), F.lit(False))


def is_valid_period(period: str | Column) -> Column:
    """True for an exact ``YYYY-MM`` string with month 01-12 (no trimming)."""
    return F.coalesce(_col(period).rlike(PERIOD_REGEX), F.lit(False))


def period_year(period: str | Column) -> Column:
    return F.substring(_col(period), 1, 4)


def period_month(period: str | Column) -> Column:
    return F.substring(_col(period), 6, 2)


def period_keys() -> list[Column]:
    """``year`` and ``month`` as int, the keys of per-period reports."""
    return [F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")]


def in_periods(periods: Iterable[str], year: str = "year", month: str = "month") -> Column:
    """Predicate true for rows whose string ``year``/``month`` is one of ``periods``."""
    return F.concat(F.col(year), F.lit("-"), F.col(month)).isin(list(periods))


def file_in_periods(path: str | Column, periods: Iterable[str]) -> Column:
    """True when the path names the yellow file of one of ``periods``.

    Written as exact suffix and equality tests, which Parquet scans can push down
    and answer from column dictionaries, instead of a pattern match on every row.
    """
    p = _col(path)
    cond = F.lit(False)
    for period in periods:
        name = f"yellow_tripdata_{period}.parquet"
        cond = cond | p.endswith("/" + name) | (p == F.lit(name))
    return cond


def validate_periods(periods: Iterable[str] | None) -> list[str]:
    """Check a caller's period list: exact ``YYYY-MM``, de-duplicated in first-seen order.

    Raises ``ValueError`` for a missing or empty list or a malformed period, so that
    nothing malformed reaches a write.
    """
    if periods is None or isinstance(periods, str):
        raise ValueError("a list of periods 'YYYY-MM' is required for a period load")
    out: list[str] = []
    for p in periods:
        if not isinstance(p, str) or not re.fullmatch(_PERIOD, p):
            raise ValueError(f"malformed period {p!r}; expected 'YYYY-MM' with month 01-12")
        if p not in out:
            out.append(p)
    if not out:
        raise ValueError("the list of periods is empty")
    return out
