"""Conform landing rows to the bronze schema.

Each landing layout is conformed in one projection: names are matched to the
required columns without regard to case, values are cast to the bronze types,
the period is tagged from the file name and, when loading, one load stamp is
added. Conformed layouts then union by name into a single bronze batch.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from medallion.functions import periods as P
from medallion.schema import (
    BRONZE_DATA_COLUMNS,
    LINEAGE_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    STAMP_COLUMN,
    ExtraColumnError,
    MissingColumnError,
)
from medallion.sources.landing import SOURCE_FILE, yellow_rows

_stamp_lock = threading.Lock()
_last_stamp: datetime | None = None


def load_stamp() -> datetime:
    """The load time of a run: now, truncated to whole seconds, in UTC.

    Stamps issued by one process strictly increase, so a reload that follows a
    load within the same second still gets a later stamp.
    """
    global _last_stamp
    with _stamp_lock:
        while True:
            now = datetime.now(timezone.utc).replace(microsecond=0)
            if _last_stamp is None or now > _last_stamp:
                _last_stamp = now
                return now
            time.sleep(0.05)


def stamp_column(stamp: datetime | Column | None) -> Column:
    """A ``dat_import`` value: a fixed instant, a column, or the query's start time."""
    if stamp is None:
        return F.date_trunc("second", F.current_timestamp())
    if isinstance(stamp, Column):
        return stamp.cast("timestamp")
    return F.lit(stamp).cast("timestamp")


def resolve_columns(columns: Sequence[str], label: str = "landing rows") -> dict[str, str]:
    """Map lower-cased names to a layout's actual names; fail on names equal but for case."""
    out: dict[str, str] = {}
    for c in columns:
        key = c.lower()
        if key in out:
            raise ValueError(f"{label}: columns {out[key]!r} and {c!r} differ only in case")
        out[key] = c
    return out


def _describe_files(df: DataFrame) -> str:
    if df.isStreaming or SOURCE_FILE not in df.columns:
        return ""
    row = df.agg(
        F.min(SOURCE_FILE).alias("first"), F.count_distinct(SOURCE_FILE).alias("n")
    ).first()
    if row is None or row["first"] is None:
        return " (no yellow files)"
    more = f" and {row['n'] - 1} other file(s)" if row["n"] > 1 else ""
    return f" (file {row['first']}{more})"


def conform(
    df: DataFrame,
    stamp: datetime | Column | None = None,
    *,
    with_stamp: bool = True,
    unknown_extras: str = "fail",
    label: str = "landing rows",
    passthrough: Sequence[str] = (),
    optional: Sequence[tuple[str, DataType]] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Conform one landing layout to bronze.

    - Only rows of files named ``yellow_tripdata_YYYY-MM.parquet`` are kept.
    - The 19 required columns are matched ignoring case and cast to their bronze
      type; a missing one raises ``MissingColumnError`` naming the file.
    - ``optional`` columns are carried or filled with NULL.
    - Unknown extra columns raise ``ExtraColumnError`` (``unknown_extras="fail"``)
      or are dropped (``"drop"``), so one layout cannot break the union silently.
      Columns named in ``passthrough`` only feed the stamp expression.
    - ``year`` and ``month`` are the file name's strings; ``dat_import`` is the stamp.
    """
    if unknown_extras not in ("fail", "drop"):
        raise ValueError("unknown_extras must be 'fail' or 'drop'")
    rows = yellow_rows(df)
    names = resolve_columns(rows.columns, label)
    missing = [n for n, _ in REQUIRED_COLUMNS if n not in names]
    if missing:
        raise MissingColumnError(
            f"{label}{_describe_files(rows)} lacks required column(s) {', '.join(missing)}"
        )
    known = {n for n, _ in (*REQUIRED_COLUMNS, *optional)} | set(LINEAGE_COLUMNS)
    known |= {c.lower() for c in passthrough}
    extras = [names[k] for k in names if k not in known]
    if extras and unknown_extras == "fail":
        raise ExtraColumnError(
            f"{label}{_describe_files(rows)} carries column(s) {', '.join(extras)} "
            "that bronze does not define"
        )
    cols = [F.col(names[n]).cast(t).alias(n) for n, t in REQUIRED_COLUMNS]
    cols += [
        (F.col(names[n]) if n in names else F.lit(None)).cast(t).alias(n)
        for n, t in optional
    ]
    # Rows are yellow by now, so the period is read at fixed offsets of the name.
    cols += [P.yellow_year(SOURCE_FILE).alias("year"), P.yellow_month(SOURCE_FILE).alias("month")]
    if with_stamp:
        cols.append(stamp_column(stamp).alias(STAMP_COLUMN))
    return rows.select(*cols)


def conform_all(
    frames: Sequence[DataFrame],
    stamp: datetime | Column | None = None,
    *,
    with_stamp: bool = True,
    unknown_extras: str = "fail",
    passthrough: Sequence[str] = (),
    optional: Sequence[tuple[str, DataType]] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Conform several landing layouts and union them by name, repeats kept."""
    if not frames:
        raise ValueError("no landing input to conform")
    conformed = [
        conform(
            f,
            stamp,
            with_stamp=with_stamp,
            unknown_extras=unknown_extras,
            label=f"landing layout {i + 1}",
            passthrough=passthrough,
            optional=optional,
        )
        for i, f in enumerate(frames)
    ]
    return reduce(DataFrame.unionByName, conformed)


def bronze_columns(with_stamp: bool = True) -> list[str]:
    return list(BRONZE_DATA_COLUMNS) + ([STAMP_COLUMN] if with_stamp else [])
