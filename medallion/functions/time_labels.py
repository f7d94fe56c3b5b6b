"""Time-of-day labels of a pickup, as the gold metrics use them.

All labels read the wall-clock hour. Run the session in UTC so that a zone-less
landing time is not shifted across a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half-day labels: hours 0-11 and 12-23.
AM, PM = "AM", "PM"
# Parts of day and their inclusive hour bands, as published by the gold layer:
# 0-5 early hours, 6-11 morning, 12-17 afternoon, 18-23 night.
DAYPARTS = (("Madrugada", 0, 5), ("Manhã", 6, 11), ("Tarde", 12, 17), ("Noite", 18, 23))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_hour(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """Hour of day, 0-23, as int."""
    return F.hour(_col(ts)).cast("int")


def am_pm(hour: Column) -> Column:
    """``AM`` below hour 12, otherwise ``PM`` (NULL hour gives ``PM``, as a CASE would)."""
    return F.when(hour < 12, F.lit(AM)).otherwise(F.lit(PM))


def daypart(hour: Column) -> Column:
    """Part of day of an hour; hours outside the first three bands are night."""
    (l0, a0, b0), (l1, a1, b1), (l2, a2, b2), (l3, _, _) = DAYPARTS
    return (
        F.when(hour.between(a0, b0), F.lit(l0))
        .when(hour.between(a1, b1), F.lit(l1))
        .when(hour.between(a2, b2), F.lit(l2))
        .otherwise(F.lit(l3))
    )
