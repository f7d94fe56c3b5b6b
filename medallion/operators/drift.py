"""Schema drift between landing layouts and bronze.

Monthly exports change over time: name case, column order, integer width and new
fee columns. These reports say, per layout, what conforming each column takes
and how often a newer extra column actually carries values, so a data team can
decide whether it belongs in bronze.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from medallion.functions import periods as P
from medallion.schema import LINEAGE_COLUMNS, REQUIRED_COLUMNS
from medallion.sources.landing import SOURCE_FILE, with_source_file

_REQUIRED = {n: t for n, t in REQUIRED_COLUMNS}

DRIFT_SCHEMA = StructType(
    [
        StructField("source_table", StringType()),
        StructField("source_column", StringType()),
        StructField("source_type", StringType()),
        StructField("bronze_column", StringType()),
        StructField("bronze_type", StringType()),
        StructField("action", StringType()),
    ]
)


def drift_rows(table: str, df: DataFrame) -> list[tuple]:
    """Drift rows of one layout, computed from its schema alone."""
    out: list[tuple] = []
    seen: set[str] = set()
    for f in df.schema.fields:
        if f.name in LINEAGE_COLUMNS:
            continue
        low = f.name.lower()
        seen.add(low)
        src_type = f.dataType.simpleString()
        if low not in _REQUIRED:
            out.append((table, f.name, src_type, low, src_type, "extra"))
            continue
        dst_type = _REQUIRED[low].simpleString()
        renamed, cast = f.name != low, src_type != dst_type
        action = {
            (False, False): "same",
            (True, False): "rename",
            (False, True): "cast",
            (True, True): "rename_cast",
        }[(renamed, cast)]
        out.append((table, f.name, src_type, low, dst_type, action))
    for name, t in REQUIRED_COLUMNS:
        if name not in seen:
            out.append((table, None, None, name, t.simpleString(), "missing"))
    return out


def schema_drift_report(spark: SparkSession, layouts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each layout (and per missing required column)."""
    rows = [r for name, df in layouts.items() for r in drift_rows(name, df)]
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def extra_columns(layouts: Mapping[str, DataFrame]) -> list[str]:
    """Lower-cased names of columns outside the required set, in first-seen order."""
    out: list[str] = []
    for df in layouts.values():
        for c in df.columns:
            low = c.lower()
            if c not in LINEAGE_COLUMNS and low not in _REQUIRED and low not in out:
                out.append(low)
    return out


def extra_column_presence(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and non-NULL values per extra column and period, over yellow landing rows.

    Layouts without a column contribute NULLs for it. Rows are first counted per
    file (a partial aggregate that collapses each task to one record per file),
    and only those per-file records are classified by period. NaN counts as a value.
    """
    extras = extra_columns(layouts)
    parts = []
    for df in layouts.values():
        rows = with_source_file(df)
        names = {c.lower(): c for c in rows.columns}
        parts.append(
            rows.groupBy(SOURCE_FILE).agg(
                F.count(F.lit(1)).alias("rows"),
                *[
                    (F.count(F.col(names[e])) if e in names else F.lit(0).cast("bigint")).alias(
                        f"nn_{i}"
                    )
                    for i, e in enumerate(extras)
                ],
            )
        )
    per_file = parts[0]
    for p in parts[1:]:
        per_file = per_file.unionByName(p)
    agg = (
        per_file.where(P.yellow_file_filter(SOURCE_FILE))
        .withColumns({"year": P.yellow_year(SOURCE_FILE), "month": P.yellow_month(SOURCE_FILE)})
        .groupBy("year", "month")
        .agg(
            F.sum("rows").alias("rows"),
            *[F.sum(f"nn_{i}").alias(f"nn_{i}") for i in range(len(extras))],
        )
    )
    stacked = None
    for i, e in enumerate(extras):
        one = agg.select(
            F.lit(e).alias("column_name"),
            "year",
            "month",
            "rows",
            F.col(f"nn_{i}").cast("bigint").alias("non_null"),
        )
        stacked = one if stacked is None else stacked.unionByName(one)
    if stacked is None:
        return agg.select(
            F.lit(None).cast("string").alias("column_name"),
            "year",
            "month",
            "rows",
            F.lit(0).cast("bigint").alias("non_null"),
        ).where(F.lit(False))
    return stacked.orderBy("column_name", "year", "month")
