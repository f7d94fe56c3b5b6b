"""File sizes per period, and merging of periods that are stored in too many small files.

Each streamed micro-batch and each append leaves at least one file in every period that it
touches. Merged files are written to a new folder, and only when they are complete does
one step of the catalog point the period there. A job that is stopped at any point
therefore leaves each period either as it was or merged, never with lost or doubled rows.
The old files stay for readers that still use them.

The merged folder of a period is known to the catalog alone, so the catalog has to
outlive the session.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.plans.tables import home_folder, point_partition
from medallion.schema import PARTITION_COLUMNS

TARGET_BYTES = 128 << 20


def file_sizes(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows and stored bytes of each data file that ``rows`` are read from.

    Reads file footers only: no column is scanned, and one record per file and task is shuffled.
    """
    file = F.col("_metadata")
    return rows.groupBy(*keys, file["file_path"].alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(file["file_size"]).alias("bytes")
    )


def file_layout(rows: DataFrame, partition_by: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows, data files and stored bytes per partition of a table or layer folder."""
    return (
        file_sizes(rows, *partition_by)
        .groupBy(*partition_by)
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    )


def fragmented(target_bytes: int = TARGET_BYTES) -> Column:
    """True where ``files_before`` is more than one, plus one for each half target."""
    return F.col("files_before") > 1 + F.col("bytes") / (target_bytes // 2)


def compact(
    spark: SparkSession, table: str, committed: DataFrame | None = None, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Merge the files of fragmented periods; returns one row per period of ``table``.

    Columns: the period, ``rows``, ``files_before``, ``files_after``, ``bytes_after``.
    ``table`` must be one whose partitions the catalog knows. ``committed`` is given for a
    table over a folder that a stream has filled: the rows by the stream's own log, without
    files of stopped batches. Periods whose folder holds such files are rewritten too.
    """
    keys = list(PARTITION_COLUMNS)
    source = spark.table(table) if committed is None else committed
    before = file_layout(source).withColumnRenamed("files", "files_before")
    held = before if committed is None else file_layout(spark.table(table))
    held = held.select(*keys, F.col("files_before" if committed is None else "files").alias("held"))
    # one row per period
    periods = before.join(held, keys).withColumn("merge", fragmented(target_bytes) | (F.col("held") != F.col("files_before"))).collect()
    for period in periods:
        if period["merge"]:
            spec = {k: period[k] for k in keys}
            rows = source.where(" AND ".join(f"{k} = '{v}'" for k, v in spec.items())).drop(*keys)
            point_partition(spark, table, spec, _merged(spark, table, rows, period["bytes"], target_bytes))
    spark.catalog.refreshTable(table)
    types = ", ".join(f"{k} {source.schema[k].dataType.simpleString()}" for k in keys)
    counted = spark.createDataFrame(
        [tuple(p[c] for c in (*keys, "files_before")) for p in periods], f"{types}, files_before bigint"
    )
    after = file_layout(spark.table(table)).withColumnsRenamed({"files": "files_after", "bytes": "bytes_after"})
    return after.join(F.broadcast(counted), keys).select(*keys, "rows", "files_before", "files_after", "bytes_after")


def _merged(spark: SparkSession, table: str, rows: DataFrame, size: int, target_bytes: int) -> str:
    """Write a period's rows to files near the target size; returns their folder.

    Small files compress less than large ones, so the merged size isn't known before. If
    it asks for another number of files, the merged ones are dealt out once more.
    """
    count = max(1, math.ceil(size / target_bytes))
    while True:
        folder = f"{home_folder(spark, table)}/merged-{uuid.uuid4().hex}"
        (rows.coalesce(1) if count == 1 else rows.repartition(count)).write.parquet(folder)
        rows = spark.read.schema(rows.schema).parquet(folder)
        total, largest, files = file_sizes(rows).agg(F.sum("bytes"), F.max("bytes"), F.count("path")).first()
        if largest > 2 * target_bytes:
            count *= 2
        elif files > 1 + total / (target_bytes // 2):
            count = max(1, math.ceil(total / target_bytes))
        else:
            return folder
