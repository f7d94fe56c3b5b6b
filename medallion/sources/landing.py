"""Landing sources: rows of monthly trip files, and the listing of the landing folders.

Every landing row carries ``source_file``, the full path of the file it came from.
When rows are read straight from Parquet files the path comes from Spark's hidden
``_metadata.file_path`` column, so the rest of the library sees one shape whether
landing data arrives as files or as an already-collected table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.functions import periods as P

SOURCE_FILE = "source_file"
YELLOW_FILES = "yellow_tripdata_*.parquet"
# Tasks that read file footers at once, at most.
FOOTER_TASKS = 500


def with_source_file(df: DataFrame) -> DataFrame:
    """Ensure a ``source_file`` column; file scans get it from ``_metadata``."""
    if SOURCE_FILE in df.columns:
        return df
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def yellow_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose file is a yellow monthly export; other fleets and junk names go."""
    return with_source_file(df).where(P.yellow_file_filter(SOURCE_FILE))


def rows_of_periods(df: DataFrame, periods: Iterable[str]) -> DataFrame:
    """Yellow rows whose file period is one of ``periods`` (validated, repeats counted once).

    The predicate reads only ``source_file`` and is pushed to the Parquet scan, so
    row groups of other files are skipped by their dictionaries.
    """
    wanted = P.validate_periods(periods)
    return with_source_file(df).where(P.file_in_periods(SOURCE_FILE, wanted))


def list_files(
    spark: SparkSession, directory: str, pattern: str = "*.parquet", recursive: bool = False
) -> DataFrame:
    """List files under ``directory`` (any Hadoop file system) as a landing listing.

    Returns ``file_path, byte_size, modified_at``, the shape of a landing inventory,
    without reading file contents. ``directory`` may be a pattern that names several
    folders. Subfolders are listed only with ``recursive``: corrected files usually lie
    in a ``redelivery`` subfolder, and they replace others rather than add to them.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", recursive)
        .load(directory)
        .select(
            F.col("path").alias("file_path"),
            F.col("length").alias("byte_size"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def file_layouts(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """Group Parquet files by the columns and types in their footers, which tasks read side by side.

    A footer in a store that only Spark can open is read through Spark instead.
    """

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_footer(p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["path", "layout"])

    files = spark.createDataFrame([(p,) for p in paths], "path string")
    seen = files.repartition(min(len(paths), FOOTER_TASKS)).mapInArrow(footers, "path string, layout string")
    groups: dict[str, list[str]] = {}
    for row in seen.orderBy("path").collect():
        layout = row["layout"] or spark.read.parquet(row["path"]).schema.json()
        groups.setdefault(layout, []).append(row["path"])
    return groups


def _footer(path: str) -> str | None:
    """Names and types of a Parquet file's columns, or None where its store can't be opened here."""
    try:
        if path.startswith("/") or path.startswith("file:"):
            store, place = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
        else:
            store, place = fs.FileSystem.from_uri(path)
    except (pa.ArrowException, OSError):
        return None
    return str(parquet.read_schema(place, filesystem=store).remove_metadata())


def read_landing_files(
    spark: SparkSession, paths: Sequence[str], group_by: str = "file"
) -> list[DataFrame]:
    """Read Parquet landing files, one scan per distinct file schema.

    A single scan cannot read files whose types differ (``double`` in one month,
    ``bigint`` in another), so files are grouped by footer schema and each group is
    scanned once with ``source_file`` attached. Conform each group, then union.

    ``group_by="file"`` looks at every file's footer (exact for any mix of layouts).
    ``group_by="folder"`` looks at one footer per folder and assumes the folder's other
    files share it, for landings that keep one export layout per folder; a file that
    does not fails its scan.
    """
    if group_by not in ("file", "folder"):
        raise ValueError("group_by must be 'file' or 'folder'")
    if group_by == "file":
        groups = file_layouts(spark, paths)
    else:
        folders: dict[str, list[str]] = {}
        for p in paths:
            folders.setdefault(p.rsplit("/", 1)[0], []).append(p)
        alike = file_layouts(spark, [own[0] for own in folders.values()])
        groups = {k: [p for one in own for p in folders[one.rsplit("/", 1)[0]]] for k, own in alike.items()}
    return [with_source_file(spark.read.parquet(*files)) for files in groups.values()]


def scan_landing(
    spark: SparkSession,
    directory: str,
    pattern: str = YELLOW_FILES,
    group_by: str = "file",
    recursive: bool = False,
) -> list[DataFrame]:
    """Every landing file under ``directory`` whose name matches ``pattern``, as landing rows.

    Returns one DataFrame per distinct file schema (see :func:`read_landing_files`);
    files of other fleets or with malformed names are dropped later by the exact
    yellow-file rule of the conform step.
    """
    paths = [r["file_path"] for r in list_files(spark, directory, pattern, recursive).select("file_path").collect()]
    if not paths:
        raise FileNotFoundError(f"no landing file matching {pattern!r} under {directory}")
    return read_landing_files(spark, sorted(paths), group_by)


def scan_periods(
    spark: SparkSession,
    directory: str,
    periods: Iterable[str],
    group_by: str = "file",
    recursive: bool = False,
) -> list[DataFrame]:
    """The landing files of ``periods`` in ``directory``, checked before anything is read.

    Periods are validated and de-duplicated; a period without a file raises
    ``FileNotFoundError`` naming it, so a load fails before it writes. Every folder's
    file of a period is read, also where several have the same name.
    """
    wanted = P.validate_periods(periods)
    files = (
        list_files(spark, directory, YELLOW_FILES, recursive)
        .where(P.file_in_periods("file_path", wanted))
        .select("file_path", P.file_period("file_path").alias("period"))
        .collect()
    )
    missing = [p for p in wanted if p not in {f["period"] for f in files}]
    if missing:
        raise FileNotFoundError(f"no landing file for period(s) {', '.join(missing)} in {directory}")
    return read_landing_files(spark, sorted(f["file_path"] for f in files), group_by)


def inventory(listing: DataFrame) -> DataFrame:
    """Classify listed landing files: yellow export or not, period, first or corrected delivery."""
    path = F.col("file_path")
    yellow = P.is_yellow_file(path)
    return listing.select(
        path.alias("file_path"),
        P.file_name(path).alias("file_name"),
        yellow.alias("is_yellow"),
        P.file_period(path).alias("period"),
        P.file_year(path).alias("year"),
        P.file_month(path).alias("month"),
        P.is_redelivery(path).alias("is_redelivery"),
        F.col("byte_size").cast("bigint").alias("byte_size"),
        F.col("modified_at").cast("timestamp").alias("modified_at"),
    )


def yellow_file_periods(listing: DataFrame) -> DataFrame:
    """Distinct periods that have at least one yellow file in the listing (bounded by months)."""
    return (
        listing.select(P.file_period("file_path").alias("period"))
        .where(F.col("period").isNotNull())
        .distinct()
    )


def file_rows(listing: DataFrame, *landing: DataFrame) -> DataFrame:
    """Rows per listed yellow file across landing tables, zero for files with no rows.

    Rows are counted per ``source_file`` with a map-side partial count, so only one
    small record per file and task crosses the shuffle, whatever the row volume.
    """
    counts = None
    for df in landing:
        part = with_source_file(df).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"))
        counts = part if counts is None else counts.unionByName(part)
    files = inventory(listing).where("is_yellow").select("file_path", "period")
    if counts is None:
        return files.withColumn("rows", F.lit(0).cast("bigint"))
    totals = counts.groupBy(SOURCE_FILE).agg(F.sum("rows").alias("rows"))
    return files.join(totals, files.file_path == totals.source_file, "left").select(
        "file_path", "period", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def pending_redeliveries(listing: DataFrame) -> DataFrame:
    """Periods that have corrected files waiting in a ``redelivery`` folder."""
    inv = inventory(listing).where("is_yellow")
    red = F.col("is_redelivery")
    return (
        inv.groupBy("period")
        .agg(
            F.count(F.when(~red, 1)).alias("first_files"),
            F.count(F.when(red, 1)).alias("redelivered_files"),
            F.max(F.when(~red, F.col("modified_at"))).alias("last_first_modified"),
            F.max(F.when(red, F.col("modified_at"))).alias("last_redelivery_modified"),
        )
        .where(F.col("redelivered_files") > 0)
    )


def is_redelivery_path(path: str = "file_path"):
    """Predicate: the file sits in a ``redelivery`` folder."""
    return P.is_redelivery(path)


def period_in(path: str, periods: Iterable[str]):
    """Predicate: the file is the yellow file of one of ``periods``."""
    return F.coalesce(P.file_in_periods(path, periods), F.lit(False))


def rows_per_file(frames: Sequence[DataFrame]) -> DataFrame:
    """Rows per ``source_file`` over several landing tables (repeats counted).

    Only ``source_file`` is read, and a map-side partial count collapses each
    task's rows to one record per file before the shuffle.
    """
    parts = [with_source_file(df).select(SOURCE_FILE) for df in frames]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"))


def _yellow_periods(per_file: DataFrame) -> DataFrame:
    """Classify per-file rows: keep yellow files and add their ``year``/``month``.

    File names are matched once per file here, not once per trip row.
    """
    return per_file.where(P.yellow_file_filter(SOURCE_FILE)).withColumns(
        {"year": P.yellow_year(SOURCE_FILE), "month": P.yellow_month(SOURCE_FILE)}
    )


def period_counts(frames: Sequence[DataFrame], name: str = "rows") -> DataFrame:
    """Yellow rows per file period (``year``, ``month`` as int) over several landing tables."""
    return (
        _yellow_periods(rows_per_file(frames))
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.sum("rows").alias(name))
    )


def scan_summary(frames: Sequence[DataFrame]) -> DataFrame:
    """Per file period: distinct yellow files and rows (repeats counted) a load would take."""
    return (
        _yellow_periods(rows_per_file(frames))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"))
        .orderBy("year", "month")
    )
