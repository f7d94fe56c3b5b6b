"""The load jobs: bronze loads, silver rebuilds, gold views and the end-to-end refresh.

Each job declares its whole plan with DataFrames and writes once. Inputs are
resolved and checked before anything is written, so a bad request or a missing
column leaves the tables as they were.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from medallion.functions import periods as P
from medallion.operators.changes import period_status
from medallion.operators.conform import conform_all, load_stamp
from medallion.operators.quality import silver_clean, silver_rejects
from medallion.plans import gold
from medallion.plans.tables import (
    Lakehouse,
    add_columns,
    append,
    current_version,
    overwrite,
    publish_view,
    read_version,
    replace_partitions,
    table_exists,
    versions,
)
from medallion.schema import OPTIONAL_COLUMNS, PARTITION_COLUMNS, REQUIRED_NAMES, STAMP_COLUMN
from medallion.sources.landing import (
    SOURCE_FILE,
    YELLOW_FILES,
    list_files,
    rows_of_periods,
    scan_landing,
    scan_periods,
    with_source_file,
)

log = logging.getLogger(__name__)

MODES = ("full", "incremental")
LAYOUTS = ("as_read", "rebalance", "spread:N")


def arrange(df: DataFrame, layout: str) -> DataFrame:
    """Arrange rows for a partitioned write.

    ``as_read`` writes from the scan tasks without a shuffle: a task reading one
    landing file (one period) writes one file. ``rebalance`` adds an adaptive
    rebalance on the period columns, for inputs whose rows interleave periods:
    each output task then holds mostly one period and adaptive execution splits
    a large period into several tasks instead of sending it to one.
    ``spread:N`` deals rows round-robin into exactly N write tasks (up to N files
    per period); it caps write parallelism, so it suits small loads only.
    """
    if layout == "as_read":
        return df
    if layout == "rebalance":
        return df.hint("rebalance", *PARTITION_COLUMNS)
    if layout.startswith("spread:") and layout[7:].isdigit() and int(layout[7:]) > 0:
        return df.repartition(int(layout[7:]))
    raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")


def _stamp(stamp: datetime | Column | None) -> datetime | Column:
    """The given stamp, or a new load stamp for this run."""
    return load_stamp() if stamp is None else stamp


def normalise_mode(mode: str | None) -> str:
    """``full`` or ``incremental``; ``None`` means full. Anything else is an error."""
    if mode is None:
        return "full"
    m = mode.strip().lower()
    if m not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected 'full' or 'incremental'")
    return m


def full_load(
    spark: SparkSession,
    lake: Lakehouse,
    landing: Sequence[DataFrame],
    *,
    stamp: datetime | Column | None = None,
    unknown_extras: str = "fail",
    layout: str = "as_read",
    optional: Sequence[tuple[str, DataType]] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Replace bronze with every yellow file of ``landing``, under one load stamp.

    All layouts are conformed first (a missing required column fails here, naming
    the file), then written once, partitioned by period. Until that is done, bronze stays
    as it was.
    Returns the written table.
    """
    rows = conform_all(landing, _stamp(stamp), unknown_extras=unknown_extras, optional=optional)
    batch = arrange(rows, layout)
    lake.ensure_database(spark)
    return overwrite(spark, batch, lake.bronze, by_partition=True)


def append_load(
    spark: SparkSession,
    lake: Lakehouse,
    landing: Sequence[DataFrame],
    *,
    stamp: datetime | Column | None = None,
    unknown_extras: str = "fail",
    layout: str = "as_read",
    new_columns: Sequence[tuple[str, DataType]] = (),
) -> DataFrame:
    """Append the yellow rows of ``landing`` to bronze with their own stamp.

    Bronze keeps the optional columns that it has; ``new_columns`` declares more of them.
    They are added to the table's definition, so that stored files stay as they are and
    their rows read NULL there. An extra column that is neither in bronze nor declared
    fails before anything changes, as does one declared with another type than it has.
    Files that lack an optional column get NULL.
    """
    lake.ensure_database(spark)
    held = _optional_columns(spark, lake)
    known = dict(held)
    for name, kind in new_columns:
        if known.get(name, kind) != kind:
            raise ValueError(f"{lake.bronze} holds {name} as {known[name].simpleString()}")
    added = [c for c in new_columns if c[0] not in known]
    rows = conform_all(landing, _stamp(stamp), unknown_extras=unknown_extras, optional=(*held, *added))
    if added and table_exists(spark, lake.bronze):
        add_columns(spark, lake.bronze, added)
    return append(spark, arrange(rows, layout), lake.bronze, by_partition=True)


def _optional_columns(spark: SparkSession, lake: Lakehouse) -> tuple[tuple[str, DataType], ...]:
    """Names and types of the columns that bronze holds beside the required ones."""
    if not table_exists(spark, lake.bronze):
        return OPTIONAL_COLUMNS
    other = {*REQUIRED_NAMES, *PARTITION_COLUMNS, STAMP_COLUMN}
    return tuple((f.name, f.dataType) for f in spark.table(lake.bronze).schema if f.name not in other)


def _check_files(periods: list[str], files: DataFrame | None, landing: Sequence[DataFrame]) -> None:
    """Fail when a requested period has no yellow file to load from.

    With a listing the check reads the listing; without one it reads the distinct
    ``source_file`` values of the requested files only (the file filter is pushed
    to the scan). Either way at most one value per requested file reaches the driver.
    """
    if files is not None:
        names = files.select(F.col("file_path").alias(SOURCE_FILE))
    else:
        parts = [
            with_source_file(df).select(SOURCE_FILE).where(P.file_in_periods(SOURCE_FILE, periods))
            for df in landing
        ]
        names = parts[0]
        for p in parts[1:]:
            names = names.unionByName(p)
    found = (
        names.where(P.file_in_periods(SOURCE_FILE, periods))
        .select(P.file_period(SOURCE_FILE).alias("period"))
        .distinct()
    )
    have = {r["period"] for r in found.collect()}
    missing = [p for p in periods if p not in have]
    if missing:
        raise FileNotFoundError(f"no yellow landing file for period(s) {', '.join(missing)}")


def period_reload(
    spark: SparkSession,
    lake: Lakehouse,
    landing: Sequence[DataFrame],
    periods: Sequence[str],
    *,
    files: DataFrame | None = None,
    stamp: datetime | Column | None = None,
    unknown_extras: str = "fail",
    layout: str = "as_read",
) -> DataFrame:
    """Replace the bronze partitions of ``periods`` with their landing rows.

    Periods are validated and de-duplicated; each must have a yellow file in
    ``files`` (a landing listing) or, without a listing, rows in ``landing``.
    Other periods keep their rows and stamps. A period whose files hold no rows
    ends empty. Bronze is created if absent. Returns the whole table.
    """
    wanted = P.validate_periods(periods)
    _check_files(wanted, files, landing)
    selected = [rows_of_periods(df, wanted) for df in landing]
    rows = conform_all(selected, _stamp(stamp), unknown_extras=unknown_extras)
    specs = [{"year": p[:4], "month": p[5:7]} for p in wanted]
    lake.ensure_database(spark)
    return replace_partitions(spark, arrange(rows, layout), lake.bronze, specs, probe=rows, by_partition=True)


def run_bronze(
    spark: SparkSession,
    lake: Lakehouse,
    landing: Sequence[DataFrame],
    mode: str | None = "full",
    periods: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Load bronze in the requested mode: ``full`` (the period list is ignored) or
    ``incremental`` (replace ``periods``). Mode is trimmed and case-folded; any
    other mode is an error."""
    if normalise_mode(mode) == "full":
        return full_load(spark, lake, landing, **{k: v for k, v in options.items() if k != "files"})
    return period_reload(spark, lake, landing, periods, **options)


def silver_rebuild(spark: SparkSession, lake: Lakehouse, layout: str = "as_read") -> DataFrame:
    """Rebuild silver from all of bronze and return the written table.

    The plan is scan -> filter -> project -> write with no shuffle: each bronze file
    is read by a task that writes the matching silver file of the same period.
    """
    df = arrange(silver_clean(spark.table(lake.bronze)), layout)
    lake.ensure_database(spark)
    return overwrite(spark, df, lake.silver)


def silver_figures_by_version(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Trips and average amount per month in every version of silver that was completed.

    Repeats a past report and sets it beside today's: ``is_current`` marks the version that
    silver's name reads.
    """
    current = current_version(spark, lake.silver)
    parts = [
        read_version(spark, lake.silver, number)
        .groupBy(F.col("month").alias("des_mes"))
        .agg(F.count(F.lit(1)).alias("num_qtd_corridas"), F.avg("total_amount").alias("val_media_total_mes"))
        .select(
            F.lit(number).alias("version"), "des_mes", "num_qtd_corridas", "val_media_total_mes",
            F.lit(number == current).alias("is_current"),
        )
        for number in versions(spark, lake.silver)
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("version", "des_mes")


def silver_refresh_periods(
    spark: SparkSession, lake: Lakehouse, periods: Sequence[str], layout: str = "as_read"
) -> DataFrame:
    """Recompute silver only for ``periods`` from bronze; other partitions stay as stored.

    Partition pruning limits the bronze scan to the listed periods.
    """
    wanted = P.validate_periods(periods)
    bronze = spark.table(lake.bronze).where(P.in_periods(wanted))
    specs = [{"year": int(p[:4]), "month": int(p[5:7])} for p in wanted]
    rows = silver_clean(bronze)
    return replace_partitions(spark, arrange(rows, layout), lake.silver, specs, probe=rows)


def quarantine_rejects(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Write the bronze rows silver drops, with their reason, to the quarantine table."""
    lake.ensure_database(spark)
    return overwrite(spark, silver_rejects(spark.table(lake.bronze)), lake.rejects)


def publish_gold_views(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Create or replace both gold views over silver; return their column schemas."""
    lake.ensure_database(spark)
    publish_view(spark, lake.monthly_view, gold.monthly_view_sql(lake.silver))
    publish_view(spark, lake.hourly_view, gold.hourly_view_sql(lake.silver))
    return gold.view_schemas(spark, [lake.monthly_view, lake.hourly_view])


def preview(spark: SparkSession, view: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a gold view in its published order."""
    df = spark.table(view)
    keys = [c for c in ("des_mes", "num_horas", "dat_import") if c in df.columns]
    return df.orderBy(*keys).limit(n)


@dataclass
class RefreshResult:
    bronze: DataFrame
    silver: DataFrame
    monthly_view: DataFrame
    hourly_view: DataFrame


def refresh_all(
    spark: SparkSession,
    lake: Lakehouse,
    landing: Sequence[DataFrame],
    redelivered: Sequence[DataFrame] | None = None,
    reload_periods: Sequence[str] | None = None,
    *,
    files: DataFrame | None = None,
    preview_rows: int = 20,
    layout: str = "as_read",
) -> RefreshResult:
    """End to end: full load, optional period reload, silver rebuild, gold views, previews.

    Stages run in order on one session and the first failure stops the refresh.
    Previews are logged, ``preview_rows`` rows per view.
    """
    full_load(spark, lake, landing, layout=layout)
    if reload_periods:
        period_reload(
            spark, lake, redelivered or landing, reload_periods, files=files, layout=layout
        )
    silver_rebuild(spark, lake)
    return publish_with_preview(spark, lake, preview_rows)


def refresh_folder(
    spark: SparkSession, lake: Lakehouse, folder: str, *, preview_rows: int = 20, layout: str = "as_read"
) -> RefreshResult:
    """Full refresh from monthly files at any depth of ``folder``: bronze, silver, gold views, previews.

    File layouts may differ, and files in different subfolders may share a name.
    """
    full_load(spark, lake, scan_landing(spark, folder, recursive=True), layout=layout)
    silver_rebuild(spark, lake)
    return publish_with_preview(spark, lake, preview_rows)


def refresh_periods(
    spark: SparkSession,
    lake: Lakehouse,
    folder: str,
    periods: Sequence[str],
    *,
    preview_rows: int = 20,
    layout: str = "as_read",
) -> RefreshResult:
    """Incremental refresh: reload ``periods`` from the monthly files in ``folder``, and only them.

    A malformed period, or one without a file, fails before anything is written. Other
    periods keep their rows, stamps and stored files in bronze and silver.
    """
    landing = scan_periods(spark, folder, periods, recursive=True)
    files = list_files(spark, folder, YELLOW_FILES, recursive=True)
    period_reload(spark, lake, landing, periods, files=files, layout=layout)
    silver_refresh_periods(spark, lake, periods)
    return publish_with_preview(spark, lake, preview_rows)


def refresh_changed(
    spark: SparkSession, lake: Lakehouse, landing: Sequence[DataFrame], *, preview_rows: int = 20, layout: str = "as_read"
) -> DataFrame:
    """Catch-up refresh: take only months whose landing rows are new or differ from bronze.

    ``landing`` holds each month's current content. Changed months share one load stamp;
    all others keep their rows, stamps and stored files. Silver is renewed for every month
    in which it lags behind bronze, so a run after a stopped one completes it. Returns one
    row per month of bronze: its ``status`` ('new', 'changed' or 'unchanged'), the rows of
    both layers and the stamp.
    """
    content = conform_all(landing, with_stamp=False)
    lake.ensure_database(spark)
    loaded = spark.table(lake.bronze).select(*content.columns) if table_exists(spark, lake.bronze) else None
    # one row per month
    found = period_status(content, loaded).collect()
    differ = sorted(f"{r['year']}-{r['month']}" for r in found if r["status"] != "unchanged")
    if differ:
        period_reload(spark, lake, landing, differ, layout=layout)
    if not table_exists(spark, lake.silver):
        silver_rebuild(spark, lake)
    elif behind := _silver_behind(spark, lake):
        silver_refresh_periods(spark, lake, behind)
    publish_with_preview(spark, lake, preview_rows)
    status = spark.createDataFrame(
        [(int(r["year"]), int(r["month"]), r["status"]) for r in found], "year int, month int, status string"
    )
    bronze, silver = (_stored(spark.table(t)) for t in (lake.bronze, lake.silver))
    return (
        status.join(bronze.withColumnRenamed("rows", "bronze_rows"), ["year", "month"], "left")
        .join(silver.select("year", "month", F.col("rows").alias("silver_rows")), ["year", "month"], "left")
        .na.fill(0, ["bronze_rows", "silver_rows"])
        .select("year", "month", "status", "bronze_rows", "silver_rows", "dat_import")
        .orderBy("year", "month")
    )


def _stored(rows: DataFrame) -> DataFrame:
    """Rows and latest load stamp per month of a layer."""
    return rows.groupBy(*P.period_keys()).agg(F.count(F.lit(1)).alias("rows"), F.max(STAMP_COLUMN).alias(STAMP_COLUMN))


def _silver_behind(spark: SparkSession, lake: Lakehouse) -> list[str]:
    """Months whose rows or stamp in silver aren't those that bronze gives."""
    due, held = _stored(silver_clean(spark.table(lake.bronze))), _stored(spark.table(lake.silver))
    same = due["rows"].eqNullSafe(held["rows"]) & due[STAMP_COLUMN].eqNullSafe(held[STAMP_COLUMN])
    behind = due.join(held, ["year", "month"], "full").where(~same).select("year", "month").collect()
    return sorted(f"{r['year']}-{r['month']:02d}" for r in behind)


def publish_with_preview(spark: SparkSession, lake: Lakehouse, preview_rows: int = 20) -> RefreshResult:
    """Publish the gold views over silver and log the first rows of each."""
    publish_gold_views(spark, lake)
    for view in (lake.monthly_view, lake.hourly_view):
        rows = preview(spark, view, preview_rows).collect()
        log.info("preview of %s:\n%s", view, "\n".join(str(tuple(r)) for r in rows))
    return RefreshResult(
        bronze=spark.table(lake.bronze),
        silver=spark.table(lake.silver),
        monthly_view=spark.table(lake.monthly_view),
        hourly_view=spark.table(lake.hourly_view),
    )
