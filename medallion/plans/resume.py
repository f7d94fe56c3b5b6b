"""An end-to-end refresh that continues where it was stopped.

Each finished stage is recorded in a table of the layers' own database, where the next
session finds it. A stage that was stopped starts afresh: loads and rebuilds replace what
they write, so nothing is lost or doubled, also when a stage was finished but not recorded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.plans import loads
from medallion.plans.tables import Lakehouse, append, ensure_table

LOG_SCHEMA = (
    "refresh int, attempt int, ordinal int, stage string, rows bigint, started_at timestamp, finished_at timestamp"
)


@dataclass(frozen=True)
class Stage:
    """A stage's name and its work, which returns the tables or views that it has finished."""

    name: str
    run: Callable[[], Sequence[DataFrame]]


def refresh_stages(
    spark: SparkSession,
    lake: Lakehouse,
    landing: Sequence[DataFrame],
    redelivered: Sequence[DataFrame],
    reload_periods: Sequence[str],
    *,
    files: DataFrame | None = None,
    layout: str = "as_read",
) -> list[Stage]:
    """Full load, reload of ``reload_periods``, silver rebuild, then gold views with previews."""

    def gold() -> list[DataFrame]:
        result = loads.publish_with_preview(spark, lake)
        return [result.monthly_view, result.hourly_view]

    def reload() -> list[DataFrame]:
        return [loads.period_reload(spark, lake, redelivered, reload_periods, files=files, layout=layout)]

    return [
        Stage("bronze_load", lambda: [loads.full_load(spark, lake, landing, layout=layout)]),
        Stage("bronze_reload", reload),
        Stage("silver", lambda: [loads.silver_rebuild(spark, lake)]),
        Stage("gold", gold),
    ]


def run_stages(spark: SparkSession, lake: Lakehouse, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages that the last refresh hasn't finished; all of them if it is complete.

    Returns one row per stage of this refresh: ``ordinal``, ``stage``, the ``attempt`` that
    finished it, ``rows``, ``started_at`` and ``finished_at``.
    """
    lake.ensure_database(spark)
    log = lake.qualified(lake.log_name)
    ensure_table(spark, spark.createDataFrame([], LOG_SCHEMA), log, partition_by=())
    # a row per attempt and finished stage of the latest refresh
    latest = F.col("refresh") == spark.table(log).agg(F.max("refresh")).scalar()
    seen = spark.table(log).where(latest).collect()
    done = {r["stage"] for r in seen}
    refresh, attempt = (seen[0]["refresh"], max(r["attempt"] for r in seen) + 1) if seen else (1, 1)
    if all(s.name in done for s in stages):
        refresh, attempt, done = (refresh + 1, 1, set()) if seen else (1, 1, set())

    def record(*values: object) -> None:
        append(spark, spark.createDataFrame([(refresh, attempt, *values)], LOG_SCHEMA).coalesce(1), log, partition_by=())

    record(None, None, None, _now(), None)
    for ordinal, stage in enumerate(stages, 1):
        if stage.name not in done:
            started = _now()
            rows = sum(df.count() for df in stage.run())
            record(ordinal, stage.name, rows, started, _now())
    return (
        spark.table(log)
        .where((F.col("refresh") == refresh) & F.col("stage").isNotNull())
        .select("ordinal", "stage", "attempt", "rows", "started_at", "finished_at")
        .orderBy("ordinal")
    )


def _now() -> datetime:
    return datetime.now(timezone.utc)
