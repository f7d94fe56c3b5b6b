"""Replay of the load-request log onto bronze, as one set-based load.

Applying requests one by one would rewrite bronze once per log line. The end
state is decided per period by the last valid request that covered it (a full
request covers every period with a yellow file and rebuilds bronze, so earlier
requests can only matter where no later one covered the period). Each period's
content is the newest delivery of its file that had arrived when that request
ran, and its load stamp is the request's time. Bronze is then written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.functions import periods as P
from medallion.operators.conform import conform_all
from medallion.operators.requests import last_request_per_period, validate_requests
from medallion.plans.loads import arrange
from medallion.plans.tables import Lakehouse, broadcast_if_small, drop_table, overwrite
from medallion.sources.landing import SOURCE_FILE, yellow_rows

STAMP_SOURCE = "replay_stamp"


def replay_requests(
    spark: SparkSession,
    lake: Lakehouse,
    requests: DataFrame,
    listing: DataFrame,
    first_delivery: Sequence[DataFrame],
    redeliveries: DataFrame | None = None,
    delivered_at: str = "delivered_at",
    layout: str = "as_read",
) -> DataFrame:
    """Build bronze as the valid logged requests leave it; report each covered period.

    Output: period, year, month, last_request_id, mode, delivery ('first' or
    'redelivery'), dat_import and rows in bronze (0 when the file held none).

    The per-period plan has one row per period; it is written once and, after a
    check of its size, broadcast to the landing scans, whose rows are then only
    filtered and projected.
    """
    lake.ensure_database(spark)
    # Written once: the per-period aggregate and the last-full-load subquery below
    # both read it, instead of validating the log twice.
    validated = overwrite(
        spark, validate_requests(requests, listing), lake.qualified("validated_requests"),
        partition_by=(),
    )
    plan = last_request_per_period(validated, listing).select(
        "period",
        "last_request_id",
        "mode",
        F.col("requested_at").cast("timestamp").alias(STAMP_SOURCE),
    )
    if redeliveries is not None:
        arrived = (
            yellow_rows(redeliveries)
            .select(
                P.file_period(SOURCE_FILE).alias("period"),
                F.col(delivered_at).cast("timestamp").alias("delivered"),
            )
            .distinct()
        )
        stamp = F.col(STAMP_SOURCE)
        plan = (
            plan.join(arrived, "period", "left")
            .groupBy("period", "last_request_id", "mode", STAMP_SOURCE)
            .agg(F.max(F.when(F.col("delivered") <= stamp, F.col("delivered"))).alias("chosen_at"))
        )
    else:
        plan = plan.withColumn("chosen_at", F.lit(None).cast("timestamp"))
    # One row per period: written once so the landing scans below and the report
    # read it instead of re-deriving it from the request log.
    plan = overwrite(spark, plan, lake.qualified("replay_plan"), partition_by=())
    plan = broadcast_if_small(plan)
    first_plan = plan.where(F.col("chosen_at").isNull()).select("period", STAMP_SOURCE)
    frames = [
        yellow_rows(df)
        .withColumn("period", P.file_period(SOURCE_FILE))
        .join(first_plan, "period")
        .drop("period")
        for df in first_delivery
    ]
    if redeliveries is not None:
        red_plan = plan.where(F.col("chosen_at").isNotNull()).select(
            "period", STAMP_SOURCE, "chosen_at"
        )
        frames.append(
            yellow_rows(redeliveries)
            .withColumn("period", P.file_period(SOURCE_FILE))
            .join(red_plan, "period")
            .where(F.col(delivered_at).cast("timestamp") == F.col("chosen_at"))
            .drop("period", "chosen_at")
        )
    batch = arrange(conform_all(frames, F.col(STAMP_SOURCE), passthrough=(STAMP_SOURCE,)), layout)
    drop_table(spark, lake.bronze)
    bronze = overwrite(spark, batch, lake.bronze, by_partition=True)
    counts = bronze.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    return (
        plan.select(
            "period",
            P.period_year("period").alias("year"),
            P.period_month("period").alias("month"),
            "last_request_id",
            "mode",
            F.when(F.col("chosen_at").isNotNull(), F.lit("redelivery"))
            .otherwise(F.lit("first"))
            .alias("delivery"),
            F.col(STAMP_SOURCE).alias("dat_import"),
        )
        .join(counts, ["year", "month"], "left")
        .select(
            "period", "year", "month", "last_request_id", "mode", "delivery", "dat_import",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
        .orderBy("period")
    )
