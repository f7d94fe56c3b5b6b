"""Structured Streaming versions of the loads and metrics.

- ``start_bronze_stream``: landing files arriving in folders are conformed and
  appended to a bronze folder partitioned by period. The file sink's commit log
  and the query checkpoint make the load exactly-once across stops and restarts.
- ``start_silver_stream``: bronze, read back as a file stream, passes the silver
  rules row by row and is appended to a silver folder.
- ``start_aggregate_stream``: a running aggregate over silver in complete mode,
  each micro-batch replacing a small result table. No watermark is set, so no row
  is ever dropped for being late; the state holds one row per group (months,
  parts of day, hour windows), which stays small however many trips arrive.

Streams use ``trigger(availableNow=True)`` by default: they process what has
arrived, in bounded micro-batches, and stop, which suits scheduled refreshes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from medallion.functions.time_labels import daypart, pickup_hour
from medallion.operators.conform import conform_all
from medallion.operators.quality import silver_clean
from medallion.plans.tables import OPEN_FILES, OPEN_FILES_KEY
from medallion.schema import BRONZE_SCHEMA, PARTITION_COLUMNS, SILVER_SCHEMA
from medallion.sources.landing import with_source_file


def landing_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files of one landing layout as a stream of landing rows.

    ``schema`` is the layout's file schema; without it, the schema of the files
    already in the folder is used (a stream needs a fixed schema, so one folder
    holds one layout). Rows get ``source_file`` from the data or the file's path.
    """
    if schema is None:
        schema = spark.read.parquet(directory).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_source_file(reader.parquet(directory))


def layer_stream(
    spark: SparkSession, path: str, schema: StructType, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A layer folder written by a streaming file sink, read as a stream of its rows.

    The source follows the sink's commit log, so only committed files are read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a layer folder, keeping the declared partition types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _trigger(writer, available_now: bool, interval: str):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def _start(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool,
    name: str | None,
    interval: str = "1 minute",
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    # the file sink looks this up in the session with every micro-batch, so it stays set
    df.sparkSession.conf.set(OPEN_FILES_KEY, OPEN_FILES)
    return _trigger(writer, available_now, interval).start()


def start_bronze_stream(
    landing: Sequence[DataFrame],
    bronze_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    unknown_extras: str = "fail",
    name: str | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Conform landing streams of every layout and append them to bronze.

    ``dat_import`` is the micro-batch's time, truncated to seconds. Without
    ``available_now`` the stream keeps running, one micro-batch per ``interval``.
    """
    bronze = conform_all(landing, None, unknown_extras=unknown_extras)
    return _start(bronze, bronze_path, checkpoint, available_now, name, interval)


def start_silver_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Apply the silver rules to bronze rows as they are committed; append to silver."""
    bronze = layer_stream(
        spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    return _start(silver_clean(bronze), silver_path, checkpoint, available_now, name, interval)


def running_monthly_average(silver: DataFrame) -> DataFrame:
    """Monthly mean amount per trip, years pooled."""
    return silver.groupBy(F.col("month").cast("int").alias("des_mes")).agg(
        F.avg("total_amount").alias("val_media_total_mes")
    )


def running_daypart_demand(silver: DataFrame) -> DataFrame:
    """Trips and revenue by part of day."""
    return silver.groupBy(daypart(pickup_hour()).alias("des_periodo")).agg(
        F.count(F.lit(1)).alias("num_qtd_corridas"),
        F.sum("total_amount").alias("val_total_periodo"),
    )


def hourly_windows(silver: DataFrame) -> DataFrame:
    """Trips, passengers and revenue per one-hour tumbling window of pickup time."""
    return (
        silver.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
            F.sum("total_amount").alias("revenue"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "trips",
            "passengers",
            "revenue",
        )
    )


def start_aggregate_stream(
    spark: SparkSession,
    silver_path: str,
    aggregate: Callable[[DataFrame], DataFrame],
    result_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep ``aggregate`` over silver up to date in ``result_path``.

    Complete mode: each micro-batch writes the whole (small) aggregate, replacing
    the previous result, so a batch retried after a failure rewrites the same rows.
    """
    silver = layer_stream(
        spark, silver_path, SILVER_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )

    def replace_result(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        aggregate(silver)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_result)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()
