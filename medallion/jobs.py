"""Ready-to-run jobs over a folder of landing tables.

Each job takes a ``SparkSession`` and the folder that holds the landing tables
(``trip_records``, ``trip_records_v2``, ``trip_redeliveries``, ``landing_files``,
``load_requests``, one Parquet dataset each) and returns a DataFrame.

Jobs set the session time zone to UTC, so zone-less landing times keep their
wall-clock hours. Jobs that write do so in a database of their own under the
session's shared checkpoint folder (``spark.checkpoint.dir``), so they never
touch another run's tables. Read-only reports share one set of layers per landing folder and session:
bronze after the full load and the redelivery reload, silver rebuilt from it and
the gold views over silver.
"""

from __future__ import annotations

import logging
import threading
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.functions import periods as P
from medallion.functions.periods import in_periods
from medallion.operators import conform as C
from medallion.operators import drift, fares, fleet, metrics, quality, requests
from medallion.plans import loads, totals
from medallion.plans.compaction import file_layout
from medallion.plans.replay import replay_requests
from medallion.plans.tables import Lakehouse, broadcast_if_small, list_objects, overwrite, partition_summary
from medallion.schema import BRONZE_COLUMNS, OPTIONAL_COLUMNS, SILVER_COLUMNS
from medallion.sources import landing as L

log = logging.getLogger(__name__)

FIRST_DELIVERY = ("trip_records", "trip_records_v2")
REDELIVERY = "trip_redeliveries"
LISTING = "landing_files"
REQUESTS = "load_requests"

# The landing tables interleave rows of every file, so loads rebalance rows by
# period before writing: each bronze file then holds one period, instead of every
# scan task writing a small file into every period.
LANDING_LAYOUT = "rebalance"

# How many data files a period may be stored in for each landing file that it came in.
FILES_PER_LANDING_FILE = 4

# Periods whose corrected files the redelivery reload applies.
REDELIVERED_PERIODS = ("2023-01", "2023-05")
# Periods read by the period-scan job; the repeat is deliberate and loads once.
SCAN_PERIODS = ("2023-05", "2022-05", "2023-05")


def use_utc(spark: SparkSession) -> None:
    """Read landing wall-clock times without a zone shift."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and stream checkpoints.

    ``spark.checkpoint.dir``, or the warehouse folder in a session without that setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder; later plans read it back.

    Used where a plan would otherwise compute the same input twice (a scalar
    subquery and the main query). The folder is ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/lineage")
    return df.checkpoint(eager=True)


def new_lake(spark: SparkSession, tag: str) -> Lakehouse:
    """A fresh database, located in its own folder under the shared work root."""
    key = f"{tag}_{uuid.uuid4().hex[:12]}"
    return Lakehouse(database=f"medallion_{key}", location=f"{work_root(spark)}/medallion/{key}")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landing table of the folder; the session is set to UTC first."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def first_delivery(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [table(spark, data_dir, n) for n in FIRST_DELIVERY]


def redelivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing rows of corrected files."""
    listing = table(spark, data_dir, LISTING)
    return listing.where(L.is_redelivery_path("file_path"))


_layers_lock = threading.Lock()
_layers: dict[tuple[int, str], tuple[object, Lakehouse]] = {}


def landing_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number, bytes and a checksum of names and times of the landing tables' files.

    It changes when files arrive, leave or are replaced; only their listing is read.
    """
    names = (*FIRST_DELIVERY, REDELIVERY, LISTING)
    files = spark.read.format("binaryFile").load([f"{data_dir.rstrip('/')}/{n}.parquet" for n in names])
    stamp = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(stamp)).first())


def build_layers(spark: SparkSession, data_dir: str, lake: Lakehouse) -> Lakehouse:
    """Full load, redelivery reload, silver rebuild and gold views into ``lake``."""
    loads.full_load(spark, lake, first_delivery(spark, data_dir), layout=LANDING_LAYOUT)
    reload_corrected(spark, data_dir, lake)
    loads.silver_rebuild(spark, lake)
    loads.publish_gold_views(spark, lake)
    return lake


def reload_corrected(spark: SparkSession, data_dir: str, lake: Lakehouse) -> DataFrame:
    """Replace the redelivered periods of bronze with their corrected files."""
    return loads.period_reload(
        spark,
        lake,
        [table(spark, data_dir, REDELIVERY)],
        REDELIVERED_PERIODS,
        files=redelivery_files(spark, data_dir),
        layout=LANDING_LAYOUT,
    )


def layers(spark: SparkSession, data_dir: str) -> Lakehouse:
    """The shared layers of a landing folder, built again whenever its files have changed."""
    use_utc(spark)
    key = (id(spark), data_dir.rstrip("/"))
    with _layers_lock:
        state = landing_state(spark, data_dir)
        built, lake = _layers.get(key, (None, None))
        if built == state and all(
            spark.catalog.tableExists(t) for t in (lake.bronze, lake.silver, lake.hourly_view)
        ):
            return lake
        lake = build_layers(spark, data_dir, new_lake(spark, "layers"))
        _layers[key] = (state, lake)
        return lake


def register_layers(spark: SparkSession, data_dir: str, lake: Lakehouse) -> None:
    """Use layers already built in ``lake`` for the reports over ``data_dir``."""
    with _layers_lock:
        _layers[(id(spark), data_dir.rstrip("/"))] = (landing_state(spark, data_dir), lake)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(layers(spark, data_dir).silver).select(*SILVER_COLUMNS)


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(layers(spark, data_dir).bronze).select(*BRONZE_COLUMNS)


def _passing_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that pass the silver rules, with every bronze column."""
    return _bronze(spark, data_dir).where(quality.keep_condition())


# Landing listing and landing rows.


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.inventory(table(spark, data_dir, LISTING))


def landing_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.file_rows(
        table(spark, data_dir, LISTING),
        *first_delivery(spark, data_dir),
        table(spark, data_dir, REDELIVERY),
    )


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.scan_summary(first_delivery(spark, data_dir))


def pending_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.pending_redeliveries(table(spark, data_dir, LISTING))


def period_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    frames = [L.rows_of_periods(df, SCAN_PERIODS) for df in first_delivery(spark, data_dir)]
    return C.conform_all(frames, with_stamp=False)


def bronze_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return C.conform(table(spark, data_dir, "trip_records_v2"), with_stamp=False)


def drift_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both landing layouts conformed to the bronze columns and unioned, without stamp."""
    use_utc(spark)
    return C.conform_all(first_delivery(spark, data_dir), with_stamp=False)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.schema_drift_report(
        spark, {n: table(spark, data_dir, n) for n in FIRST_DELIVERY}
    )


def extra_column_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.extra_column_presence({n: table(spark, data_dir, n) for n in FIRST_DELIVERY})


# Bronze loads.


def bronze_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lake = new_lake(spark, "full")
    return loads.full_load(spark, lake, first_delivery(spark, data_dir), layout=LANDING_LAYOUT)


def bronze_period_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lake = new_lake(spark, "reload")
    loads.full_load(spark, lake, first_delivery(spark, data_dir), layout=LANDING_LAYOUT)
    return reload_corrected(spark, data_dir, lake)


def conform_periods(spark: SparkSession, data_dir: str, name: str) -> list:
    """Distinct (year, month) of one landing table's yellow files."""
    return L.scan_summary([table(spark, data_dir, name)]).select("year", "month").collect()


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three append runs (first layout, second layout, first layout again)."""
    use_utc(spark)
    lake = new_lake(spark, "append")
    first, second = first_delivery(spark, data_dir)
    for batch in (first, second, first):
        loads.append_load(spark, lake, [batch], layout=LANDING_LAYOUT)
    return (
        spark.table(lake.bronze)
        .groupBy("year", "month", "dat_import")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("year", "month", "dat_import")
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after a load without the congestion fee, then one that declares it as a new column."""
    use_utc(spark)
    lake = new_lake(spark, "evolved")
    first, second = first_delivery(spark, data_dir)
    loads.full_load(spark, lake, [first], layout=LANDING_LAYOUT, optional=())
    loads.append_load(spark, lake, [second], layout=LANDING_LAYOUT, new_columns=OPTIONAL_COLUMNS)
    return spark.table(lake.bronze).select(*BRONZE_COLUMNS)


def bronze_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files, rows, data files and bytes per period after a full load.

    Fails if a period is stored in more than FILES_PER_LANDING_FILE times as many files as it came in.
    """
    use_utc(spark)
    lake = new_lake(spark, "layout")
    landing = first_delivery(spark, data_dir)
    loads.full_load(spark, lake, landing, layout=LANDING_LAYOUT)
    came = L.scan_summary(landing).select("year", "month", F.col("files").alias("landing_files"))
    most = FILES_PER_LANDING_FILE * F.col("landing_files")
    too_many = F.raise_error(F.concat_ws(" ", F.lit("too many files in period"), "year", "month", "files"))
    return (
        file_layout(spark.table(lake.bronze))
        .join(came, ["year", "month"])
        .select(
            "year", "month", "landing_files", "rows",
            F.when(F.col("files") > most, too_many.cast("bigint")).otherwise(F.col("files")).alias("files"),
            "bytes",
        )
        .orderBy("year", "month")
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rebuilt from all of bronze, on every call."""
    return loads.silver_rebuild(spark, layers(spark, data_dir))


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lake = new_lake(spark, "silver_refresh")
    loads.full_load(spark, lake, first_delivery(spark, data_dir), layout=LANDING_LAYOUT)
    loads.silver_rebuild(spark, lake)
    reload_corrected(spark, data_dir, lake)
    return loads.silver_refresh_periods(spark, lake, REDELIVERED_PERIODS)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly totals after two months were reloaded and only their totals taken anew."""
    use_utc(spark)
    lake = new_lake(spark, "totals")
    loads.full_load(spark, lake, first_delivery(spark, data_dir), layout=LANDING_LAYOUT)
    loads.silver_rebuild(spark, lake)
    totals.rebuild_totals(spark, lake)
    reload_corrected(spark, data_dir, lake)
    loads.silver_refresh_periods(spark, lake, REDELIVERED_PERIODS)
    return totals.refresh_totals(spark, lake, REDELIVERED_PERIODS)


def gold_publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = layers(spark, data_dir)
    return loads.publish_gold_views(spark, lake)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lake = new_lake(spark, "refresh")
    result = loads.refresh_all(
        spark,
        lake,
        first_delivery(spark, data_dir),
        [table(spark, data_dir, REDELIVERY)],
        REDELIVERED_PERIODS,
        files=redelivery_files(spark, data_dir),
        layout=LANDING_LAYOUT,
    )
    return result.monthly_view.orderBy("des_mes", "dat_import")


def published_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lake = new_lake(spark, "published")
    loads.refresh_all(
        spark,
        lake,
        first_delivery(spark, data_dir),
        [table(spark, data_dir, REDELIVERY)],
        REDELIVERED_PERIODS,
        files=redelivery_files(spark, data_dir),
        layout=LANDING_LAYOUT,
    )
    return list_objects(spark, lake.database)


def layer_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = layers(spark, data_dir)
    return (
        partition_summary(spark, lake.bronze, "bronze")
        .unionByName(partition_summary(spark, lake.silver, "silver"))
        .orderBy("layer", "year", "month")
    )


def bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per period in the current landing content, bronze and silver."""
    lake = layers(spark, data_dir)
    current = [
        L.yellow_rows(df).where(~L.period_in("source_file", REDELIVERED_PERIODS))
        for df in first_delivery(spark, data_dir)
    ] + [L.rows_of_periods(table(spark, data_dir, REDELIVERY), REDELIVERED_PERIODS)]
    landing_counts = L.period_counts(current, "landing_rows")

    def counts(t: str, name: str) -> DataFrame:
        return (
            spark.table(t)
            .groupBy(*P.period_keys())
            .agg(F.count(F.lit(1)).alias(name))
        )

    return (
        landing_counts.join(counts(lake.bronze, "bronze_rows"), ["year", "month"], "left")
        .join(counts(lake.silver, "silver_rows"), ["year", "month"], "left")
        .select(
            "year",
            "month",
            "landing_rows",
            F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"),
            F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
            (F.coalesce("bronze_rows", F.lit(0)) - F.coalesce("silver_rows", F.lit(0))).alias(
                "rejected_rows"
            ),
        )
        .orderBy("year", "month")
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and silver of the redelivered periods before and after their reload.

    The 'before' summary is written to a table before the reload replaces the
    partitions it describes.
    """
    use_utc(spark)
    lake = new_lake(spark, "diff")
    loads.full_load(spark, lake, first_delivery(spark, data_dir), layout=LANDING_LAYOUT)
    before = overwrite(
        spark,
        _period_summary(spark.table(lake.bronze), "before"),
        lake.qualified("redelivery_before"),
        partition_by=(),
    )
    reload_corrected(spark, data_dir, lake)
    after = _period_summary(spark.table(lake.bronze), "after")
    return (
        before.join(after, ["year", "month"], "full")
        .select(
            "year",
            "month",
            "bronze_rows_before",
            "bronze_rows_after",
            "silver_rows_before",
            "silver_rows_after",
            "amount_before",
            "amount_after",
        )
        .orderBy("year", "month")
    )


def _period_summary(bronze: DataFrame, suffix: str) -> DataFrame:
    keep = quality.keep_condition()
    return (
        bronze.where(in_periods(REDELIVERED_PERIODS))
        .groupBy(*P.period_keys())
        .agg(
            F.count(F.lit(1)).alias(f"bronze_rows_{suffix}"),
            F.count(F.when(keep, 1)).alias(f"silver_rows_{suffix}"),
            F.sum(F.when(keep, F.col("total_amount"))).alias(f"amount_{suffix}"),
        )
    )


# Load requests.


def load_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(
        table(spark, data_dir, REQUESTS), table(spark, data_dir, LISTING)
    )


def load_request_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_periods(load_request_validation(spark, data_dir))


def period_last_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last valid request per period; the validated log is materialised once and read
    by both the per-period aggregate and the last-full-load subquery."""
    validated = cut_lineage(spark, load_request_validation(spark, data_dir))
    return requests.last_request_per_period(validated, table(spark, data_dir, LISTING))


def load_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lake = new_lake(spark, "replay")
    return replay_requests(
        spark,
        lake,
        table(spark, data_dir, REQUESTS),
        table(spark, data_dir, LISTING),
        first_delivery(spark, data_dir),
        table(spark, data_dir, REDELIVERY),
        layout=LANDING_LAYOUT,
    )


# Silver rules and data quality.


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_clean(_bronze(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = layers(spark, data_dir)
    return loads.quarantine_rejects(spark, lake)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined bronze rows per period and first failing rule."""
    return quality.rejects_by_reason(_bronze(spark, data_dir))


def quality_report_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_bronze(spark, data_dir)).orderBy("year", "month")


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_groups(silver_clean(spark, data_dir))


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_period(silver_clean(spark, data_dir)).orderBy("year", "month")


def trips_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trips_in_month(silver_clean(spark, data_dir), metrics.MAY)


def trip_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.trip_time_labels(silver_clean(spark, data_dir))


# Gold metrics.


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_average(_silver(spark, data_dir))


def monthly_average_by_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_average(_silver(spark, data_dir), by_import=True)


def hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_passengers(_silver(spark, data_dir))


def hourly_passengers_by_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_passengers(_silver(spark, data_dir), by_import=True)


def daypart_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daypart_demand(_silver(spark, data_dir))


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = layers(spark, data_dir)
    return loads.preview(spark, lake.hourly_view, 20)


def hourly_passengers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_passengers_per_year(_silver(spark, data_dir))


def monthly_totals_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_totals_per_period(_silver(spark, data_dir))


def hourly_passengers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_passengers_by_month(_silver(spark, data_dir))


def daypart_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daypart_demand_by_month(_silver(spark, data_dir))


def vendor_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.vendor_monthly_summary(_silver(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_pickup_zones(_passing_bronze(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_amount_quantiles(_silver(spark, data_dir))


def approx_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_zone_pairs(_passing_bronze(spark, data_dir))


def amount_parts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver-passing bronze trips whose total is not the sum of their charges, per period."""
    return quality.amount_parts_check(_passing_bronze(spark, data_dir))


def trip_distance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, negative and absurd distances and backward or over-long trips per period."""
    return quality.trip_distance_anomalies(_passing_bronze(spark, data_dir))


def flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw store-and-forward flag values in bronze and how they normalise."""
    return quality.flag_values(_bronze(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tips by payment type within each month."""
    return metrics.payment_mix_by_month(_passing_bronze(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at one moment of each day, and when."""
    return fleet.trips_under_way(_silver(spark, data_dir)).orderBy("day")


def _stored_fares(spark: SparkSession, learned: fares.FareTable) -> fares.FareTable:
    """The fares worked out once; small tables of them go to the trips, which then needn't be shuffled."""
    by_code, by_band = (broadcast_if_small(cut_lineage(spark, t)) for t in (learned.by_code, learned.by_band))
    return replace(learned, by_code=by_code, by_band=by_band)


def fare_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of the latest month, estimated from those of all earlier months; logs the accuracy."""
    rows = _passing_bronze(spark, data_dir).where(fares.finite("fare_amount") & fares.finite("trip_distance"))
    period = F.concat("year", "month")
    latest = rows.agg(F.max(period)).first()[0] or ""
    past, held_out = rows.where(period < latest), rows.where(period == latest)
    estimated = fares.estimate_fares(held_out, _stored_fares(spark, fares.learn_fares(past)))
    usual = past.agg(F.percentile_approx("fare_amount", 0.5, 1000)).first()[0]
    log.info(
        "median error of the fare estimates: %s; of always guessing the median fare: %s",
        fares.median_error(estimated),
        fares.median_error(held_out.withColumn("fare_estimate", F.lit(usual).cast("double"))),
    )
    return estimated.select(
        *P.period_keys(), "vendorid", "tpep_pickup_datetime", "pulocationid", "dolocationid",
        "trip_distance", "fare_amount", "fare_estimate",
    )


# DuckDB SQL over the landing tables that states the result of the jobs above
# directly, without the library; tests compare the two.

_YELLOW = r"regexp_matches(source_file, '(^|/)yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')"
_PERIOD = r"regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})\.parquet$', 1)"
_TRIP_COLUMNS = """
    CAST(vendorid AS BIGINT) AS vendorid,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
    CAST(passenger_count AS DOUBLE) AS passenger_count,
    CAST(pulocationid AS BIGINT) AS pulocationid,
    CAST(dolocationid AS BIGINT) AS dolocationid,
    CAST(total_amount AS DOUBLE) AS total_amount,
    CAST(payment_type AS INTEGER) AS payment_type,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, CAST(airport_fee AS DOUBLE) AS airport_fee"""

# First-delivery yellow rows, and bronze after the redelivery reload.
CURRENT_BRONZE_SQL = f"""
first_rows AS (
    SELECT {_PERIOD} AS period, {_TRIP_COLUMNS} FROM trip_records WHERE {_YELLOW}
    UNION ALL
    SELECT {_PERIOD} AS period, {_TRIP_COLUMNS} FROM trip_records_v2 WHERE {_YELLOW}
),
redelivered_rows AS (
    SELECT {_PERIOD} AS period, {_TRIP_COLUMNS} FROM trip_redeliveries WHERE {_YELLOW}
),
bronze AS (
    SELECT *, left(period, 4) AS year, right(period, 2) AS month FROM first_rows
    WHERE period NOT IN ('2023-01', '2023-05')
    UNION ALL
    SELECT *, left(period, 4) AS year, right(period, 2) AS month FROM redelivered_rows
    WHERE period IN ('2023-01', '2023-05')
),
passing AS (
    SELECT * FROM bronze
    WHERE total_amount IS NOT NULL AND trunc(passenger_count) > 0
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
),
silver AS (
    SELECT vendorid, CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, total_amount,
           tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month
    FROM passing
)"""

_HOUR = "CAST(hour(tpep_pickup_datetime) AS INTEGER)"
_DAYPART = f"""CASE WHEN {_HOUR} BETWEEN 0 AND 5 THEN 'Madrugada'
         WHEN {_HOUR} BETWEEN 6 AND 11 THEN 'Manhã'
         WHEN {_HOUR} BETWEEN 12 AND 17 THEN 'Tarde' ELSE 'Noite' END"""
_AM_PM = f"CASE WHEN {_HOUR} < 12 THEN 'AM' ELSE 'PM' END"

MONTHLY_AVERAGE_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT month AS des_mes, avg(total_amount) AS val_media_total_mes
FROM silver GROUP BY month ORDER BY des_mes"""

HOURLY_PASSENGERS_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT {_AM_PM} AS des_am_pm, {_HOUR} AS num_horas,
       avg(passenger_count) AS val_media_passageiros_hora
FROM silver WHERE month = 5 GROUP BY 1, 2 ORDER BY num_horas"""

DAYPART_DEMAND_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT {_DAYPART} AS des_periodo, count(*) AS num_qtd_corridas,
       sum(total_amount) AS val_total_periodo
FROM silver GROUP BY 1 ORDER BY num_qtd_corridas DESC, des_periodo"""

HOURLY_PASSENGERS_PER_YEAR_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT year, {_HOUR} AS num_horas, {_AM_PM} AS des_am_pm, count(*) AS num_qtd_corridas,
       avg(passenger_count) AS val_media_passageiros_hora
FROM silver WHERE month = 5 GROUP BY 1, 2, 3 ORDER BY year, num_horas"""

MONTHLY_TOTALS_PER_PERIOD_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT year, month, count(*) AS num_qtd_corridas, sum(total_amount) AS val_total_mes,
       avg(total_amount) AS val_media_total_mes
FROM silver GROUP BY 1, 2 ORDER BY year, month"""

HOURLY_PASSENGERS_BY_MONTH_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT month AS des_mes, {_HOUR} AS num_horas, {_AM_PM} AS des_am_pm,
       count(*) AS num_qtd_corridas, avg(passenger_count) AS val_media_passageiros_hora
FROM silver GROUP BY 1, 2, 3 ORDER BY des_mes, num_horas"""

DAYPART_DEMAND_BY_MONTH_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT month AS des_mes, {_DAYPART} AS des_periodo, count(*) AS num_qtd_corridas,
       sum(total_amount) AS val_total_periodo
FROM silver GROUP BY 1, 2 ORDER BY des_mes, num_qtd_corridas DESC, des_periodo"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT month AS des_mes, vendorid, count(*) AS num_qtd_corridas,
       avg(total_amount) AS val_media_total_mes
FROM silver GROUP BY 1, 2 ORDER BY des_mes, vendorid NULLS FIRST"""

TOP_PICKUP_ZONES_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
counts AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, pulocationid,
           count(*) AS trips
    FROM passing GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                      ORDER BY trips DESC, pulocationid NULLS LAST) AS INTEGER) AS rank
    FROM counts
)
SELECT year, month, rank, pulocationid, trips FROM ranked WHERE rank <= 10
ORDER BY year, month, rank"""

OUT_OF_PERIOD_TRIPS_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
bounded AS (
    SELECT *, make_timestamp(year, month, 1, 0, 0, 0) AS start_ts,
           make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS end_ts
    FROM silver
)
SELECT year, month,
       count(*) FILTER (WHERE tpep_pickup_datetime >= start_ts AND tpep_pickup_datetime < end_ts)
           AS in_period,
       count(*) FILTER (WHERE tpep_pickup_datetime < start_ts) AS before_period,
       count(*) FILTER (WHERE tpep_pickup_datetime >= end_ts) AS after_period,
       count(*) FILTER (WHERE tpep_pickup_datetime < start_ts - INTERVAL 31 DAY
                           OR tpep_pickup_datetime > end_ts + INTERVAL 31 DAY) AS far_rows
FROM bounded GROUP BY 1, 2 ORDER BY year, month"""

QUALITY_REPORT_BY_PERIOD_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
flagged AS (
    SELECT *, (total_amount IS NOT NULL AND trunc(passenger_count) > 0
               AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL) AS keep
    FROM bronze
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       count(*) AS bronze_rows,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_total,
       count(*) FILTER (WHERE passenger_count IS NULL OR trunc(passenger_count) <= 0)
           AS bad_passengers,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff,
       count(*) FILTER (WHERE keep) AS silver_rows,
       count(*) FILTER (WHERE keep AND total_amount < 0) AS negative_amount,
       count(*) FILTER (WHERE keep AND total_amount = 0) AS zero_amount,
       count(*) FILTER (WHERE keep AND isnan(total_amount)) AS nan_amount,
       count(*) FILTER (WHERE keep AND tpep_dropoff_datetime < tpep_pickup_datetime) AS backward,
       count(*) FILTER (WHERE keep AND (year(tpep_pickup_datetime) <> CAST(year AS INTEGER)
                                     OR month(tpep_pickup_datetime) <> CAST(month AS INTEGER)))
           AS outside_period
FROM flagged GROUP BY 1, 2 ORDER BY year, month"""

BRONZE_RECONCILIATION_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       count(*) AS landing_rows, count(*) AS bronze_rows,
       count(*) FILTER (WHERE total_amount IS NOT NULL AND trunc(passenger_count) > 0
                         AND tpep_pickup_datetime IS NOT NULL
                         AND tpep_dropoff_datetime IS NOT NULL) AS silver_rows,
       count(*) - count(*) FILTER (WHERE total_amount IS NOT NULL AND trunc(passenger_count) > 0
                                    AND tpep_pickup_datetime IS NOT NULL
                                    AND tpep_dropoff_datetime IS NOT NULL) AS rejected_rows
FROM bronze GROUP BY 1, 2 ORDER BY year, month"""

REDELIVERY_DIFF_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
tagged AS (
    SELECT 'before' AS side, * FROM first_rows WHERE period IN ('2023-01', '2023-05')
    UNION ALL
    SELECT 'after' AS side, * FROM redelivered_rows WHERE period IN ('2023-01', '2023-05')
),
summary AS (
    SELECT side, CAST(left(period, 4) AS INTEGER) AS year, CAST(right(period, 2) AS INTEGER) AS month,
           count(*) AS bronze_rows,
           count(*) FILTER (WHERE total_amount IS NOT NULL AND trunc(passenger_count) > 0
                             AND tpep_pickup_datetime IS NOT NULL
                             AND tpep_dropoff_datetime IS NOT NULL) AS silver_rows,
           sum(total_amount) FILTER (WHERE total_amount IS NOT NULL AND trunc(passenger_count) > 0
                                      AND tpep_pickup_datetime IS NOT NULL
                                      AND tpep_dropoff_datetime IS NOT NULL) AS amount
    FROM tagged GROUP BY 1, 2, 3
)
SELECT b.year, b.month, b.bronze_rows AS bronze_rows_before, a.bronze_rows AS bronze_rows_after,
       b.silver_rows AS silver_rows_before, a.silver_rows AS silver_rows_after,
       b.amount AS amount_before, a.amount AS amount_after
FROM (SELECT * FROM summary WHERE side = 'before') b
FULL JOIN (SELECT * FROM summary WHERE side = 'after') a USING (year, month)
ORDER BY year, month"""

LANDING_SCAN_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
files AS (
    SELECT {_PERIOD} AS period, source_file FROM trip_records WHERE {_YELLOW}
    UNION ALL
    SELECT {_PERIOD} AS period, source_file FROM trip_records_v2 WHERE {_YELLOW}
)
SELECT left(period, 4) AS year, right(period, 2) AS month,
       count(DISTINCT source_file) AS files, count(*) AS rows
FROM files GROUP BY 1, 2 ORDER BY year, month"""

LANDING_FILE_INVENTORY_SQL = r"""
WITH named AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, byte_size, modified_at
    FROM landing_files
), classified AS (
    SELECT *, regexp_matches(file_name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
                  AS is_yellow
    FROM named
)
SELECT file_path, file_name, is_yellow,
       CASE WHEN is_yellow THEN substr(file_name, 17, 7) END AS period,
       CASE WHEN is_yellow THEN substr(file_name, 17, 4) END AS year,
       CASE WHEN is_yellow THEN substr(file_name, 22, 2) END AS month,
       coalesce(split_part(file_path, '/', -2) = 'redelivery'
                AND length(file_path) > length(file_name), false) AS is_redelivery,
       byte_size, modified_at
FROM classified"""

LANDING_FILE_ROWS_SQL = r"""
WITH yellow AS (
    SELECT file_path, substr(regexp_extract(file_path, '[^/]*$'), 17, 7) AS period
    FROM landing_files
    WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'),
                         '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
), landed AS (
    SELECT source_file FROM trip_records
    UNION ALL SELECT source_file FROM trip_records_v2
    UNION ALL SELECT source_file FROM trip_redeliveries
)
SELECT y.file_path, y.period, count(l.source_file) AS rows
FROM yellow y LEFT JOIN landed l ON l.source_file = y.file_path
GROUP BY 1, 2"""

PENDING_REDELIVERIES_SQL = r"""
WITH yellow AS (
    SELECT substr(regexp_extract(file_path, '[^/]*$'), 17, 7) AS period,
           coalesce(split_part(file_path, '/', -2) = 'redelivery', false) AS red, modified_at
    FROM landing_files
    WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'),
                         '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
)
SELECT period, count(*) FILTER (WHERE NOT red) AS first_files,
       count(*) FILTER (WHERE red) AS redelivered_files,
       max(modified_at) FILTER (WHERE NOT red) AS last_first_modified,
       max(modified_at) FILTER (WHERE red) AS last_redelivery_modified
FROM yellow GROUP BY period HAVING count(*) FILTER (WHERE red) > 0"""

EXTRA_COLUMN_PRESENCE_SQL = f"""
WITH rows AS (
    SELECT {_PERIOD} AS period, NULL::DOUBLE AS cbd_congestion_fee FROM trip_records WHERE {_YELLOW}
    UNION ALL
    SELECT {_PERIOD} AS period, cbd_congestion_fee FROM trip_records_v2 WHERE {_YELLOW}
)
SELECT 'cbd_congestion_fee' AS column_name, left(period, 4) AS year, right(period, 2) AS month,
       count(*) AS rows, count(cbd_congestion_fee) AS non_null
FROM rows GROUP BY 2, 3 ORDER BY year, month"""

# Request validation over the log: first-seen distinct periods, then the checks in order.
_VALIDATION_CTES = r"""
reqs AS (
    SELECT DISTINCT ON (request_id) request_id, CAST(requested_at AS TIMESTAMP) AS requested_at,
           mode AS raw_mode, periods AS raw
    FROM load_requests
), normal AS (
    SELECT *, CASE WHEN raw_mode IS NULL THEN 'full'
                   WHEN lower(regexp_replace(raw_mode, '^\s+|\s+$', '', 'g'))
                        IN ('full', 'incremental')
                   THEN lower(regexp_replace(raw_mode, '^\s+|\s+$', '', 'g')) END AS mode
    FROM reqs
), yellow AS (
    SELECT DISTINCT substr(regexp_extract(file_path, '[^/]*$'), 17, 7) AS period
    FROM landing_files
    WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'),
                         '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
), missing AS (
    SELECT u.request_id, bool_or(y.period IS NULL) AS missing
    FROM (SELECT request_id, unnest(raw) AS p FROM normal) u
    LEFT JOIN yellow y ON y.period = u.p
    GROUP BY u.request_id
), checked AS (
    SELECT n.*,
        n.raw IS NULL OR len(n.raw) = 0 AS no_periods,
        coalesce(len(list_filter(n.raw, lambda x: x IS NULL
                 OR NOT regexp_matches(x, '^[0-9]{4}-(0[1-9]|1[0-2])$'))) > 0, false) AS malformed,
        coalesce(m.missing, false) AS missing
    FROM normal n LEFT JOIN missing m USING (request_id)
), judged AS (
    SELECT *, CASE WHEN mode IS NULL THEN 'unknown mode'
                   WHEN mode = 'incremental' AND no_periods THEN 'no periods'
                   WHEN mode = 'incremental' AND malformed THEN 'malformed period'
                   WHEN mode = 'incremental' AND missing THEN 'missing file' END AS error
    FROM checked
), validated AS (
    SELECT request_id, requested_at, mode,
           CASE WHEN mode = 'incremental' AND error IS NULL
                THEN list_filter(raw, lambda x, i: list_position(raw, x) = i) END AS periods,
           error IS NULL AS is_valid, error
    FROM judged
)"""

LOAD_REQUEST_VALIDATION_SQL = f"""
WITH {_VALIDATION_CTES}
SELECT * FROM validated"""

LOAD_REQUEST_PERIODS_SQL = f"""
WITH {_VALIDATION_CTES}
SELECT request_id, requested_at, period, left(period, 4) AS year, right(period, 2) AS month
FROM (SELECT request_id, requested_at, unnest(periods) AS period FROM validated
      WHERE is_valid AND mode = 'incremental')"""

PERIOD_LAST_REQUEST_SQL = f"""
WITH {_VALIDATION_CTES},
covered AS (
    SELECT request_id, requested_at, mode, unnest(periods) AS period
    FROM validated WHERE is_valid AND mode = 'incremental'
    UNION ALL
    SELECT v.request_id, v.requested_at, v.mode, y.period
    FROM validated v, yellow y WHERE v.is_valid AND v.mode = 'full'
)
SELECT period, max(request_id) AS last_request_id,
       arg_max(requested_at, request_id) AS requested_at, arg_max(mode, request_id) AS mode
FROM covered GROUP BY period"""

# NaN is tested on the text of the value: DuckDB folds isnan() to false here from
# Parquet statistics that leave NaN out.
AMOUNT_PARTS_CHECK_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
gaps AS (
    SELECT year, month, lower(CAST(total_amount AS VARCHAR)) LIKE '%nan' AS nan_total,
           abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0)
               + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
               + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
               + coalesce(airport_fee, 0))) AS gap
    FROM passing
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS trips,
       count(*) FILTER (WHERE NOT nan_total AND round(gap, 2) > 0.01) AS parts_mismatch,
       count(*) FILTER (WHERE nan_total) AS nan_total,
       max(gap) FILTER (WHERE NOT nan_total AND round(gap, 2) > 0.01) AS max_gap
FROM gaps GROUP BY 1, 2 ORDER BY year, month"""

PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
per_type AS (
    SELECT CAST(month AS INTEGER) AS des_mes, payment_type, count(*) AS num_qtd_corridas,
           sum(total_amount) AS val_total, avg(tip_amount) AS val_media_gorjeta
    FROM passing GROUP BY 1, 2
)
SELECT des_mes, payment_type,
       CASE payment_type WHEN 0 THEN 'unknown' WHEN 1 THEN 'card' WHEN 2 THEN 'cash'
            WHEN 3 THEN 'no charge' WHEN 4 THEN 'dispute'
            ELSE CASE WHEN payment_type IS NOT NULL THEN 'other' END END AS des_pagamento,
       num_qtd_corridas, val_total, val_media_gorjeta,
       num_qtd_corridas / sum(num_qtd_corridas) OVER (PARTITION BY des_mes) AS share_trips
FROM per_type ORDER BY des_mes, payment_type NULLS FIRST"""

# Row-level landing SQL: every bronze column but the load stamp, per landing table.
_BRONZE_COLUMNS_SQL = """
    CAST(vendorid AS BIGINT) AS vendorid,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
    CAST(passenger_count AS DOUBLE) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    CAST(ratecodeid AS DOUBLE) AS ratecodeid,
    CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
    CAST(pulocationid AS BIGINT) AS pulocationid,
    CAST(dolocationid AS BIGINT) AS dolocationid,
    CAST(payment_type AS INTEGER) AS payment_type,
    CAST(fare_amount AS DOUBLE) AS fare_amount,
    CAST(extra AS DOUBLE) AS extra,
    CAST(mta_tax AS DOUBLE) AS mta_tax,
    CAST(tip_amount AS DOUBLE) AS tip_amount,
    CAST(tolls_amount AS DOUBLE) AS tolls_amount,
    CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
    CAST(total_amount AS DOUBLE) AS total_amount,
    CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
    CAST(airport_fee AS DOUBLE) AS airport_fee"""

_BRONZE_ROWS_CTES = f"""
layout_1 AS (
    SELECT {_BRONZE_COLUMNS_SQL}, CAST(NULL AS DOUBLE) AS cbd_congestion_fee,
           {_PERIOD} AS period
    FROM trip_records WHERE {_YELLOW}
),
layout_2 AS (
    SELECT {_BRONZE_COLUMNS_SQL}, CAST(cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee,
           {_PERIOD} AS period
    FROM trip_records_v2 WHERE {_YELLOW}
),
redelivered AS (
    SELECT {_BRONZE_COLUMNS_SQL}, CAST(NULL AS DOUBLE) AS cbd_congestion_fee,
           {_PERIOD} AS period
    FROM trip_redeliveries WHERE {_YELLOW}
),
first_bronze AS (
    SELECT * EXCLUDE (period), left(period, 4) AS year, right(period, 2) AS month, period
    FROM (SELECT * FROM layout_1 UNION ALL SELECT * FROM layout_2)
),
current_bronze AS (
    SELECT * FROM first_bronze WHERE period NOT IN ('2023-01', '2023-05')
    UNION ALL
    SELECT * EXCLUDE (period), left(period, 4) AS year, right(period, 2) AS month, period
    FROM redelivered WHERE period IN ('2023-01', '2023-05')
),
current_silver AS (
    SELECT vendorid, CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, total_amount,
           tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
           CASE WHEN period IN ('2023-01', '2023-05') THEN 'reload' ELSE 'full' END AS load
    FROM current_bronze
    WHERE total_amount IS NOT NULL AND trunc(passenger_count) > 0
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
)"""

# The second layout conformed: no load stamp, so this is the whole result.
BRONZE_CONFORM_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT * EXCLUDE (period) FROM first_bronze
WHERE period IN (SELECT period FROM layout_2)"""

# First-delivery rows of the requested periods, conformed, without load stamp.
PERIOD_SCAN_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT * EXCLUDE (period) FROM first_bronze WHERE period IN ('2023-05', '2022-05')"""

# Both layouts' yellow rows conformed and unioned: the full load without its stamp.
DRIFT_UNION_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT * EXCLUDE (period) FROM first_bronze"""

# Bronze after the full load, all columns but dat_import.
FULL_LOAD_ROWS_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT * EXCLUDE (period) FROM first_bronze"""

# Bronze after the redelivery reload, all columns but dat_import.
RELOADED_BRONZE_ROWS_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT * EXCLUDE (period) FROM current_bronze"""

# Silver over the reloaded bronze, with the load each row came from instead of its stamp.
SILVER_ROWS_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT * FROM current_silver"""

# Quarantined bronze rows with their first failing rule, without load stamp.
SILVER_REJECT_ROWS_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
       year, month,
       CASE WHEN total_amount IS NULL THEN 'null_total_amount'
            WHEN passenger_count IS NULL OR trunc(passenger_count) <= 0
                THEN 'passenger_count_not_positive'
            WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
            WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
            WHEN year IS NULL OR month IS NULL THEN 'null_period' END AS reason
FROM current_bronze
WHERE NOT coalesce(total_amount IS NOT NULL AND trunc(passenger_count) > 0
                   AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL,
                   false)"""

# Gold view rows with the load (full or reload) in place of the stamp.
MONTHLY_AVERAGE_BY_LOAD_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT month AS des_mes, avg(total_amount) AS val_media_total_mes, load
FROM current_silver GROUP BY month, load"""

HOURLY_PASSENGERS_BY_LOAD_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS num_horas,
       CASE WHEN hour(tpep_pickup_datetime) < 12 THEN 'AM' ELSE 'PM' END AS des_am_pm,
       avg(passenger_count) AS val_media_passageiros_hora, load
FROM current_silver WHERE month = 5 GROUP BY 1, 2, load"""

# Silver rows stored more than once, with the load in place of the stamp.
DUPLICATE_GROUPS_BY_LOAD_SQL = f"""
WITH {_BRONZE_ROWS_CTES}
SELECT *, count(*) AS copies FROM current_silver GROUP BY ALL HAVING count(*) > 1"""

TRIP_DISTANCE_ANOMALIES_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
timed AS (
    SELECT *, epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS seconds FROM passing
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
       count(*) FILTER (WHERE trip_distance > 500) AS absurd_distance,
       count(*) FILTER (WHERE seconds < 0) AS backward,
       count(*) FILTER (WHERE seconds > 86400) AS long_duration,
       max(trip_distance) AS max_distance
FROM timed GROUP BY 1, 2 ORDER BY year, month"""

FLAG_VALUES_SQL = f"""
WITH {CURRENT_BRONZE_SQL}
SELECT store_and_fwd_flag, upper(trim(store_and_fwd_flag)) AS normalised,
       coalesce(upper(trim(store_and_fwd_flag)) IN ('Y', 'N'), false) AS is_valid,
       count(*) AS rows
FROM bronze GROUP BY store_and_fwd_flag ORDER BY store_and_fwd_flag NULLS FIRST"""

REJECTS_BY_REASON_SQL = f"""
WITH {_BRONZE_ROWS_CTES},
reasons AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
           CASE WHEN total_amount IS NULL THEN 'null_total_amount'
                WHEN passenger_count IS NULL OR trunc(passenger_count) <= 0
                    THEN 'passenger_count_not_positive'
                WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
                WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
                WHEN year IS NULL OR month IS NULL THEN 'null_period' END AS reason
    FROM current_bronze
)
SELECT year, month, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY year, month, reason"""

# Counts begun less ended trips at every moment, over all days at once.
TRIPS_UNDER_WAY_SQL = f"""
WITH {CURRENT_BRONZE_SQL},
trips AS (
    SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM silver
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
moments AS (
    SELECT moment, sum(n) AS n FROM (
        SELECT b AS moment, 1 AS n FROM trips UNION ALL SELECT e, -1 FROM trips
        UNION ALL SELECT DISTINCT CAST(CAST(b AS DATE) AS TIMESTAMP), 0 FROM trips
    ) GROUP BY moment
),
levels AS (SELECT moment, CAST(moment AS DATE) AS day, sum(n) OVER (ORDER BY moment) AS level FROM moments),
peaks AS (SELECT day, max(level) AS peak FROM levels GROUP BY day)
SELECT peaks.day, CAST(peak AS BIGINT) AS peak_trips, min(moment) AS peak_at
FROM peaks JOIN levels ON levels.day = peaks.day AND level = peak
WHERE peaks.day IN (SELECT CAST(b AS DATE) FROM trips)
GROUP BY ALL ORDER BY peaks.day"""
