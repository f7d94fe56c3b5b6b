"""Gold metrics over silver.

Every metric is a hash aggregate over a handful of groups (months, hours, parts
of day), so each task ships only its partial aggregates through the shuffle and
the final sort touches a few dozen rows. Averages are per trip and unrounded; a
NaN amount makes its group's mean and sum NaN. Result column names are the gold
layer's published interface.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions import periods as P
from medallion.functions.time_labels import AM, PM, am_pm, daypart, pickup_hour
from medallion.schema import STAMP_COLUMN

MAY = 5

# The two metrics split by load stamp. Views and DataFrames are made from the same text.
MONTHLY_BY_IMPORT_SQL = """
SELECT CAST(month AS INT) AS des_mes, avg(total_amount) AS val_media_total_mes, dat_import
FROM {source}
GROUP BY month, dat_import
ORDER BY des_mes, dat_import
"""
HOURLY_BY_IMPORT_SQL = f"""
SELECT hour(tpep_pickup_datetime) AS num_horas,
       CASE WHEN hour(tpep_pickup_datetime) < 12 THEN '{AM}' ELSE '{PM}' END AS des_am_pm,
       avg(passenger_count) AS val_media_passageiros_hora,
       dat_import
FROM {{source}}
WHERE month = {{month}}
GROUP BY hour(tpep_pickup_datetime), dat_import
ORDER BY num_horas, dat_import
"""


def _month(col: str = "month") -> Column:
    return F.col(col).cast("int")


def monthly_average(silver: DataFrame, by_import: bool = False) -> DataFrame:
    """Mean amount per trip by calendar month (years pooled), ascending by month.

    With ``by_import`` the months are split by load stamp, as the gold view is.
    """
    if by_import:
        return silver.sparkSession.sql(MONTHLY_BY_IMPORT_SQL, source=silver)
    return (
        silver.groupBy(_month().alias("des_mes"))
        .agg(F.avg("total_amount").alias("val_media_total_mes"))
        .orderBy("des_mes")
    )


def hourly_passengers(silver: DataFrame, month: int = MAY, by_import: bool = False) -> DataFrame:
    """Mean passengers per trip by pickup hour within one month of every year.

    The month filter is on the partition column, so only that month's files are
    read. Without ``by_import`` the label comes first, as in the ad hoc report;
    with it, the hour comes first and rows split by load stamp, as in the view.
    """
    if by_import:
        return silver.sparkSession.sql(HOURLY_BY_IMPORT_SQL, source=silver, month=month)
    rows = silver.where(F.col("month") == F.lit(month))
    hour = pickup_hour().alias("num_horas")
    return (
        rows.groupBy(hour)
        .agg(F.avg("passenger_count").alias("val_media_passageiros_hora"))
        .select(
            am_pm(F.col("num_horas")).alias("des_am_pm"), "num_horas", "val_media_passageiros_hora"
        )
        .orderBy("num_horas")
    )


def daypart_demand(silver: DataFrame) -> DataFrame:
    """Trips and revenue by part of day, busiest first, ties by label."""
    return (
        silver.groupBy(daypart(pickup_hour()).alias("des_periodo"))
        .agg(
            F.count(F.lit(1)).alias("num_qtd_corridas"),
            F.sum("total_amount").alias("val_total_periodo"),
        )
        .orderBy(F.desc("num_qtd_corridas"), "des_periodo")
    )


def hourly_passengers_per_year(silver: DataFrame, month: int = MAY) -> DataFrame:
    """Hourly passengers of one month, one series per year instead of pooling."""
    return (
        silver.where(F.col("month") == F.lit(month))
        .groupBy(F.col("year").cast("int").alias("year"), pickup_hour().alias("num_horas"))
        .agg(
            F.count(F.lit(1)).alias("num_qtd_corridas"),
            F.avg("passenger_count").alias("val_media_passageiros_hora"),
        )
        .select(
            "year",
            "num_horas",
            am_pm(F.col("num_horas")).alias("des_am_pm"),
            "num_qtd_corridas",
            "val_media_passageiros_hora",
        )
        .orderBy("year", "num_horas")
    )


def monthly_totals_per_period(silver: DataFrame) -> DataFrame:
    """Trips, revenue and mean amount for each (year, month) separately."""
    return (
        silver.groupBy(*P.period_keys())
        .agg(
            F.count(F.lit(1)).alias("num_qtd_corridas"),
            F.sum("total_amount").alias("val_total_mes"),
            F.avg("total_amount").alias("val_media_total_mes"),
        )
        .orderBy("year", "month")
    )


def hourly_passengers_by_month(silver: DataFrame) -> DataFrame:
    """Trips and mean passengers per pickup hour for every month (years pooled)."""
    return (
        silver.groupBy(_month().alias("des_mes"), pickup_hour().alias("num_horas"))
        .agg(
            F.count(F.lit(1)).alias("num_qtd_corridas"),
            F.avg("passenger_count").alias("val_media_passageiros_hora"),
        )
        .select(
            "des_mes",
            "num_horas",
            am_pm(F.col("num_horas")).alias("des_am_pm"),
            "num_qtd_corridas",
            "val_media_passageiros_hora",
        )
        .orderBy("des_mes", "num_horas")
    )


def daypart_demand_by_month(silver: DataFrame) -> DataFrame:
    """Trips and revenue by part of day within each month (years pooled)."""
    return (
        silver.groupBy(_month().alias("des_mes"), daypart(pickup_hour()).alias("des_periodo"))
        .agg(
            F.count(F.lit(1)).alias("num_qtd_corridas"),
            F.sum("total_amount").alias("val_total_periodo"),
        )
        .orderBy("des_mes", F.desc("num_qtd_corridas"), "des_periodo")
    )


def vendor_monthly_summary(silver: DataFrame) -> DataFrame:
    """Trips and mean amount per month and vendor; NULL vendor is its own group."""
    return (
        silver.groupBy(_month().alias("des_mes"), F.col("vendorid"))
        .agg(
            F.count(F.lit(1)).alias("num_qtd_corridas"),
            F.avg("total_amount").alias("val_media_total_mes"),
        )
        .orderBy("des_mes", F.asc_nulls_first("vendorid"))
    )


def trip_time_labels(silver: DataFrame) -> DataFrame:
    """Each silver trip with its pickup hour, AM/PM half and part of day."""
    hour = pickup_hour()
    return silver.select(
        *silver.columns,
        hour.alias("num_horas"),
        am_pm(hour).alias("des_am_pm"),
        daypart(hour).alias("des_periodo"),
    )


def top_pickup_zones(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zones of each period (ties by lower zone id).

    Counting per (period, zone) is a partial + final aggregate, so the hot zone
    adds one partial row per task, not its trips. The ranking window then runs
    over at most (periods x zones) rows.
    """
    counts = trips.groupBy(
        *P.period_keys(),
        F.col("pulocationid"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("trips"), F.asc_nulls_last("pulocationid"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("year", "month", F.col("rank").cast("int").alias("rank"), "pulocationid", "trips")
        .orderBy("year", "month", "rank")
    )


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p90 and p99 of the amount per month, NaN amounts left out.

    ``percentile_approx`` keeps a mergeable sketch per group, so the shuffle carries
    one sketch per task and month; the rank error is about ``1/accuracy`` (0.001 by
    default, ten times inside a 0.01 tolerance). The sketch grows with accuracy, so a
    tighter setting multiplies what every scan task ships.
    """
    amount = F.col("total_amount")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(amount.isNotNull() & ~F.isnan(amount))
        .groupBy(_month().alias("des_mes"))
        .agg(q.alias("q"))
        .select(
            "des_mes",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
        .orderBy("des_mes")
    )


def approx_zone_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate (HyperLogLog++) and exact distinct pickup/drop-off pairs per period.

    One scan: rows collapse to distinct (period, pair) keys in a partial
    aggregate (at most zones squared per period, however hot a zone is), then
    one more aggregate per period counts them exactly and sketches them. The
    sketch is insensitive to repeats, so feeding it distinct pairs gives the same
    estimate as feeding it every trip.
    """
    pairs = trips.select(
        *P.period_keys(),
        "pulocationid",
        "dolocationid",
    ).distinct()
    return (
        pairs.groupBy("year", "month")
        .agg(
            F.approx_count_distinct(F.struct("pulocationid", "dolocationid"), rsd)
            .cast("bigint")
            .alias("approx_pairs"),
            F.count(F.lit(1)).alias("exact_pairs"),
        )
        .orderBy("year", "month")
    )


# Payment type codes of the trip-record data dictionary, as the landing files use them.
PAYMENT_TYPES = {0: "unknown", 1: "card", 2: "cash", 3: "no charge", 4: "dispute"}


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean tip and share of the month's trips per payment type.

    Months pool years. The share divides by the month's trips with a window over
    the aggregated rows (months x payment types), never over trips.
    """
    label = F.lit("other")
    for code in sorted(PAYMENT_TYPES, reverse=True):
        label = F.when(F.col("payment_type") == code, F.lit(PAYMENT_TYPES[code])).otherwise(label)
    label = F.when(F.col("payment_type").isNull(), F.lit(None)).otherwise(label)
    per_type = trips.groupBy(_month().alias("des_mes"), F.col("payment_type")).agg(
        F.count(F.lit(1)).alias("num_qtd_corridas"),
        F.sum("total_amount").alias("val_total"),
        F.avg("tip_amount").alias("val_media_gorjeta"),
    )
    month = Window.partitionBy("des_mes")
    return (
        per_type.select(
            "des_mes",
            "payment_type",
            label.alias("des_pagamento"),
            "num_qtd_corridas",
            "val_total",
            "val_media_gorjeta",
            (F.col("num_qtd_corridas") / F.sum("num_qtd_corridas").over(month)).alias("share_trips"),
        )
        .orderBy("des_mes", F.asc_nulls_first("payment_type"))
    )
