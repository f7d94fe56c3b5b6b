"""Gold figures kept as stored totals.

Sums and counts per period, pickup hour and load stamp add up to every gold average. After
a reload only the totals of the reloaded periods are taken anew, from their partitions of
silver; the metrics are then answered from a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.functions import periods as P
from medallion.functions.time_labels import am_pm, pickup_hour
from medallion.operators.metrics import MAY
from medallion.plans.tables import Lakehouse, overwrite, replace_partitions

COLUMNS = ("year", "month", "num_horas", "num_qtd_corridas", "val_total", "num_passageiros", "dat_import")


def hourly_totals(silver: DataFrame) -> DataFrame:
    """Trips, amount and passengers per period, pickup hour and load stamp."""
    return (
        silver.groupBy("year", "month", pickup_hour().alias("num_horas"), "dat_import")
        .agg(
            F.count(F.lit(1)).alias("num_qtd_corridas"),
            F.sum("total_amount").alias("val_total"),
            F.sum("passenger_count").alias("num_passageiros"),
        )
        .select(*COLUMNS)
    )


def rebuild_totals(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Take all totals from silver and store them."""
    return overwrite(spark, hourly_totals(spark.table(lake.silver)).coalesce(1), lake.totals)


def refresh_totals(spark: SparkSession, lake: Lakehouse, periods: Sequence[str]) -> DataFrame:
    """Take the totals of ``periods`` anew, reading only these periods of silver.

    Their old totals are replaced, so that a rerun counts nothing twice; an hour without
    trips now has no row.
    """
    specs = [{"year": int(p[:4]), "month": int(p[5:7])} for p in P.validate_periods(periods)]
    chosen = " OR ".join(f"(year = {s['year']} AND month = {s['month']})" for s in specs)
    totals = hourly_totals(spark.table(lake.silver).where(chosen)).coalesce(1)
    return replace_partitions(spark, totals, lake.totals, specs)


def monthly_average(totals: DataFrame) -> DataFrame:
    """Mean amount per trip by month and load stamp, from stored totals."""
    return (
        totals.groupBy(F.col("month").alias("des_mes"), "dat_import")
        .agg((F.sum("val_total") / F.sum("num_qtd_corridas")).alias("val_media_total_mes"))
        .select("des_mes", "val_media_total_mes", "dat_import")
        .orderBy("des_mes", "dat_import")
    )


def hourly_passengers(totals: DataFrame, month: int = MAY) -> DataFrame:
    """Mean passengers per trip by pickup hour of a month and load stamp, from stored totals."""
    return (
        totals.where(F.col("month") == month)
        .groupBy("num_horas", "dat_import")
        .agg((F.sum("num_passageiros") / F.sum("num_qtd_corridas")).alias("val_media_passageiros_hora"))
        .select("num_horas", am_pm(F.col("num_horas")).alias("des_am_pm"), "val_media_passageiros_hora", "dat_import")
        .orderBy("num_horas", "dat_import")
    )
