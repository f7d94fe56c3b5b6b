"""How many trips are under way at one moment: the cabs that the fleet needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trips_under_way(silver: DataFrame) -> DataFrame:
    """For each day on which a trip begins: ``day``, ``peak_trips`` and ``peak_at``.

    A trip is under way from its pickup up to, but not including, its drop-off; one that
    doesn't end after it begins isn't counted. The peak includes trips begun on earlier
    days, and ``peak_at`` is the first moment of the day that reaches it.

    Beginnings and ends are summed per moment before they are shuffled, and days are then
    worked through side by side. What a day takes over from the days before follows from
    one row per day.
    """
    begin, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    moves = F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
        # midnight is a moment of the day even if nothing begins or ends then
        F.struct(F.date_trunc("day", begin).alias("at"), F.lit(0).alias("change"), F.lit(0).alias("begun")),
    )
    moments = (
        silver.where(end > begin)
        .select(F.explode(moves).alias("m"))
        .groupBy("m.at")
        .agg(F.sum("m.change").alias("change"), F.sum("m.begun").alias("begun"))
        .withColumn("day", F.to_date("at"))
    )
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_peak = F.max(F.struct("level", (-F.unix_micros("at")).alias("earliest"), "at"))
    days = (
        moments.withColumn("level", F.sum("change").over(so_far))
        .groupBy("day")
        .agg(first_peak.alias("peak"), F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("taken_over", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
        .where("begun > 0")
        .select("day", (F.col("taken_over") + F.col("peak.level")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
    )
