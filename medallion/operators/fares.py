"""Meter fares estimated from what is known when a ride is booked.

The fare that past trips typically paid, by rate code and distance, is a small table of
medians, which refunds and odd trips hardly move. Distances or rate codes with few past
trips fall back to all rate codes, and then to a straight line through all past fares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_TRIPS = 20
# Distances are grouped by tenths of a mile up to 10 miles, then by steps of 2 percent.
FINE_MILES = 10


def distance_band(miles: str = "trip_distance") -> Column:
    """The band of a distance, as a whole number; negative distances share one."""
    d = F.col(miles)
    coarse = 10 * FINE_MILES + F.floor(F.log(F.greatest(d, F.lit(FINE_MILES)) / FINE_MILES) / 0.02)
    return F.when(d < 0, -1).when(d < FINE_MILES, F.floor(d * 10)).otherwise(coarse).cast("int")


def finite(column: str) -> Column:
    """Neither NULL, NaN nor infinite."""
    return F.col(column).isNotNull() & (F.abs(F.col(column)) < float("inf"))


@dataclass
class FareTable:
    """Typical fares by rate code and band, by band alone, and the line for all others."""

    by_code: DataFrame
    by_band: DataFrame
    base: float
    per_mile: float


def learn_fares(trips: DataFrame) -> FareTable:
    """Learn from all ``trips``, whose fares and distances are finite.

    Medians are approximate sketches merged from the tasks, so no group is ordered as a
    whole, and both tables have at most a few hundred bands for each rate code.
    """
    typical = (F.percentile_approx("fare_amount", 0.5, 1000).alias("fare"), F.count(F.lit(1)).alias("trips"))
    banded = trips.withColumn("band", distance_band())
    enough = F.col("trips") >= LEAST_TRIPS
    # refunds and distances that no ride has would tilt the line
    plain = trips.where("fare_amount > 0 AND trip_distance BETWEEN 0 AND 100")
    line = plain.agg(
        F.regr_intercept("fare_amount", "trip_distance").alias("base"),
        F.regr_slope("fare_amount", "trip_distance").alias("per_mile"),
    ).first()
    return FareTable(
        by_code=banded.where("ratecodeid IS NOT NULL").groupBy("ratecodeid", "band").agg(*typical).where(enough),
        by_band=banded.groupBy("band").agg(*typical).where(enough),
        base=line["base"] or 0.0,
        per_mile=line["per_mile"] or 0.0,
    )


def estimate_fares(trips: DataFrame, fares: FareTable) -> DataFrame:
    """Append ``fare_estimate``, a finite number, to trips with a finite distance."""
    by_code = fares.by_code.select("ratecodeid", "band", F.col("fare").alias("_code_fare"))
    by_band = fares.by_band.select("band", F.col("fare").alias("_band_fare"))
    line = F.lit(fares.base) + F.lit(fares.per_mile) * F.col("trip_distance")
    return (
        trips.withColumn("band", distance_band())
        .join(by_code, ["ratecodeid", "band"], "left")
        .join(by_band, "band", "left")
        .select(*trips.columns, F.coalesce("_code_fare", "_band_fare", line).alias("fare_estimate"))
    )


def median_error(estimated: DataFrame) -> float | None:
    """The median absolute difference between estimate and fare."""
    return estimated.agg(F.percentile_approx(F.abs(F.col("fare_estimate") - F.col("fare_amount")), 0.5, 1000)).first()[0]
