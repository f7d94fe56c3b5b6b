"""Trips under way and estimated fares, against plain versions and fares made up for the test."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from medallion import jobs
from medallion.operators import fares, fleet

START = datetime(2023, 5, 1)


def plain_peaks(trips):
    """Per day on which a trip begins: the most trips under way, and the first moment of that many."""
    trips = [(b, e) for b, e in trips if e > b]
    found = []
    for day in sorted({b.date() for b, _ in trips}):
        midnight = datetime(day.year, day.month, day.day)
        moments = sorted({midnight, *(b for b, _ in trips if b.date() == day)})
        levels = [sum(b <= m < e for b, e in trips) for m in moments]
        found.append((day, max(levels), moments[levels.index(max(levels))]))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_peaks_equal_a_plain_count(spark, seed):
    rng = random.Random(seed)
    hour = timedelta(hours=1)
    # on whole hours, so that trips often begin and end at once and at midnight; some last for days or run backward
    trips = [(b := START + rng.randint(0, 90) * hour, b + rng.choice([-1, 0, 1, 2, 5, 24, 70]) * hour) for _ in range(60)]
    silver = spark.createDataFrame(trips, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp")
    assert sorted(map(tuple, fleet.trips_under_way(silver).collect())) == plain_peaks(trips)


def test_a_day_begins_with_what_earlier_days_left(spark):
    at = [START + timedelta(hours=h) for h in range(60)]
    trips = [(at[20], at[50]), (at[21], at[24]), (at[22], at[26]), (at[40], at[41]), (at[55], at[55])]
    silver = spark.createDataFrame(trips, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp")
    assert [(r.peak_trips, r.peak_at) for r in fleet.trips_under_way(silver).orderBy("day").collect()] == [
        (3, at[22]), (2, at[24]),
    ]


def test_fares_follow_distance_and_rate_code(spark):
    rng = random.Random(5)
    miles = [round(rng.uniform(0, 15), 2) for _ in range(12000)]
    past = [(float(1 + i % 2), d, (3 + 2.5 * d) * (1 + i % 2) * rng.choice([0.95, 1, 1.05])) for i, d in enumerate(miles)]
    past += [(1.0, 2.0, -900.0)] * 9 + [(None, 5000.0, 3.0), (1.0, -1.0, 2.0)]
    names = "ratecodeid double, trip_distance double, fare_amount double"
    table = fares.learn_fares(spark.createDataFrame(past, names))
    asked = [(1.0, 2.0), (2.0, 2.0), (None, 2.0), (7.0, 300.0), (1.0, -3.0), (None, 0.0), (1.0, 2.0)]
    found = fares.estimate_fares(spark.createDataFrame(asked, "ratecodeid double, trip_distance double"), table)
    assert found.columns == ["ratecodeid", "trip_distance", "fare_estimate"]
    got = [(r.ratecodeid, r.trip_distance, r.fare_estimate) for r in found.collect()]
    assert len(got) == len(asked) and all(abs(e) < float("inf") for *_, e in got)
    by = {(c, d): e for c, d, e in got}
    assert by[1.0, 2.0] == pytest.approx(8, abs=1) and by[2.0, 2.0] == pytest.approx(16, abs=2)
    assert 7 < by[None, 2.0] < 18 and by[7.0, 300.0] > 500


def test_nothing_learned_still_gives_a_number(spark):
    none = spark.createDataFrame([], "ratecodeid double, trip_distance double, fare_amount double")
    asked = spark.createDataFrame([(1.0, 2.0)], "ratecodeid double, trip_distance double")
    assert fares.estimate_fares(asked, fares.learn_fares(none)).first().fare_estimate == 0.0


def test_trips_get_their_fares_without_a_shuffle(spark, monkeypatch):
    rows = [(1.0, float(i % 9), 3.0 + i % 9, "2023", f"{1 + i // 300:02d}") for i in range(600)]
    trips = spark.createDataFrame(rows, "ratecodeid double, trip_distance double, fare_amount double, year string, month string")
    for name in ("vendorid", "pulocationid", "dolocationid"):
        trips = trips.withColumn(name, F.lit(1))
    trips = trips.withColumn("tpep_pickup_datetime", F.lit(datetime(2023, 1, 1)))
    monkeypatch.setattr(jobs, "_passing_bronze", lambda *_: trips)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        estimated = jobs.fare_estimate(spark, "")
        text = spark._jvm.PythonSQLUtils.explainString(estimated._jdf.queryExecution(), "simple")
        assert "hashpartitioning" not in text and text.count("BroadcastHashJoin") == 2
        assert estimated.where("fare_estimate = fare_amount").count() == 300
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
