from datetime import datetime

import pytest

from medallion.operators import metrics
from medallion.operators.conform import conform
from medallion.operators.quality import keep_condition, silver_clean
from tests.conftest import EDGE_TRIPS, landing_rows

FIRST = datetime(2024, 2, 1)
SECOND = datetime(2024, 2, 2)


@pytest.fixture
def silver(spark):
    recent = [t for t in EDGE_TRIPS if not t[0].startswith("2022")]
    older = [t for t in EDGE_TRIPS if t[0].startswith("2022")]
    bronze = conform(landing_rows(spark, recent), FIRST).unionByName(
        conform(landing_rows(spark, older), SECOND)
    )
    return silver_clean(bronze)


def test_monthly_average(silver):
    rows = [tuple(r) for r in metrics.monthly_average(silver).collect()]
    assert rows == [(1, 8.0), (5, 30.0)]


def test_monthly_average_by_import(silver):
    rows = [tuple(r) for r in metrics.monthly_average(silver, by_import=True).collect()]
    assert rows == [(1, 8.0, FIRST), (5, 17.5, FIRST), (5, 55.0, SECOND)]


def test_hourly_passengers(silver):
    out = metrics.hourly_passengers(silver)
    assert out.columns == ["des_am_pm", "num_horas", "val_media_passageiros_hora"]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [("AM", 11, 1.0), ("PM", 12, 4.0), ("PM", 17, 2.0), ("PM", 18, 4.0)]


def test_hourly_passengers_by_import(silver):
    rows = [tuple(r) for r in metrics.hourly_passengers(silver, by_import=True).collect()]
    assert rows == [
        (11, "AM", 1.0, FIRST),
        (12, "PM", 3.0, FIRST),
        (12, "PM", 6.0, SECOND),
        (17, "PM", 2.0, FIRST),
        (18, "PM", 4.0, SECOND),
    ]


def test_daypart_demand_ties_broken_by_label(silver):
    rows = [tuple(r) for r in metrics.daypart_demand(silver).collect()]
    assert rows == [
        ("Tarde", 4, 100.0),
        ("Madrugada", 2, 30.0),
        ("Manhã", 2, 24.0),
        ("Noite", 1, 50.0),
    ]


def test_daypart_counts_sum_to_silver(silver):
    total = sum(r["num_qtd_corridas"] for r in metrics.daypart_demand(silver).collect())
    assert total == silver.count()


def test_per_year_pools_back_to_hourly(silver):
    per_year = metrics.hourly_passengers_per_year(silver).collect()
    by_hour: dict[int, list[float]] = {}
    for r in per_year:
        by_hour.setdefault(r["num_horas"], []).extend(
            [r["val_media_passageiros_hora"]] * r["num_qtd_corridas"]
        )
    pooled = {h: sum(v) / len(v) for h, v in by_hour.items()}
    hourly = {r["num_horas"]: r["val_media_passageiros_hora"] for r in metrics.hourly_passengers(silver).collect()}
    assert pooled == pytest.approx(hourly)


def test_month_and_vendor_breakdowns(silver):
    totals = {(r["year"], r["month"]): tuple(r)[2:] for r in metrics.monthly_totals_per_period(silver).collect()}
    assert totals[(2023, 5)] == (4, 70.0, 17.5) and totals[(2022, 5)] == (2, 110.0, 55.0)
    vendors = [tuple(r) for r in metrics.vendor_monthly_summary(silver).collect()]
    assert vendors[0][:3] == (1, 1, 2) and (5, None, 1, 50.0) in vendors
    by_month = metrics.hourly_passengers_by_month(silver).where("des_mes = 5").collect()
    assert sorted((r["num_horas"], r["val_media_passageiros_hora"]) for r in by_month) == [
        (11, 1.0), (12, 4.0), (17, 2.0), (18, 4.0)
    ]
    parts = metrics.daypart_demand_by_month(silver).collect()
    assert sum(r["num_qtd_corridas"] for r in parts) == silver.count()


def test_time_labels(silver):
    labels = {
        (r["tpep_pickup_datetime"], r["num_horas"], r["des_am_pm"], r["des_periodo"])
        for r in metrics.trip_time_labels(silver).collect()
    }
    assert (datetime(2023, 1, 10, 5, 59, 59), 5, "AM", "Madrugada") in labels
    assert (datetime(2008, 12, 31, 6, 0), 6, "AM", "Manhã") in labels
    assert (datetime(2023, 5, 2, 12, 0), 12, "PM", "Tarde") in labels
    assert (datetime(2022, 5, 2, 18, 0), 18, "PM", "Noite") in labels


def test_top_zones_rank_without_gaps(spark):
    trips = [("2023-05", 1, "2023-05-02 10:00:00", "2023-05-02 10:10:00", 1.0, 5.0)] * 3
    bronze = conform(landing_rows(spark, trips), FIRST)
    # Made-up zones from the row zones 100, 101, 102: 3, 7, 3, so zone 3 ranks first.
    zoned = bronze.withColumn(
        "pulocationid", bronze.pulocationid * 0 + (bronze.pulocationid % 2) * 4 + 3
    )
    rows = [tuple(r) for r in metrics.top_pickup_zones(zoned.where(keep_condition())).collect()]
    assert rows == [(2023, 5, 1, 3, 2), (2023, 5, 2, 7, 1)]


def test_approx_aggregates_within_bounds(spark, silver):
    q = metrics.approx_amount_quantiles(silver).collect()
    assert [r["des_mes"] for r in q] == [1, 5]
    jan = q[0]
    assert (jan["p50"], jan["p99"]) == (10.0, 20.0)
    pairs = conform(landing_rows(spark, EDGE_TRIPS), FIRST).where(keep_condition())
    for r in metrics.approx_zone_pairs(pairs).collect():
        assert abs(r["approx_pairs"] - r["exact_pairs"]) <= 0.05 * r["exact_pairs"]
