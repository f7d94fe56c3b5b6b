"""Each report against SQL that states its result straight from the landing tables."""

import math
import os

import duckdb
import pytest

from medallion import jobs

TABLES = ("trip_records", "trip_records_v2", "trip_redeliveries", "landing_files", "load_requests")

CHECKED = [
    ("landing_file_inventory", jobs.LANDING_FILE_INVENTORY_SQL),
    ("landing_file_rows", jobs.LANDING_FILE_ROWS_SQL),
    ("landing_scan", jobs.LANDING_SCAN_SQL),
    ("pending_redeliveries", jobs.PENDING_REDELIVERIES_SQL),
    ("extra_column_presence", jobs.EXTRA_COLUMN_PRESENCE_SQL),
    ("bronze_reconciliation", jobs.BRONZE_RECONCILIATION_SQL),
    ("redelivery_diff", jobs.REDELIVERY_DIFF_SQL),
    ("load_request_validation", jobs.LOAD_REQUEST_VALIDATION_SQL),
    ("load_request_periods", jobs.LOAD_REQUEST_PERIODS_SQL),
    ("period_last_request", jobs.PERIOD_LAST_REQUEST_SQL),
    ("monthly_average", jobs.MONTHLY_AVERAGE_SQL),
    ("hourly_passengers", jobs.HOURLY_PASSENGERS_SQL),
    ("daypart_demand", jobs.DAYPART_DEMAND_SQL),
    ("hourly_passengers_per_year", jobs.HOURLY_PASSENGERS_PER_YEAR_SQL),
    ("monthly_totals_per_period", jobs.MONTHLY_TOTALS_PER_PERIOD_SQL),
    ("hourly_passengers_by_month", jobs.HOURLY_PASSENGERS_BY_MONTH_SQL),
    ("daypart_demand_by_month", jobs.DAYPART_DEMAND_BY_MONTH_SQL),
    ("vendor_monthly_summary", jobs.VENDOR_MONTHLY_SUMMARY_SQL),
    ("top_pickup_zones", jobs.TOP_PICKUP_ZONES_SQL),
    ("quality_report_by_period", jobs.QUALITY_REPORT_BY_PERIOD_SQL),
    ("out_of_period_trips", jobs.OUT_OF_PERIOD_TRIPS_SQL),
    ("amount_parts_check", jobs.AMOUNT_PARTS_CHECK_SQL),
    ("period_scan", jobs.PERIOD_SCAN_SQL),
    ("bronze_conform", jobs.BRONZE_CONFORM_SQL),
    ("drift_union", jobs.DRIFT_UNION_SQL),
    ("payment_mix_by_month", jobs.PAYMENT_MIX_BY_MONTH_SQL),
    ("trip_distance_anomalies", jobs.TRIP_DISTANCE_ANOMALIES_SQL),
    ("flag_values", jobs.FLAG_VALUES_SQL),
    ("rejects_by_reason", jobs.REJECTS_BY_REASON_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name,sql", CHECKED, ids=[n for n, _ in CHECKED])
def test_report_matches_sql(spark, folder, name, sql):
    path, con = folder
    expected = _rows(con.execute(sql).fetchall())
    df = getattr(jobs, name)(spark, path)
    got = _rows(df.collect())
    assert got == expected
    assert len(df.columns) == len(con.execute(sql).description)


def test_ordered_reports_keep_their_order(spark, folder):
    path, con = folder
    for name, sql in CHECKED:
        if "ORDER BY" not in sql.rsplit(")", 1)[-1]:
            continue
        got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, path).collect()]
        expected = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
        assert got == expected, name
