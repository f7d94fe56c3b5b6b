"""Laws the load jobs must keep, over the smallest landing tables."""

import os

import pytest
from pyspark.sql import functions as F

from medallion import jobs
from medallion.schema import BRONZE_COLUMNS, SILVER_COLUMNS


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def counts(df, *keys):
    return {tuple(r[k] for k in keys): r["n"] for r in df.groupBy(*keys).agg(F.count("*").alias("n")).collect()}


def test_full_load_rows_equal_landing_scan(spark, sf):
    bronze = jobs.bronze_full_load(spark, sf)
    assert bronze.columns == list(BRONZE_COLUMNS)
    scan = {(r["year"], r["month"]): r["rows"] for r in jobs.landing_scan(spark, sf).collect()}
    assert counts(bronze, "year", "month") == scan
    assert bronze.select("dat_import").distinct().count() == 1


def test_period_reload_replaces_only_redelivered_periods(spark, sf):
    full = jobs.bronze_full_load(spark, sf)
    reloaded = jobs.bronze_period_reload(spark, sf)
    before, after = counts(full, "year", "month"), counts(reloaded, "year", "month")
    red = counts(jobs.table(spark, sf, "trip_redeliveries").where(
        F.col("source_file").rlike(r"/yellow_tripdata_[0-9]{4}-[0-9]{2}\.parquet$")
    ).select(F.regexp_extract("source_file", r"(\d{4})-(\d{2})\.parquet$", 1).alias("year"),
             F.regexp_extract("source_file", r"(\d{4})-(\d{2})\.parquet$", 2).alias("month")),
        "year", "month")
    for key, n in before.items():
        if key in (("2023", "01"), ("2023", "05")):
            assert after.get(key, 0) == red.get(key, 0)
        else:
            assert after[key] == n
    stamps = {(r["year"], r["month"]): r["dat_import"] for r in reloaded.select("year", "month", "dat_import").distinct().collect()}
    assert stamps[("2023", "01")] == stamps[("2023", "05")] > stamps[("2023", "02")]


def test_silver_plus_rejects_equal_bronze(spark, sf):
    silver = jobs.silver_rebuild(spark, sf)
    assert silver.columns == list(SILVER_COLUMNS)
    rejects = jobs.silver_rejects(spark, sf)
    bronze = jobs.layers(spark, sf)
    assert silver.count() + rejects.count() == spark.table(bronze.bronze).count()
    assert set(r[0] for r in rejects.select("reason").distinct().collect()) <= {
        "null_total_amount", "passenger_count_not_positive", "null_pickup", "null_dropoff", "null_period"
    }


def test_incremental_silver_equals_rebuild(spark, sf):
    inc = jobs.silver_incremental_refresh(spark, sf).drop("dat_import")
    full = jobs.silver_rebuild(spark, sf).drop("dat_import")
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_gold_views_and_preview(spark, sf):
    schema = jobs.gold_publish_views(spark, sf).collect()
    assert [(r["view_name"], r["ordinal"]) for r in schema][:3] == [
        ("gold_media_valor_total_mes", 1), ("gold_media_valor_total_mes", 2), ("gold_media_valor_total_mes", 3)
    ]
    preview = jobs.gold_preview(spark, sf).collect()
    full = jobs.hourly_passengers_by_import(spark, sf).collect()
    assert len(preview) == 20 and preview == full[:20]
    by_import = jobs.monthly_average_by_import(spark, sf).collect()
    assert [r["des_mes"] for r in by_import].count(5) == 2
    refreshed = jobs.refresh_all(spark, sf).collect()
    assert [r["des_mes"] for r in refreshed] == [r["des_mes"] for r in by_import]


def test_published_layers(spark, sf):
    got = {(r["name"], r["kind"]) for r in jobs.published_layers(spark, sf).collect()}
    assert got == {
        ("bronze_taxi", "table"), ("silver_taxi", "table"),
        ("gold_media_valor_total_mes", "view"), ("gold_media_passageiros_hora", "view"),
    }


def test_append_runs_keep_every_row(spark, sf):
    out = jobs.bronze_append(spark, sf).collect()
    per_period = {}
    for r in out:
        per_period.setdefault((r["year"], r["month"]), []).append(r["rows"])
    first = {(r["year"], r["month"]) for r in jobs.conform_periods(spark, sf, "trip_records")}
    for key, rows in per_period.items():
        assert len(rows) == (2 if key in first else 1)
        assert len(set(rows)) == 1


def test_layer_audit_and_duplicates(spark, sf):
    audit = jobs.layer_partition_audit(spark, sf).collect()
    bronze = {(r["year"], r["month"]): r["rows"] for r in audit if r["layer"] == "bronze"}
    for r in audit:
        if r["layer"] == "silver":
            assert r["rows"] <= bronze[(r["year"], r["month"])]
    dups = jobs.duplicate_trip_groups(spark, sf)
    assert dups.where("copies < 2").count() == 0
    labels = jobs.trip_time_labels(spark, sf)
    assert labels.count() == jobs.silver_clean(spark, sf).count()
    assert jobs.trips_in_month(spark, sf).where("month <> 5").count() == 0


def test_drift_report_names_each_change(spark, sf):
    rows = {(r["source_table"], r["bronze_column"]): r["action"] for r in jobs.schema_drift_report(spark, sf).collect()}
    assert rows[("trip_records_v2", "vendorid")] == "rename_cast"
    assert rows[("trip_records_v2", "airport_fee")] == "rename"
    assert rows[("trip_records_v2", "passenger_count")] == "cast"
    assert rows[("trip_records_v2", "cbd_congestion_fee")] == "extra"
    assert rows[("trip_records", "vendorid")] == "same"
    assert rows[("trip_records", "payment_type")] == "cast"


def test_period_scan_counts_each_period_once(spark, sf):
    out = jobs.period_scan(spark, sf)
    scan = {(r["year"], r["month"]): r["rows"] for r in jobs.landing_scan(spark, sf).collect()}
    assert counts(out, "year", "month") == {k: v for k, v in scan.items() if k in (("2023", "05"), ("2022", "05"))}
    assert "dat_import" not in out.columns


def test_approximations_are_within_bounds(spark, sf):
    for r in jobs.approx_zone_pairs(spark, sf).collect():
        assert abs(r["approx_pairs"] - r["exact_pairs"]) <= 0.05 * r["exact_pairs"]
    silver = jobs.silver_rebuild(spark, sf).where(~F.isnan("total_amount"))
    for r in jobs.approx_amount_quantiles(spark, sf).collect():
        month = silver.where(F.col("month") == r["des_mes"])
        n = month.count()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below = month.where(F.col("total_amount") < r[col]).count() / n
            at_or_below = month.where(F.col("total_amount") <= r[col]).count() / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_load_request_replay_reports_every_covered_period(spark, sf):
    report = jobs.load_request_replay(spark, sf).collect()
    last = {r["period"]: r["last_request_id"] for r in jobs.period_last_request(spark, sf).collect()}
    assert {r["period"]: r["last_request_id"] for r in report} == last
