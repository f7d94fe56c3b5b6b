"""Loads over stored data: stopped writes, new sessions, files that arrive later."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from medallion import jobs
from medallion.functions import periods as P
from medallion.operators import metrics
from medallion.operators.conform import MissingColumnError, conform
from medallion.plans import loads
from medallion.plans.tables import drop_table
from medallion.sources import landing as L


@pytest.fixture
def trips(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")


def _counts(df):
    return {(r.year, r.month): r["count"] for r in df.groupBy("year", "month").count().collect()}


def _forget(spark, lake):
    """Leave the files and drop what the catalog knows, as a new in-memory catalog would."""
    drop_table(spark, lake.bronze)


def _stopped_write(spark, lake):
    """What a first write that was stopped leaves behind."""
    lake.ensure_database(spark)
    os.makedirs(f"{lake.location.removeprefix('file:')}/{lake.bronze_name}/_temporary/0/task/year=2023")


def test_loads_after_a_stopped_first_write(spark, lake, trips):
    _stopped_write(spark, lake)
    rows = L.yellow_rows(trips).count()
    assert loads.append_load(spark, lake, [trips]).count() == rows
    second = jobs.new_lake(spark, "stopped")
    _stopped_write(spark, second)
    assert loads.full_load(spark, second, [trips]).count() == rows
    third = jobs.new_lake(spark, "stopped")
    _stopped_write(spark, third)
    assert set(_counts(loads.period_reload(spark, third, [trips], ["2023-05"]))) == {("2023", "05")}


def test_loads_over_tables_of_another_session(spark, lake, trips):
    before = _counts(loads.full_load(spark, lake, [trips]))
    _forget(spark, lake)
    assert _counts(loads.period_reload(spark, lake, [trips], ["2023-05"])) == before
    _forget(spark, lake)
    assert _counts(loads.append_load(spark, lake, [trips])) == {k: 2 * n for k, n in before.items()}
    _forget(spark, lake)
    assert _counts(loads.full_load(spark, lake, [trips])) == before


def test_files_of_the_same_name_in_two_folders(spark, tmp_path, trips):
    for chunk in ("chunk-1", "chunk-2"):
        (tmp_path / chunk).mkdir()
        trips.drop("source_file").limit(50).coalesce(1).write.parquet(str(tmp_path / "out" / chunk))
        part = next((tmp_path / "out" / chunk).glob("part-*.parquet"))
        shutil.copy(part, tmp_path / chunk / "yellow_tripdata_2023-05.parquet")
    for folder, deep in ((f"{tmp_path}/chunk-*", False), (str(tmp_path), True)):
        assert sum(df.count() for df in L.scan_periods(spark, folder, ["2023-05"], recursive=deep)) == 100
        assert sum(df.count() for df in L.scan_landing(spark, folder, recursive=deep)) == 100


def test_reports_follow_files_that_arrive_later(spark, data_root, tmp_path, trips):
    folder = tmp_path / "landing"
    for name in (*jobs.FIRST_DELIVERY, jobs.REDELIVERY, jobs.LISTING):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")

    def trips_seen():
        return jobs.daypart_demand(spark, str(folder)).agg(F.sum("num_qtd_corridas")).first()[0]

    first = trips_seen()
    more = trips.where(P.file_in_periods("source_file", ["2022-05"]))
    more.write.mode("append").parquet(f"{folder}/trip_records.parquet")
    assert trips_seen() > first
    assert all(r.landing_rows == r.bronze_rows for r in jobs.bronze_reconciliation(spark, str(folder)).collect())


def test_names_and_periods_with_a_line_break_are_malformed(spark):
    names = spark.createDataFrame([("a/yellow_tripdata_2023-05.parquet\n", "2023-05\n")], "path string, period string")
    row = names.select(P.is_yellow_file("path"), P.file_period("path"), P.is_valid_period("period")).first()
    assert tuple(row) == (False, None, False)
    with pytest.raises(ValueError):
        P.validate_periods(["2023-05\n"])


def test_a_stream_without_a_required_column_says_so(spark, tmp_path, trips):
    trips.drop("total_amount").limit(1).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(trips.drop("total_amount").schema).parquet(str(tmp_path / "in"))
    with pytest.raises(MissingColumnError):
        conform(stream)


def test_views_equal_their_metrics(spark, lake, trips):
    loads.full_load(spark, lake, [trips])
    silver = loads.silver_rebuild(spark, lake)
    loads.publish_gold_views(spark, lake)
    for view, metric in (
        (lake.monthly_view, metrics.monthly_average),
        (lake.hourly_view, metrics.hourly_passengers),
    ):
        assert spark.table(view).collect() == metric(silver, by_import=True).collect()
