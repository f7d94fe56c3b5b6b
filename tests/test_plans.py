"""Physical plans: pruning, pushdown, partial aggregation and no Python in the hot path."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from medallion import jobs
from medallion.operators import metrics
from medallion.operators.quality import silver_clean
from medallion.plans import tables
from medallion.streaming import flows
from tests.conftest import landing_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_may_metric_prunes_partitions(spark, sf):
    silver = spark.table(jobs.layers(spark, sf).silver)
    text = plan(metrics.hourly_passengers(silver))
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text and "= 5)" in text
    assert "partial_avg" in text


def test_hourly_view_prunes_partitions(spark, sf):
    lake = jobs.layers(spark, sf)
    text = plan(spark.table(lake.hourly_view))
    assert "PartitionFilters" in text and "= 5)" in text


def test_silver_reads_only_its_columns(spark, sf):
    bronze = spark.table(jobs.layers(spark, sf).bronze)
    text = plan(silver_clean(bronze))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    for dropped in ("trip_distance", "fare_amount", "pulocationid", "store_and_fwd_flag"):
        assert dropped not in schema_line
    assert "PushedFilters: [IsNotNull(total_amount)" in text
    assert "Exchange" not in text


def test_landing_scan_reads_source_file_only(spark, sf):
    text = plan(jobs.landing_scan(spark, sf))
    for line in text.splitlines():
        if "ReadSchema" in line:
            assert line.strip().endswith("struct<source_file:string>")


@pytest.mark.parametrize(
    "name",
    [
        "monthly_average", "hourly_passengers", "daypart_demand", "top_pickup_zones",
        "quality_report_by_period", "load_request_validation", "period_last_request",
        "approx_amount_quantiles", "approx_zone_pairs", "landing_file_rows", "bronze_conform",
    ],
)
def test_no_python_in_plans(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert not any(node in text for node in PYTHON_NODES)
    # Hash aggregation everywhere (no sort-based fallback) and no nested-loop joins.
    assert "SortAggregate" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_default_loads_shuffle_nothing(spark, sf):
    from medallion.operators.conform import conform_all
    from medallion.plans import loads
    from medallion.sources.landing import rows_of_periods

    batch = loads.arrange(conform_all(jobs.first_delivery(spark, sf)), "as_read")
    assert "Exchange" not in plan(batch)
    reload_rows = conform_all([rows_of_periods(jobs.table(spark, sf, "trip_redeliveries"), ["2023-05"])])
    text = plan(reload_rows)
    assert "StringEndsWith(source_file,/yellow_tripdata_2023-05.parquet)" in text


def test_present_period_probe_skips_the_rebalance(spark, sf):
    from medallion.operators.conform import conform_all
    from medallion.plans import loads
    from medallion.sources.landing import rows_of_periods

    rows = conform_all([rows_of_periods(jobs.table(spark, sf, "trip_redeliveries"), ["2023-05"])])
    probe = rows.select("year", "month").distinct()
    arranged = loads.arrange(rows, "rebalance").select("year", "month").distinct()
    assert "REBALANCE_PARTITIONS_BY_COL" not in plan(probe)
    assert "REBALANCE_PARTITIONS_BY_COL" in plan(arranged)


@pytest.fixture
def sorted_writes(spark, lake, monkeypatch):
    """Whether a partitioned write would have sorted its rows, for each write made in a test."""
    spark.conf.unset(tables.OPEN_FILES_KEY)
    lake.ensure_database(spark)
    probe = lake.qualified("probe")
    spark.sql(f"CREATE TABLE {probe} (n int, year string, month string) USING parquet PARTITIONED BY (year, month)")
    found = []

    def watch(owner, name):
        real = getattr(owner, name)

        def wrapped(self, *args, **options):
            found.append("Sort" in spark.sql(f"EXPLAIN INSERT INTO {probe} TABLE {probe}").first()[0])
            return real(self, *args, **options)

        monkeypatch.setattr(owner, name, wrapped)

    watch(DataFrameWriter, "parquet")
    watch(DataFrameWriter, "insertInto")
    return found


def test_tables_are_written_without_sorting_rows(spark, lake, sorted_writes):
    rows = spark.createDataFrame([(n, "2023", f"{1 + n % 3:02d}") for n in range(9)], "n int, year string, month string")
    table = lake.qualified("written")
    tables.overwrite(spark, rows, table)
    tables.append(spark, rows, table)
    tables.replace_partitions(spark, rows, table, [{"year": "2023", "month": "01"}])
    assert sorted_writes == [False] * 3
    assert spark.table(table).groupBy("month").count().orderBy("month").collect() == [("01", 3), ("02", 6), ("03", 6)]


def test_more_periods_than_open_files_keep_every_row(spark, lake):
    lake.ensure_database(spark)
    months = 3 * tables.OPEN_FILES
    rows = spark.range(4 * months, numPartitions=1).selectExpr("id", f"int(id % {months}) AS year", "1 AS month")
    written = tables.overwrite(spark, rows, lake.qualified("many"))
    assert sorted(written.collect()) == sorted(rows.collect())


def test_streams_write_without_sorting_rows(spark, tmp_path, sorted_writes):
    landing, bronze = str(tmp_path / "landing"), str(tmp_path / "bronze")
    trip = ("2023-01", 1, "2023-01-02 10:00:00", "2023-01-02 10:05:00", 1.0, 5.0)
    landing_rows(spark, [trip]).write.parquet(landing)
    flows.start_bronze_stream([flows.landing_stream(spark, landing)], bronze, str(tmp_path / "checkpoint")).awaitTermination()
    # the session is as the stream's last micro-batch found it
    landing_rows(spark, [trip]).write.parquet(str(tmp_path / "later"))
    assert sorted_writes == [True, False]
