from datetime import datetime

import pytest
from pyspark.sql import functions as F

from medallion.operators.conform import conform, conform_all, load_stamp
from medallion.schema import BRONZE_COLUMNS, BRONZE_DATA_COLUMNS, ExtraColumnError, MissingColumnError
from tests.conftest import landing_path, landing_rows

STAMP = datetime(2024, 2, 1)


def second_layout(spark, period="2023-03", cbd=None):
    """A newer export: other name case, narrower ints, other column order, one extra fee."""
    first = landing_rows(spark, [(period, 2, "2023-03-12 02:30:00", "2023-03-12 02:45:00", 2.0, 12.5)])
    return first.select(
        "source_file",
        F.col("vendorid").cast("int").alias("VendorID"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "total_amount",
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        "trip_distance",
        F.col("ratecodeid").cast("bigint").alias("RatecodeID"),
        "store_and_fwd_flag",
        F.col("pulocationid").cast("int").alias("PULocationID"),
        F.col("dolocationid").cast("int").alias("DOLocationID"),
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        F.col("airport_fee").alias("Airport_fee"),
        F.lit(cbd).cast("double").alias("cbd_congestion_fee"),
    )


def test_layouts_conform_to_one_schema(spark):
    first = landing_rows(spark, [("2023-01", 1, "2023-01-10 00:00:00", "2023-01-10 00:10:00", 0.9, 10.0)])
    second = second_layout(spark, cbd=0.75)
    out = conform_all([first, second], STAMP)
    assert out.columns == list(BRONZE_COLUMNS)
    types = dict(out.dtypes)
    assert types["vendorid"] == "bigint" and types["payment_type"] == "int"
    assert types["passenger_count"] == "double" and types["tpep_pickup_datetime"] == "timestamp"
    rows = {r["month"]: r for r in out.collect()}
    assert rows["01"]["passenger_count"] == 0.9 and rows["01"]["cbd_congestion_fee"] is None
    assert rows["03"]["cbd_congestion_fee"] == 0.75 and rows["03"]["pulocationid"] == 100
    # Wall-clock time is kept through the clock change in a UTC session.
    assert rows["03"]["tpep_pickup_datetime"] == datetime(2023, 3, 12, 2, 30)
    assert {r["dat_import"] for r in rows.values()} == {STAMP}


def test_only_yellow_files_count(spark):
    rows = landing_rows(
        spark,
        [
            ("2023-01", 1, "2023-01-10 00:00:00", "2023-01-10 00:10:00", 1.0, 10.0),
            ("/l/green_tripdata_2023-01.parquet", 1, "2023-01-10 00:00:00", None, 1.0, 10.0),
            ("/l/Yellow_Tripdata_2023-01.parquet", 1, "2023-01-10 00:00:00", None, 1.0, 10.0),
        ],
    )
    out = conform(rows, with_stamp=False)
    assert out.count() == 1
    assert out.columns == list(BRONZE_DATA_COLUMNS)


def test_period_comes_from_file_not_pickup(spark):
    rows = landing_rows(spark, [("2023-05", 1, "2023-06-01 17:59:59", "2023-06-01 18:00:00", 1.0, 1.0)])
    r = conform(rows, STAMP).first()
    assert (r["year"], r["month"]) == ("2023", "05")


def test_missing_required_column_names_file(spark):
    rows = landing_rows(spark, [("2023-01", 1, "2023-01-10 00:00:00", None, 1.0, 10.0)])
    with pytest.raises(MissingColumnError, match="yellow_tripdata_2023-01.parquet.*total_amount"):
        conform(rows.drop("total_amount"), STAMP)


def test_unknown_extra_column_fails_or_drops(spark):
    rows = landing_rows(spark, [("2023-01", 1, "2023-01-10 00:00:00", None, 1.0, 10.0)])
    extra = rows.withColumn("surprise_fee", F.lit(1.0))
    with pytest.raises(ExtraColumnError, match="surprise_fee"):
        conform(extra, STAMP)
    assert "surprise_fee" not in conform(extra, STAMP, unknown_extras="drop").columns


def test_names_equal_but_for_case_fail(spark):
    rows = landing_rows(spark, [("2023-01", 1, "2023-01-10 00:00:00", None, 1.0, 10.0)])
    with pytest.raises(ValueError, match="differ only in case"):
        conform(rows.select("*", F.lit(1.0).alias("Airport_Fee")), STAMP)


def test_load_stamps_strictly_increase():
    a, b = load_stamp(), load_stamp()
    assert b > a and a.microsecond == 0 and b.microsecond == 0


def test_repeats_are_kept(spark):
    trip = ("2023-01", 1, "2023-01-10 00:00:00", "2023-01-10 00:10:00", 1.0, 10.0)
    one = landing_rows(spark, [trip])
    rows = one.unionByName(one)
    assert conform(rows, STAMP).distinct().count() == 1
    assert conform(rows, STAMP).count() == 2


def test_source_file_from_file_metadata(spark, tmp_path):
    rows = landing_rows(spark, [("2023-04", 1, "2023-04-10 00:00:00", None, 1.0, 10.0)]).drop(
        "source_file"
    )
    folder = tmp_path / "yellow_tripdata_2023-04.parquet"
    rows.coalesce(1).write.parquet(str(folder))
    path = next(p for p in folder.iterdir() if p.name.endswith(".parquet"))
    target = tmp_path / "yellow_tripdata_2023-04.parquet.d"
    target.mkdir()
    single = target / "yellow_tripdata_2023-04.parquet"
    single.write_bytes(path.read_bytes())
    out = conform(spark.read.parquet(str(single)), STAMP)
    assert [(r["year"], r["month"]) for r in out.collect()] == [("2023", "04")]
    assert landing_path("2023-04").endswith(single.name)
