import os
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("medallion-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="medallion-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def lake(spark):
    from medallion.jobs import new_lake

    return new_lake(spark, "test")


LANDING_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("vendorid", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)


def landing_path(period: str, folder: str = "/landing/yellow") -> str:
    return f"{folder}/yellow_tripdata_{period}.parquet"


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


def landing_rows(spark, trips, folder="/landing/yellow"):
    """Landing rows of the first layout from (period, vendor, pickup, dropoff, passengers, amount).

    The other fee and zone columns get distinct made-up values per row.
    """
    rows = []
    for i, (period, vendor, pickup, dropoff, passengers, amount) in enumerate(trips):
        rows.append(
            (
                landing_path(period, folder) if "/" not in period else period,
                vendor,
                ts(pickup),
                ts(dropoff),
                passengers,
                1.0 + i,
                1.0,
                "N",
                100 + i,
                200 + i,
                1,
                10.0 + i,
                0.5,
                0.5,
                2.0 + i,
                0.0,
                1.0,
                amount,
                2.5,
                0.0,
            )
        )
    return spark.createDataFrame(rows, LANDING_SCHEMA)


# The edge rows of the silver rules and metrics, with the verdict of each row.
EDGE_TRIPS = [
    ("2023-01", 1, "2023-01-10 00:00:00", "2023-01-10 00:10:00", 1.0, 10.0),
    ("2023-01", 1, "2023-01-10 05:59:59", "2023-01-10 06:10:00", 2.0, 20.0),
    ("2023-01", 2, "2008-12-31 06:00:00", "2008-12-31 06:10:00", 1.0, -6.0),
    ("2023-05", 1, "2023-05-02 11:59:59", "2023-05-02 12:10:00", 1.9, 30.0),
    ("2023-05", 2, "2023-05-02 12:00:00", "2023-05-02 12:10:00", 3.0, 0.0),
    ("2023-05", 2, "2023-05-02 12:00:00", "2023-05-02 12:10:00", 3.0, 0.0),
    ("2023-05", 1, "2023-06-01 17:59:59", "2023-06-01 17:00:00", 2.0, 40.0),
    ("2022-05", None, "2022-05-02 18:00:00", "2022-05-02 18:10:00", 4.0, 50.0),
    ("2022-05", 1, "2022-05-03 12:30:00", "2022-05-03 12:40:00", 6.0, 60.0),
    ("2023-05", 1, "2023-05-04 09:00:00", "2023-05-04 09:10:00", 0.0, 99.0),
    ("2023-05", 1, "2023-05-04 09:00:00", "2023-05-04 09:10:00", 0.9, 99.0),
    ("2023-05", 1, "2023-05-04 09:00:00", "2023-05-04 09:10:00", None, 99.0),
    ("2023-05", 1, "2023-05-04 09:00:00", "2023-05-04 09:10:00", 1.0, None),
    ("2023-05", 1, None, "2023-05-04 09:10:00", 1.0, 99.0),
    ("2023-05", 1, "2023-05-04 09:00:00", None, 1.0, 99.0),
]
EDGE_KEPT = 9
