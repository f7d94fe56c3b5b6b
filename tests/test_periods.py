import pytest
from pyspark.sql import functions as F

from medallion.functions import periods as P

NAMES = [
    ("/l/yellow_tripdata_2023-05.parquet", True, "2023-05", False),
    ("/l/redelivery/yellow_tripdata_2023-01.parquet", True, "2023-01", True),
    ("/l/Yellow_Tripdata_2023-06.parquet", False, None, False),
    ("/l/yellow_tripdata_2023-5.parquet", False, None, False),
    ("/l/yellow_tripdata_2023-13.parquet", False, None, False),
    ("/l/yellow_tripdata_2023-05.parquet.tmp", False, None, False),
    ("/l/green_tripdata_2023-01.parquet", False, None, False),
    ("/l/_SUCCESS", False, None, False),
    ("/l/archive/yellow_tripdata_2022-05.csv.gz", False, None, False),
    ("yellow_tripdata_2022-05.parquet", True, "2022-05", False),
    ("/redelivery/x/yellow_tripdata_2023-05.parquet", True, "2023-05", False),
]


def test_file_names_classify(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "path string")
    got = {
        r["path"]: (r["y"], r["p"], r["r"])
        for r in df.select(
            "path",
            P.is_yellow_file("path").alias("y"),
            P.file_period("path").alias("p"),
            P.is_redelivery("path").alias("r"),
        ).collect()
    }
    for name, yellow, period, red in NAMES:
        assert got[name] == (yellow, period, red), name


def test_null_path_is_not_yellow(spark):
    df = spark.createDataFrame([(None,)], "path string")
    row = df.select(P.is_yellow_file("path").alias("y"), P.file_period("path").alias("p")).first()
    assert row["y"] is False and row["p"] is None


def test_validate_periods_dedupes_in_order():
    assert P.validate_periods(["2023-05", "2022-05", "2023-05"]) == ["2023-05", "2022-05"]


@pytest.mark.parametrize("bad", [None, [], ["2023-5"], [" 2023-05"], ["2023/05"], [None], "2023-05"])
def test_validate_periods_rejects(bad):
    with pytest.raises(ValueError):
        P.validate_periods(bad)


def test_in_periods_predicate(spark):
    df = spark.createDataFrame([("2023", "05"), ("2023", "06"), ("2022", "05")], "year string, month string")
    got = sorted(tuple(r) for r in df.where(P.in_periods(["2023-05", "2022-05"])).collect())
    assert got == [("2022", "05"), ("2023", "05")]
    assert df.where(P.in_periods(["2023-05"])).select(F.count("*")).first()[0] == 1
