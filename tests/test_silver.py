import math
from datetime import datetime

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from medallion.operators.conform import conform
from medallion.operators.quality import (
    duplicate_groups,
    out_of_period,
    quality_report,
    silver_clean,
    silver_rejects,
)
from medallion.schema import SILVER_COLUMNS
from tests.conftest import EDGE_KEPT, EDGE_TRIPS, landing_rows

STAMP = datetime(2024, 2, 1)


@pytest.fixture
def bronze(spark):
    return conform(landing_rows(spark, EDGE_TRIPS), STAMP)


def test_silver_keeps_exactly_the_passing_rows(bronze):
    silver = silver_clean(bronze)
    assert silver.columns == list(SILVER_COLUMNS)
    assert dict(silver.dtypes)["passenger_count"] == "int"
    assert dict(silver.dtypes)["year"] == "int"
    rows = silver.collect()
    assert len(rows) == EDGE_KEPT
    assert sorted(r["passenger_count"] for r in rows) == [1, 1, 1, 2, 2, 3, 3, 4, 6]
    assert any(r["vendorid"] is None for r in rows)
    assert any(r["total_amount"] < 0 for r in rows)


def test_rejects_carry_first_failing_rule(bronze):
    rejects = silver_rejects(bronze)
    assert dict(rejects.dtypes)["passenger_count"] == "double"
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons == sorted(
        [
            "passenger_count_not_positive",
            "passenger_count_not_positive",
            "passenger_count_not_positive",
            "null_total_amount",
            "null_pickup",
            "null_dropoff",
        ]
    )


def test_silver_and_rejects_partition_bronze(bronze):
    assert silver_clean(bronze).count() + silver_rejects(bronze).count() == bronze.count()


def test_first_rule_wins(spark):
    both = landing_rows(spark, [("2023-05", 1, None, None, 0.0, None)])
    r = silver_rejects(conform(both, STAMP)).first()
    assert r["reason"] == "null_total_amount"


def test_null_period_is_rejected(bronze):
    nulled = bronze.withColumn("month", F.lit(None).cast("string"))
    assert silver_clean(nulled).count() == 0
    assert {r["reason"] for r in silver_rejects(nulled.where("total_amount = 10.0")).collect()} == {
        "null_period"
    }


def test_nan_amount_is_kept(spark):
    rows = landing_rows(spark, [("2023-03", 1, "2023-03-01 10:00:00", "2023-03-01 10:05:00", 1.0, float("nan"))])
    out = silver_clean(conform(rows, STAMP)).collect()
    assert len(out) == 1 and math.isnan(out[0]["total_amount"])


def test_nan_passengers_raise(spark):
    rows = landing_rows(spark, [("2023-03", 1, "2023-03-01 10:00:00", "2023-03-01 10:05:00", float("nan"), 1.0)])
    with pytest.raises((ArithmeticException, NumberFormatException, Exception), match="CAST"):
        silver_clean(conform(rows, STAMP)).collect()


def test_quality_report_counts_rules_independently(bronze):
    rows = {(r["year"], r["month"]): r for r in quality_report(bronze).collect()}
    may = rows[(2023, 5)]
    assert may["bronze_rows"] == 10
    assert may["null_total"] == 1 and may["bad_passengers"] == 3
    assert may["null_pickup"] == 1 and may["null_dropoff"] == 1
    assert may["silver_rows"] == 4 and may["zero_amount"] == 2
    assert may["backward"] == 1 and may["outside_period"] == 1
    jan = rows[(2023, 1)]
    assert jan["negative_amount"] == 1 and jan["outside_period"] == 1


def test_duplicates_and_out_of_period(bronze):
    silver = silver_clean(bronze)
    dups = duplicate_groups(silver).collect()
    assert len(dups) == 1 and dups[0]["copies"] == 2 and dups[0]["total_amount"] == 0.0
    oop = {(r["year"], r["month"]): r for r in out_of_period(silver).collect()}
    assert (oop[(2023, 1)]["before_period"], oop[(2023, 1)]["far_rows"]) == (1, 1)
    assert (oop[(2023, 5)]["after_period"], oop[(2023, 5)]["in_period"]) == (1, 3)
