"""Property tests against brute-force Python versions of the rules."""

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from medallion.functions import periods as P
from medallion.operators.conform import conform
from medallion.operators.quality import reject_reason, silver_clean, silver_rejects
from tests.conftest import LANDING_SCHEMA

MONTHS = {f"{m:02d}" for m in range(1, 13)}


def brute_is_yellow(name: str) -> bool:
    """The yellow-file rule written with plain string operations."""
    return (
        len(name) == len("yellow_tripdata_2023-01.parquet")
        and name.startswith("yellow_tripdata_")
        and name.endswith(".parquet")
        and name[16:20].isdigit()
        and name[20] == "-"
        and name[21:23] in MONTHS
    )


names = st.one_of(
    st.builds(
        lambda y, m, pre, suf: f"{pre}tripdata_{y}-{m}{suf}",
        st.sampled_from(["2023", "2022", "23", "20231"]),
        st.sampled_from(["01", "05", "12", "13", "00", "5", "1"]),
        st.sampled_from(["yellow_", "Yellow_", "green_", "yellow", "xyellow_"]),
        st.sampled_from([".parquet", ".parquet.tmp", ".csv.gz", ".PARQUET", ""]),
    ),
    st.text(alphabet="yelow_tripda0123456789-.parqu/", max_size=40),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["/l", "/l/redelivery", "", "/a/b"]), names), min_size=1, max_size=30))
def test_file_rule_matches_brute_force(spark, files):
    paths = [f"{folder}/{name}" if folder else name for folder, name in files]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select(
        "path", P.is_yellow_file("path").alias("y"), P.file_period("path").alias("p"),
        P.is_redelivery("path").alias("r"),
    ).collect()
    for row in got:
        name = row["path"].rsplit("/", 1)[-1]
        assert row["y"] == brute_is_yellow(name), row["path"]
        assert row["p"] == (name[16:23] if brute_is_yellow(name) else None)
        parts = row["path"].split("/")
        assert row["r"] == (len(parts) >= 2 and parts[-2] == "redelivery")


amounts = st.sampled_from([None, float("nan"), -5.0, 0.0, 12.5, 1e6])
passengers = st.sampled_from([None, 0.0, 0.9, 1.0, 1.9, 3.0, -1.0, 6.0])
times = st.sampled_from([None, "2023-05-02 11:59:59", "2023-05-02 12:00:00", "2008-12-31 06:00:00"])
periods = st.sampled_from(["2023-05", "2022-05", "2023-01"])
trip = st.tuples(periods, st.sampled_from([None, 1, 2]), times, times, passengers, amounts)


def brute_reason(t):
    _, _, pickup, dropoff, pax, amount = t
    if amount is None:
        return "null_total_amount"
    if pax is None or int(pax) <= 0:
        return "passenger_count_not_positive"
    if pickup is None:
        return "null_pickup"
    if dropoff is None:
        return "null_dropoff"
    return None


def _rows(trips):
    out = []
    for i, (period, vendor, pickup, dropoff, pax, amount) in enumerate(trips):
        ts = [None if t is None else datetime.fromisoformat(t) for t in (pickup, dropoff)]
        out.append(
            (f"/l/yellow_tripdata_{period}.parquet", vendor, ts[0], ts[1], pax, 1.0, 1.0, "N",
             i, i, 1, 1.0, 0.5, 0.5, 0.0, 0.0, 1.0, amount, 2.5, 0.0)
        )
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=25))
def test_silver_rules_match_brute_force(spark, trips):
    bronze = conform(spark.createDataFrame(_rows(trips), LANDING_SCHEMA), datetime(2024, 2, 1))
    # pulocationid holds each row's position, so rule outcomes map back to the input.
    reasons = {
        r["pulocationid"]: r["reason"]
        for r in bronze.select("pulocationid", reject_reason().alias("reason")).collect()
    }
    for i, t in enumerate(trips):
        assert reasons[i] == brute_reason(t), t
    kept = silver_clean(bronze).collect()
    expected_kept = [t for t in trips if brute_reason(t) is None]
    assert len(kept) == len(expected_kept)
    assert silver_rejects(bronze).count() == len(trips) - len(expected_kept)
    assert sorted(r["passenger_count"] for r in kept) == sorted(int(t[4]) for t in expected_kept)
    nan_kept = sum(1 for t in expected_kept if math.isnan(t[5]))
    assert sum(1 for r in kept if math.isnan(r["total_amount"])) == nan_kept
