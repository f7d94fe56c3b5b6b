"""Loads from real landing folders: drifting file schemas, decoys, missing periods."""

import pytest
from pyspark.sql import functions as F

from medallion.plans import loads
from medallion.sources.landing import list_files, scan_landing, scan_periods
from tests.conftest import landing_rows


def write_file(df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` in ``folder``."""
    tmp = folder / f".{name}.d"
    df.drop("source_file").coalesce(1).write.parquet(str(tmp))
    part = next(p for p in tmp.iterdir() if p.name.endswith(".parquet"))
    (folder / name).write_bytes(part.read_bytes())


@pytest.fixture
def landing(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    jan = landing_rows(spark, [("2023-01", 1, "2023-01-02 10:00:00", "2023-01-02 10:05:00", 0.9, 5.0)])
    write_file(jan, folder, "yellow_tripdata_2023-01.parquet")
    mar = landing_rows(spark, [("2023-03", 2, "2023-03-12 02:30:00", "2023-03-12 02:45:00", 2.0, 7.0)] * 2)
    drifted = mar.select(
        *[
            F.col(c).cast("int").alias("VendorID") if c == "vendorid"
            else F.col(c).alias("Airport_fee") if c == "airport_fee"
            else F.col(c).cast("int").alias("PULocationID") if c == "pulocationid"
            else F.col(c)
            for c in reversed(mar.columns)
        ]
    )
    write_file(drifted, folder, "yellow_tripdata_2023-03.parquet")
    write_file(jan, folder, "green_tripdata_2023-01.parquet")
    return str(folder)


def test_listing_reads_no_content(spark, landing):
    names = sorted(r["file_path"].rsplit("/", 1)[-1] for r in list_files(spark, landing).collect())
    assert names == [
        "green_tripdata_2023-01.parquet",
        "yellow_tripdata_2023-01.parquet",
        "yellow_tripdata_2023-03.parquet",
    ]


def test_full_load_from_folder_with_drift(spark, lake, landing):
    frames = scan_landing(spark, landing)
    assert len(frames) == 2
    bronze = loads.run_bronze(spark, lake, frames, " FULL ")
    got = sorted((r["year"], r["month"], r["vendorid"], r["passenger_count"]) for r in bronze.collect())
    assert got == [("2023", "01", 1, 0.9), ("2023", "03", 2, 2.0), ("2023", "03", 2, 2.0)]
    hours = {r["tpep_pickup_datetime"].hour for r in bronze.where("month = '03'").collect()}
    assert hours == {2}


def test_period_scan_from_folder(spark, lake, landing):
    loads.run_bronze(spark, lake, scan_landing(spark, landing), "full")
    frames = scan_periods(spark, landing, ["2023-03", "2023-03"])
    out = loads.run_bronze(spark, lake, frames, "Incremental", ["2023-03"])
    assert out.count() == 3
    with pytest.raises(FileNotFoundError, match="2023-07"):
        scan_periods(spark, landing, ["2023-03", "2023-07"])
    with pytest.raises(ValueError):
        loads.run_bronze(spark, lake, frames, "delta", ["2023-03"])


def test_one_footer_per_folder(spark, tmp_path, landing):
    other = tmp_path / "other"
    other.mkdir()
    rows = landing_rows(spark, [("2023-06", 1, "2023-06-02 10:00:00", "2023-06-02 10:05:00", 1.0, 3.0)])
    write_file(rows, other, "yellow_tripdata_2023-06.parquet")
    paths = [str(other / "yellow_tripdata_2023-06.parquet"), f"{landing}/yellow_tripdata_2023-01.parquet"]
    frames = scan_landing(spark, str(other), group_by="folder")
    assert len(frames) == 1 and frames[0].count() == 1
    from medallion.sources.landing import read_landing_files

    assert len(read_landing_files(spark, paths, group_by="folder")) == 1
    with pytest.raises(ValueError):
        read_landing_files(spark, paths, group_by="schema")


def test_refresh_from_a_folder_then_of_one_month(spark, lake, landing, tmp_path):
    full = loads.refresh_folder(spark, lake, landing)
    first = {(r["year"], r["month"]): r["dat_import"] for r in full.silver.collect()}
    assert set(first) == {(2023, 3)}  # January's only trip has no whole passenger
    def march_files(silver):
        return {r[0] for r in silver.where("month = 3").select("_metadata.file_path").collect()}

    kept = march_files(full.silver)

    corrected = tmp_path / "landing" / "later"
    corrected.mkdir()
    jan = landing_rows(spark, [("2023-01", 1, "2023-01-03 10:00:00", "2023-01-03 10:05:00", 1.0, 9.0)])
    write_file(jan, corrected, "yellow_tripdata_2023-01.parquet")
    with pytest.raises(FileNotFoundError, match="2023-02"):
        loads.refresh_periods(spark, lake, landing, ["2023-01", "2023-02"])
    after = loads.refresh_periods(spark, lake, landing, ["2023-01", "2023-01"])
    assert after.bronze.where("month = '01'").count() == 2
    stamps = {(r["year"], r["month"]): r["dat_import"] for r in after.silver.collect()}
    assert stamps[2023, 3] == first[2023, 3] and stamps[2023, 1] > first[2023, 3]
    assert march_files(after.silver) == kept
    assert after.monthly_view.where("des_mes = 1").count() == 1


def test_refresh_of_one_month_creates_the_tables(spark, lake, landing):
    made = loads.refresh_periods(spark, lake, landing, ["2023-03"])
    assert {r["month"] for r in made.bronze.collect()} == {"03"} and made.silver.count() == 2
