"""Rewrites keep what was there before, merged files keep every row, and new columns leave old files alone."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from medallion.operators import metrics
from medallion.operators.conform import ExtraColumnError
from medallion.plans import compaction, loads, tables
from medallion.schema import BRONZE_COLUMNS
from tests.conftest import landing_rows
from tests.test_loads import trips

T0, T1 = datetime(2024, 2, 1), datetime(2024, 3, 1)


@pytest.fixture
def first(spark):
    return landing_rows(spark, trips("2023-01", 3) + trips("2023-05", 4) + trips("2022-05", 2))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def data_files(folder):
    """Path, size and time of every data file below a folder."""
    found = [os.path.join(at, n) for at, _, names in os.walk(folder.removeprefix("file:")) for n in names]
    return {p: (os.stat(p).st_size, os.stat(p).st_mtime_ns) for p in found if p.endswith(".parquet")}


def failing(df, column="total_amount"):
    """The same rows, of which those of the last month can't be computed."""
    last = df.agg(F.max("month")).first()[0]
    broken = F.when(F.col("month") == last, F.raise_error(F.lit("made to fail")).cast("double"))
    return df.orderBy("month").withColumn(column, broken.otherwise(F.col(column)))


def test_results_taken_before_a_rebuild_stay_readable(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    before = loads.silver_rebuild(spark, lake)
    average, bronze = metrics.monthly_average(before), spark.table(lake.bronze)
    want = {5: 10.0, 1: 10.0}
    loads.full_load(spark, lake, [landing_rows(spark, trips("2023-05", 1, amount=70.0))], stamp=T1)
    loads.silver_rebuild(spark, lake)
    assert {r.des_mes: r.val_media_total_mes for r in average.collect()} == want
    assert bronze.count() in (1, 9) and before.count() == 9
    assert metrics.monthly_average(spark.table(lake.silver)).collect()[0].val_media_total_mes == 70.0
    figures = loads.silver_figures_by_version(spark, lake).collect()
    assert [(r.version, r.des_mes, r.num_qtd_corridas, r.is_current) for r in figures] == [
        (1, 1, 3, False), (1, 5, 6, False), (2, 5, 1, True),
    ]


def test_a_broken_rewrite_leaves_the_table_and_makes_no_version(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    silver = loads.silver_rebuild(spark, lake)
    want = rows(silver)
    with pytest.raises(PySparkException):
        tables.overwrite(spark, failing(silver), lake.silver)
    assert rows(spark.table(lake.silver).select(*silver.columns)) == want
    assert list(tables.versions(spark, lake.silver)) == [1]
    with pytest.raises(ValueError):
        tables.read_version(spark, lake.silver, 2)
    # the next rewrite doesn't meet what the broken one has left
    assert rows(loads.silver_rebuild(spark, lake)) == want
    assert tables.current_version(spark, lake.silver) == 3


def test_a_table_may_change_its_columns(spark, lake):
    lake.ensure_database(spark)
    name = lake.qualified("notes")
    tables.overwrite(spark, spark.range(3), name, partition_by=())
    out = tables.overwrite(spark, spark.range(2).selectExpr("id AS other", "'x' AS text"), name, partition_by=())
    assert out.columns == ["other", "text"] and out.count() == 2
    assert tables.read_version(spark, name, 2).count() == 2


def test_merging_small_files_keeps_every_row(spark, lake, first):
    for stamp in (T0, T1, T1):
        loads.append_load(spark, lake, [first.repartition(4)], stamp=stamp)
    loads.append_load(spark, lake, [landing_rows(spark, trips("2023-06", 5)).coalesce(1)], stamp=T0)
    bronze = spark.table(lake.bronze)
    want, june = rows(bronze), rows(bronze.where("month = '06'").select("_metadata.file_path"))
    found = compaction.compact(spark, lake.bronze).collect()
    assert {r.files_after for r in found} == {1}
    assert {(r.year, r.month): (r.rows, r.files_before > 1) for r in found} == {
        ("2022", "05"): (6, True), ("2023", "01"): (9, True), ("2023", "05"): (12, True), ("2023", "06"): (5, False),
    }
    merged = spark.table(lake.bronze)
    assert rows(merged) == want
    assert rows(merged.where("month = '06'").select("_metadata.file_path")) == june
    # later loads go on from there, and a second run finds nothing to do
    loads.append_load(spark, lake, [first.where(F.col("source_file").contains("2023-01"))], stamp=T1)
    assert spark.table(lake.bronze).count() == len(want) + 3
    loads.period_reload(spark, lake, [first], ["2023-05"], stamp=T1)
    assert spark.table(lake.bronze).where("year = '2023' AND month = '05'").count() == 4


@pytest.mark.parametrize("step", ["_merged", "point_partition"])
def test_merging_that_is_stopped_loses_and_doubles_nothing(spark, lake, first, monkeypatch, step):
    for _ in range(2):
        loads.append_load(spark, lake, [first.repartition(4)], stamp=T0)
    want = rows(spark.table(lake.bronze))
    work, calls = getattr(compaction, step), []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        return work(*args)

    monkeypatch.setattr(compaction, step, stops)
    with pytest.raises(InterruptedError):
        compaction.compact(spark, lake.bronze)
    assert rows(spark.table(lake.bronze)) == want
    monkeypatch.undo()
    assert {r.files_after for r in compaction.compact(spark, lake.bronze).collect()} == {1}
    assert rows(spark.table(lake.bronze)) == want


def test_merged_files_keep_near_the_target_size(spark, lake, first):
    many = first.crossJoin(spark.range(3000)).drop("id").withColumn("trip_distance", F.rand(1)).repartition(12)
    loads.append_load(spark, lake, [many], stamp=T0)
    target = 40_000
    found = compaction.compact(spark, lake.bronze, target_bytes=target).collect()
    assert all(1 <= r.files_after <= 1 + r.bytes_after / (target / 2) for r in found)
    sizes = compaction.file_sizes(spark.table(lake.bronze)).collect()
    assert max(r.bytes for r in sizes) <= 2 * target and len(sizes) > 3


def test_files_of_stopped_stream_batches_are_left_out(spark, lake, first, tmp_path):
    """A folder as a stream leaves it: its rows, and a made-up file that no finished batch wrote."""
    loads.full_load(spark, lake, [first], stamp=T0)
    committed = spark.table(lake.bronze).select(*BRONZE_COLUMNS)
    folder = str(tmp_path / "bronze")
    committed.coalesce(1).write.partitionBy("year", "month").parquet(folder)
    good = spark.read.schema(committed.schema).parquet(folder)
    want = rows(good.select(*BRONZE_COLUMNS))
    part = next((tmp_path / "bronze" / "year=2023" / "month=05").glob("*.parquet"))
    shutil.copy(part, part.with_name("stray.parquet"))
    streamed = tables.Lakehouse(f"{lake.database}_s", f"{lake.location}_s")
    streamed.ensure_database(spark)
    tables.attach_folder(spark, good, streamed.bronze, folder)
    assert spark.table(streamed.bronze).count() == 13
    compaction.compact(spark, streamed.bronze, good)
    assert rows(spark.table(streamed.bronze).select(*BRONZE_COLUMNS)) == want


def test_file_layout_equals_the_files_on_disk(spark, lake, first):
    loads.full_load(spark, lake, [first.repartition(3)], stamp=T0)
    want = {}
    for path, (size, _) in data_files(lake.location).items():
        *_, year, month, _ = path.split("/")
        files, total = want.get((year[5:], month[6:]), (0, 0))
        want[year[5:], month[6:]] = files + 1, total + size
    found = compaction.file_layout(spark.table(lake.bronze)).collect()
    assert {(r.year, r.month): (r.files, r.bytes) for r in found} == want
    assert sum(r.rows for r in found) == 9


def test_a_declared_column_leaves_stored_files_alone(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0, optional=())
    assert "cbd_congestion_fee" not in spark.table(lake.bronze).columns
    before = data_files(lake.location)
    later = landing_rows(spark, trips("2023-06", 2)).withColumn("CBD_Congestion_Fee", F.lit(0.75))
    with pytest.raises(ExtraColumnError):
        loads.append_load(spark, lake, [later], stamp=T1)
    assert data_files(lake.location) == before and "cbd_congestion_fee" not in spark.table(lake.bronze).columns
    fee = [("cbd_congestion_fee", DoubleType())]
    loads.append_load(spark, lake, [later], stamp=T1, new_columns=fee)
    # files without the column are accepted afterwards, and a second declaration changes nothing
    loads.append_load(spark, lake, [first], stamp=T1, new_columns=fee)
    found = spark.table(lake.bronze).groupBy("dat_import", "cbd_congestion_fee").count().collect()
    assert {tuple(r) for r in found} == {(T0, None, 9), (T1, 0.75, 2), (T1, None, 9)}
    assert data_files(lake.location).items() >= before.items()
    with pytest.raises(ValueError, match="double"):
        loads.append_load(spark, lake, [later], new_columns=[("cbd_congestion_fee", StringType())])
