from datetime import datetime

import pytest
from pyspark.sql import functions as F

from medallion.operators.quality import silver_clean
from medallion.plans import loads
from medallion.plans.tables import list_objects
from tests.conftest import landing_path, landing_rows

T0 = datetime(2024, 2, 1)
T1 = datetime(2024, 3, 1)


def trips(period, n, amount=10.0, hour=10):
    day = f"{period}-02" if not period.startswith("2008") else "2008-12-31"
    return [
        (period, 1, f"{day} {hour:02d}:{i:02d}:00", f"{day} {hour:02d}:{i + 1:02d}:00", 1.0, amount)
        for i in range(n)
    ]


@pytest.fixture
def first(spark):
    return landing_rows(spark, trips("2023-01", 3) + trips("2023-05", 4) + trips("2022-05", 2))


def listing(spark, periods, folder="/landing/yellow"):
    return spark.createDataFrame(
        [(landing_path(p, folder), 1, None) for p in periods],
        "file_path string, byte_size bigint, modified_at timestamp",
    )


def per_period(df):
    return {
        (r["year"], r["month"]): (r["n"], r["stamp"])
        for r in df.groupBy("year", "month")
        .agg(F.count("*").alias("n"), F.max("dat_import").alias("stamp"))
        .collect()
    }


def test_full_load_then_period_reload(spark, lake, first):
    bronze = loads.full_load(spark, lake, [first], stamp=T0)
    assert per_period(bronze) == {("2023", "01"): (3, T0), ("2023", "05"): (4, T0), ("2022", "05"): (2, T0)}
    corrected = landing_rows(spark, trips("2023-05", 2, amount=99.0), folder="/landing/yellow/redelivery")
    after = loads.period_reload(
        spark, lake, [corrected], ["2023-05"],
        files=listing(spark, ["2023-05"], "/landing/yellow/redelivery"), stamp=T1,
    )
    assert per_period(after) == {("2023", "01"): (3, T0), ("2023", "05"): (2, T1), ("2022", "05"): (2, T0)}
    assert {r["total_amount"] for r in after.where("month = '05' AND year = '2023'").collect()} == {99.0}
    assert after.columns[-3:] == ["year", "month", "dat_import"]


def test_reload_rerun_gives_same_rows(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    once = loads.period_reload(spark, lake, [first], ["2023-05", "2023-05"], stamp=T1)
    a = sorted(tuple(r) for r in once.drop("dat_import").collect())
    twice = loads.period_reload(spark, lake, [first], ["2023-05"], stamp=datetime(2024, 4, 1))
    b = sorted(tuple(r) for r in twice.drop("dat_import").collect())
    assert a == b and len(a) == 9


def test_incremental_first_load_creates_bronze(spark, lake, first):
    out = loads.period_reload(spark, lake, [first], ["2023-01"], stamp=T0)
    assert per_period(out) == {("2023", "01"): (3, T0)}


def test_empty_month_is_cleared(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    empty = first.where(F.lit(False))
    out = loads.period_reload(
        spark, lake, [empty], ["2023-05"], files=listing(spark, ["2023-05"]), stamp=T1
    )
    assert set(per_period(out)) == {("2023", "01"), ("2022", "05")}


@pytest.mark.parametrize("bad", [None, [], ["2023-5"], ["2023-05", "bad"]])
def test_bad_request_leaves_table_untouched(spark, lake, first, bad):
    loads.full_load(spark, lake, [first], stamp=T0)
    with pytest.raises(ValueError):
        loads.period_reload(spark, lake, [first], bad, stamp=T1)
    assert per_period(spark.table(lake.bronze))[("2023", "05")] == (4, T0)


def test_missing_file_fails_before_writing(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    with pytest.raises(FileNotFoundError, match="2023-07"):
        loads.period_reload(spark, lake, [first], ["2023-05", "2023-07"], stamp=T1)
    assert per_period(spark.table(lake.bronze))[("2023", "05")] == (4, T0)


def test_missing_column_fails_before_writing(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    with pytest.raises(ValueError, match="total_amount"):
        loads.full_load(spark, lake, [first.drop("total_amount")], stamp=T1)
    assert per_period(spark.table(lake.bronze))[("2023", "05")] == (4, T0)


def test_full_load_replaces_earlier_bronze(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    only_jan = first.where(F.col("source_file").contains("2023-01"))
    out = loads.full_load(spark, lake, [only_jan], stamp=T1)
    assert per_period(out) == {("2023", "01"): (3, T1)}


def test_appends_keep_earlier_rows(spark, lake, first):
    loads.append_load(spark, lake, [first], stamp=T0)
    out = loads.append_load(spark, lake, [first], stamp=T1)
    got = out.groupBy("year", "month", "dat_import").count().collect()
    assert len(got) == 6 and out.count() == 18


def test_silver_refresh_rewrites_only_listed_periods(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    silver = loads.silver_rebuild(spark, lake)

    def files(df):
        return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}

    kept_before = files(silver.where("NOT (year = 2023 AND month = 5)"))
    may = landing_rows(spark, trips("2023-05", 1, amount=7.0))
    loads.period_reload(spark, lake, [may], ["2023-05"], stamp=T1)
    out = loads.silver_refresh_periods(spark, lake, ["2023-05"])
    assert files(out.where("NOT (year = 2023 AND month = 5)")) == kept_before
    rebuilt = silver_clean(spark.table(lake.bronze))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in rebuilt.collect())
    got = {(r["year"], r["month"]): r["n"] for r in out.groupBy("year", "month").agg(F.count("*").alias("n")).collect()}
    assert got == {(2023, 1): 3, (2023, 5): 1, (2022, 5): 2}


def test_views_follow_silver_and_namespace_lists_layers(spark, lake, first):
    loads.full_load(spark, lake, [first], stamp=T0)
    loads.silver_rebuild(spark, lake)
    schema = loads.publish_gold_views(spark, lake).collect()
    assert [(r["column_name"], r["data_type"]) for r in schema if r["view_name"] == lake.monthly_view_name] == [
        ("des_mes", "int"), ("val_media_total_mes", "double"), ("dat_import", "timestamp")
    ]
    before = spark.table(lake.monthly_view).count()
    loads.period_reload(spark, lake, [first], ["2023-05"], stamp=T1)
    loads.silver_rebuild(spark, lake)
    assert spark.table(lake.monthly_view).count() == before + 1
    objects = {(r["name"], r["kind"]) for r in list_objects(spark, lake.database).collect()}
    assert objects == {
        ("bronze_taxi", "table"),
        ("silver_taxi", "table"),
        ("gold_media_valor_total_mes", "view"),
        ("gold_media_passageiros_hora", "view"),
    }


def test_refresh_all_runs_every_stage(spark, lake, first):
    corrected = landing_rows(spark, trips("2023-01", 1, amount=50.0), folder="/landing/yellow/redelivery")
    result = loads.refresh_all(spark, lake, [first], [corrected], ["2023-01"])
    rows = result.monthly_view.orderBy("des_mes", "dat_import").collect()
    assert [r["des_mes"] for r in rows] == [1, 5]
    assert rows[0]["val_media_total_mes"] == 50.0


def test_unknown_mode_is_rejected():
    assert loads.normalise_mode(" Incremental ") == "incremental"
    assert loads.normalise_mode(None) == "full"
    with pytest.raises(ValueError):
        loads.normalise_mode("incremntal")


def _files_per_partition(spark, table):
    return {
        (r["year"], r["month"]): r["files"]
        for r in spark.table(table)
        .select("year", "month", F.input_file_name().alias("f"))
        .groupBy("year", "month")
        .agg(F.countDistinct("f").alias("files"))
        .collect()
    }


def test_rebalance_layout_writes_one_file_per_period(spark, lake, first):
    interleaved = first.repartition(4)
    loads.full_load(spark, lake, [interleaved], stamp=T0, layout="rebalance")
    assert set(_files_per_partition(spark, lake.bronze).values()) == {1}
    with pytest.raises(ValueError):
        loads.full_load(spark, lake, [first], stamp=T0, layout="round_robin")


def test_default_layout_adds_no_shuffle(spark, first):
    from medallion.operators.conform import conform_all

    plain = loads.arrange(conform_all([first], T0), "as_read")
    text = spark._jvm.PythonSQLUtils.explainString(plain._jdf.queryExecution(), "simple")
    assert "Exchange" not in text
    balanced = loads.arrange(conform_all([first], T0), "rebalance")
    text = spark._jvm.PythonSQLUtils.explainString(balanced._jdf.queryExecution(), "simple")
    assert "REBALANCE_PARTITIONS_BY_COL" in text


def test_broadcast_only_below_the_bound(spark):
    from medallion.plans.tables import broadcast_if_small

    small = spark.range(3)
    assert "broadcast" in broadcast_if_small(small, 10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(small, 2)._jdf.queryExecution().logical().toString().lower()


def test_stamp_may_be_a_column(spark, lake, first):
    out = loads.full_load(spark, lake, [first], stamp=F.lit(T0))
    assert {r[0] for r in out.select("dat_import").distinct().collect()} == {T0}
    out = loads.period_reload(spark, lake, [first], ["2023-05"], stamp=F.lit(T1))
    assert per_period(out)[("2023", "05")] == (4, T1)


def test_empty_landing_gives_empty_layers(spark, lake, first):
    from medallion.operators import metrics

    empty = first.where(F.lit(False))
    bronze = loads.full_load(spark, lake, [empty], stamp=T0)
    assert bronze.count() == 0
    silver = loads.silver_rebuild(spark, lake)
    assert silver.count() == 0
    assert metrics.monthly_average(silver).count() == 0
    assert metrics.daypart_demand(silver).count() == 0
    loads.publish_gold_views(spark, lake)
    assert spark.table(lake.hourly_view).count() == 0


def test_spread_layout_deals_rows_into_n_tasks(spark, lake, first):
    arranged = loads.arrange(first, "spread:3")
    assert arranged.rdd.getNumPartitions() == 3
    loads.full_load(spark, lake, [first], stamp=T0, layout="spread:2")
    assert max(_files_per_partition(spark, lake.bronze).values()) <= 2
    for bad in ("spread:0", "spread:x", "spread"):
        with pytest.raises(ValueError):
            loads.arrange(first, bad)


def test_full_load_equals_month_by_month_loads(spark, first):
    from medallion.jobs import new_lake

    full_lake, monthly_lake = new_lake(spark, "full"), new_lake(spark, "monthly")
    full = loads.full_load(spark, full_lake, [first], stamp=T0).drop("dat_import")
    for period in ("2022-05", "2023-01", "2023-05"):
        monthly = loads.period_reload(spark, monthly_lake, [first], [period], stamp=T1)
    monthly = monthly.drop("dat_import")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, monthly.collect()))
