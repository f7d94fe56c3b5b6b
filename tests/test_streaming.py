import uuid

from medallion.jobs import work_root
from medallion.operators.conform import conform
from medallion.operators.quality import silver_clean
from medallion.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from medallion.streaming import flows
from tests.conftest import landing_rows
from tests.test_conform import second_layout


def test_stream_restart_neither_repeats_nor_loses(spark):
    root = f"{work_root(spark)}/test-stream/{uuid.uuid4().hex}"
    first = landing_rows(
        spark,
        [
            ("2023-01", 1, "2023-01-10 00:00:00", "2023-01-10 00:10:00", 1.0, 10.0),
            ("2023-01", 1, "2023-01-10 00:00:00", "2023-01-10 00:10:00", 1.0, 10.0),
            ("2023-05", 2, "2023-05-02 12:00:00", "2023-05-02 12:10:00", 0.0, 5.0),
            ("/l/green_tripdata_2023-01.parquet", 1, "2023-01-10 00:00:00", None, 1.0, 1.0),
        ],
    )
    second = second_layout(spark, "2023-03", cbd=1.0)
    folders = {"a": f"{root}/landing/a", "b": f"{root}/landing/b"}
    first.limit(0).write.parquet(folders["a"])
    second.limit(0).write.parquet(folders["b"])
    schemas = {"a": first.schema, "b": second.schema}
    bronze_path, silver_path, result = f"{root}/bronze", f"{root}/silver", f"{root}/result"

    def run():
        streams = [
            flows.landing_stream(spark, folders[k], schemas[k], max_files_per_trigger=1) for k in "ab"
        ]
        flows.start_bronze_stream(streams, bronze_path, f"{root}/ck/bronze").awaitTermination()
        flows.start_silver_stream(spark, bronze_path, silver_path, f"{root}/ck/silver").awaitTermination()
        flows.start_aggregate_stream(
            spark, silver_path, flows.running_monthly_average, result, f"{root}/ck/result"
        ).awaitTermination()

    first.repartition(2).write.mode("append").parquet(folders["a"])
    run()
    second.write.mode("append").parquet(folders["b"])
    run()
    run()

    bronze = flows.read_layer(spark, bronze_path, BRONZE_SCHEMA)
    expected = conform(first, with_stamp=False).unionByName(conform(second, with_stamp=False))
    cols = [c for c in BRONZE_SCHEMA.fieldNames() if c != "dat_import"]
    assert sorted(map(tuple, bronze.select(*cols).collect())) == sorted(
        map(tuple, expected.select(*cols).collect())
    )
    silver = flows.read_layer(spark, silver_path, SILVER_SCHEMA)
    assert sorted(map(tuple, silver.collect())) == sorted(map(tuple, silver_clean(bronze).collect()))
    means = {r["des_mes"]: r["val_media_total_mes"] for r in spark.read.parquet(result).collect()}
    assert means == {1: 10.0, 3: 12.5}


def test_hourly_windows_follow_pickup_time(spark):
    rows = landing_rows(
        spark,
        [
            ("2023-05", 1, "2023-05-02 12:00:00", "2023-05-02 12:10:00", 2.0, 5.0),
            ("2023-05", 1, "2023-05-02 12:59:59", "2023-05-02 13:10:00", 3.0, 6.0),
            ("2023-05", 1, "2008-12-31 06:30:00", "2008-12-31 06:40:00", 1.0, 1.0),
        ],
    )
    out = flows.hourly_windows(silver_clean(conform(rows))).orderBy("window_start").collect()
    assert [(r["trips"], r["passengers"], r["revenue"]) for r in out] == [(1, 1, 1.0), (2, 5, 11.0)]
    assert out[1]["window_end"].hour == 13


def test_stop_between_micro_batches_then_resume(spark):
    import time

    root = f"{work_root(spark)}/test-stream/{uuid.uuid4().hex}"
    trips = [
        (f"{period}", 1, f"{period}-02 10:{i:02d}:00", f"{period}-02 10:{i + 1:02d}:00", 1.0, float(i))
        for period in ("2023-01", "2023-02", "2023-03", "2023-04")
        for i in range(5)
    ]
    rows = landing_rows(spark, trips)
    folder = f"{root}/landing"
    rows.repartition(4, "source_file").write.parquet(folder)
    bronze_path, ck = f"{root}/bronze", f"{root}/ck"

    def stream():
        return [flows.landing_stream(spark, folder, max_files_per_trigger=1)]

    q = flows.start_bronze_stream(stream(), bronze_path, ck, available_now=False, interval="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in q.recentProgress):
        time.sleep(0.2)
    q.stop()
    partial = flows.read_layer(spark, bronze_path, BRONZE_SCHEMA).count()
    assert 0 < partial <= len(trips)
    flows.start_bronze_stream(stream(), bronze_path, ck).awaitTermination()
    bronze = flows.read_layer(spark, bronze_path, BRONZE_SCHEMA)
    cols = [c for c in BRONZE_SCHEMA.fieldNames() if c != "dat_import"]
    expected = conform(rows, with_stamp=False)
    assert sorted(map(tuple, bronze.select(*cols).collect())) == sorted(
        map(tuple, expected.select(*cols).collect())
    )
