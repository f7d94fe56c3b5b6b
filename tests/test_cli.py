import os

from medallion.__main__ import main, report_names


def test_report_writes_rows(spark, data_root, tmp_path):
    out = str(tmp_path / "monthly")
    main(["report", "monthly_average", "--landing", os.path.join(data_root, "sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 6 and set(rows[0].asDict()) == {"des_mes", "val_media_total_mes"}


def test_refresh_builds_the_layers(spark, data_root, tmp_path):
    location = str(tmp_path / "taxi")
    main([
        "refresh", "--landing", os.path.join(data_root, "sf0.001"), "--database", "cli_refresh",
        "--location", location, "--reload", "2023-01", "--reload", "2023-05",
    ])
    names = {r["tableName"] for r in spark.sql("SHOW TABLES IN cli_refresh").collect()}
    assert names == {"bronze_taxi", "silver_taxi", "gold_media_valor_total_mes", "gold_media_passageiros_hora"}


def test_every_report_is_offered():
    names = report_names()
    assert "load_request_replay" in names and "layers" not in names and len(names) >= 45


def test_stream_ingests_and_resumes(spark, tmp_path):
    from medallion.schema import BRONZE_SCHEMA, SILVER_SCHEMA
    from medallion.streaming import flows
    from tests.conftest import landing_rows

    folder, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    jan = landing_rows(spark, [("2023-01", 1, "2023-01-02 10:00:00", "2023-01-02 10:05:00", 1.0, 4.0)])
    jan.write.parquet(folder)
    main(["stream", "--landing", folder, "--lake", lake])
    feb = landing_rows(spark, [("2023-02", 2, "2023-02-02 10:00:00", None, 1.0, 6.0)])
    feb.write.mode("append").parquet(folder)
    main(["stream", "--landing", folder, "--lake", lake, "--max-files", "1"])
    bronze = flows.read_layer(spark, f"{lake}/bronze", BRONZE_SCHEMA)
    assert sorted((r["month"], r["total_amount"]) for r in bronze.collect()) == [("01", 4.0), ("02", 6.0)]
    silver = flows.read_layer(spark, f"{lake}/silver", SILVER_SCHEMA)
    assert [r["month"] for r in silver.collect()] == [1]
