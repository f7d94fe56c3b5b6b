r"""Command line: run the refresh or one report as a Spark application.

    spark-submit --py-files medallion.zip medallion/__main__.py refresh \
        --landing /data/landing --database taxi --location hdfs:///warehouse/taxi \
        --reload 2023-01 --reload 2023-05
    python -m medallion report monthly_average --landing /data/landing --output /out/monthly

``refresh`` reads the landing tables of the folder (``trip_records``, ``trip_records_v2``,
``trip_redeliveries``, ``landing_files``), fully loads bronze, reloads the given periods
from the redeliveries, rebuilds silver and publishes the gold views in the database.
``refresh-files`` does the same from a folder tree of monthly files. With ``--period`` it
reloads only those months and leaves all others as they are.
``stream`` processes the files that have arrived in the landing folders (one folder per
file layout) into bronze and silver folders, resuming from its checkpoints.
``report`` runs one job of :mod:`medallion.jobs` and writes its rows as Parquet (or
shows them when no output is given).
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from medallion import jobs
from medallion.plans import loads
from medallion.plans.tables import Lakehouse
from medallion.streaming import flows


def report_names() -> list[str]:
    """Names of the jobs that take (spark, folder) and return a DataFrame."""
    helpers = {
        "use_utc", "work_root", "new_lake", "table", "first_delivery", "redelivery_files",
        "build_layers", "layers", "conform_periods", "cut_lineage", "register_layers", "landing_state",
    }
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and name not in helpers
    )


def run_streams(spark, folders: list[str], lake: str, max_files: int | None) -> None:
    """Process the files that have arrived: landing to bronze, then bronze to silver."""
    layouts = [
        flows.landing_stream(spark, folder, max_files_per_trigger=max_files) for folder in folders
    ]
    flows.start_bronze_stream(
        layouts, f"{lake}/bronze", f"{lake}/_checkpoints/bronze"
    ).awaitTermination()
    flows.start_silver_stream(
        spark, f"{lake}/bronze", f"{lake}/silver", f"{lake}/_checkpoints/silver",
        max_files_per_trigger=max_files,
    ).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="medallion")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="full load, period reload, silver, gold views")
    refresh.add_argument("--landing", required=True, help="folder of the landing tables")
    refresh.add_argument("--database", required=True)
    refresh.add_argument("--location", help="shared folder for the database's tables")
    refresh.add_argument("--reload", action="append", default=[], help="period YYYY-MM to reload")
    refresh.add_argument(
        "--layout", default=jobs.LANDING_LAYOUT, help="as_read, rebalance or spread:N"
    )
    files = sub.add_parser("refresh-files", help="refresh from a folder of monthly files, all or chosen months")
    files.add_argument("--folder", required=True, help="folder tree of yellow_tripdata_YYYY-MM.parquet files")
    files.add_argument("--database", required=True)
    files.add_argument("--location", help="shared folder for the database's tables")
    files.add_argument("--period", action="append", default=[], help="month YYYY-MM to reload; all if absent")
    stream = sub.add_parser("stream", help="ingest newly arrived landing files into bronze and silver")
    stream.add_argument(
        "--landing", action="append", required=True, help="landing folder, one per file layout"
    )
    stream.add_argument("--lake", required=True, help="folder for bronze, silver and checkpoints")
    stream.add_argument("--max-files", type=int, help="files per micro-batch")
    report = sub.add_parser("report", help="run one report and write or show its rows")
    report.add_argument("name", choices=report_names())
    report.add_argument("--landing", required=True)
    report.add_argument("--output", help="Parquet folder for the rows; shown when absent")
    report.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"medallion-{args.command}").getOrCreate()
    jobs.use_utc(spark)
    if args.command == "refresh":
        lake = Lakehouse(database=args.database, location=args.location)
        loads.refresh_all(
            spark,
            lake,
            jobs.first_delivery(spark, args.landing),
            [jobs.table(spark, args.landing, jobs.REDELIVERY)],
            args.reload,
            files=jobs.redelivery_files(spark, args.landing),
            layout=args.layout,
        )
        return
    if args.command == "refresh-files":
        lake = Lakehouse(database=args.database, location=args.location)
        if args.period:
            loads.refresh_periods(spark, lake, args.folder, args.period)
        else:
            loads.refresh_folder(spark, lake, args.folder)
        return
    if args.command == "stream":
        run_streams(spark, args.landing, args.lake.rstrip("/"), args.max_files)
        return
    df = getattr(jobs, args.name)(spark, args.landing)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
