"""Catalog objects of the layers and the four ways they are written.

Tables are Parquet, partitioned by ``year`` and ``month``, in a database whose
location is a shared storage folder given by the caller, so every executor of a
cluster writes to and reads from the same place.

- ``append``: add rows, creating the table on first use.
- ``overwrite``: replace the whole table. Each rewrite is a version in a folder of its
  own, to which the table is pointed once it is complete. A stopped rewrite leaves the
  table as it was, and earlier versions and results taken from them stay readable.
- ``replace_partitions``: replace exactly the listed periods, keeping the others.
  Parquet tables have no ``replaceWhere``; a dynamic partition overwrite rewrites
  only the partitions present in the new rows, and requested periods that came
  with no rows are emptied explicitly. These writes change the current version and are
  not atomic: readers see no snapshot meanwhile and a failed write is repaired by
  rerunning it.
- ``publish_view``: create or replace a persistent view.

Tables are either pointed to a version as a whole, in one step (the default), or, with
``by_partition``, the catalog knows the folder of each partition, so that one partition
can be pointed elsewhere.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from medallion.functions import periods as P
from medallion.schema import PARTITION_COLUMNS

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
# Whether the catalog of a new table knows the folder of each partition.
BY_PARTITION_KEY = "spark.sql.hive.manageFilesourcePartitions"
# How many partitions' files a write task keeps open side by side. Without this, Spark sorts
# all rows of a task by partition before it writes them, in memory or spilled to disk. A task
# that meets more partitions sorts only the rows that are left then.
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _escaped(path: str) -> str:
    return path.replace("'", "\\'")


@dataclass(frozen=True)
class Lakehouse:
    """Names and storage of one deployment of the layers.

    ``location`` is the shared folder that holds the database's tables; without it
    tables go to the catalog's default warehouse.
    """

    database: str
    location: str | None = None
    bronze_name: str = "bronze_taxi"
    silver_name: str = "silver_taxi"
    rejects_name: str = "silver_rejects"
    totals_name: str = "gold_totals"
    log_name: str = "refresh_log"
    monthly_view_name: str = "gold_media_valor_total_mes"
    hourly_view_name: str = "gold_media_passageiros_hora"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    @property
    def bronze(self) -> str:
        return self.qualified(self.bronze_name)

    @property
    def silver(self) -> str:
        return self.qualified(self.silver_name)

    @property
    def rejects(self) -> str:
        return self.qualified(self.rejects_name)

    @property
    def totals(self) -> str:
        return self.qualified(self.totals_name)

    @property
    def monthly_view(self) -> str:
        return self.qualified(self.monthly_view_name)

    @property
    def hourly_view(self) -> str:
        return self.qualified(self.hourly_view_name)

    def ensure_database(self, spark: SparkSession) -> None:
        """Create the database if absent, at the shared location when one is given."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}{where}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")


@contextlib.contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with a session setting, restoring the caller's."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def unsorted_writes(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Write partitioned rows in the order they come in, without sorting them first."""
    return _setting(spark, OPEN_FILES_KEY, str(OPEN_FILES))


def _files(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def home_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds all versions of a table."""
    database, name = table.rsplit(".", 1)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"


def versions(spark: SparkSession, table: str, complete: bool = True) -> dict[int, str]:
    """Number and folder of each version of a table, oldest first.

    A version is complete once Spark has left its marker of a finished write there;
    rewrites that were stopped are included only with ``complete=False``.
    """
    pattern, files = _files(spark, f"{home_folder(spark, table)}/version=*{'/_SUCCESS' if complete else ''}")
    paths = [f.getPath() for f in files.globStatus(pattern) or []]
    folders = [str((p.getParent() if complete else p).toString()) for p in paths]
    return dict(sorted((int(f.rsplit("=", 1)[1]), f) for f in folders))


def current_version(spark: SparkSession, table: str) -> int:
    """The number of the version that the table's name reads."""
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").first()["data_type"]
    return int(place.rstrip("/").rsplit("=", 1)[1])


def read_version(spark: SparkSession, table: str, number: int) -> DataFrame:
    """One complete version of a table, whether or not it is the current one."""
    found = versions(spark, table)
    if number not in found:
        raise ValueError(f"{table} has no complete version {number}; it has {list(found)}")
    return spark.read.schema(spark.table(table).schema).parquet(found[number])


def write_version(spark: SparkSession, df: DataFrame, table: str, partition_by: Sequence[str]) -> str:
    """Write ``df`` as the next version of ``table`` without publishing it; returns its folder."""
    number = max(versions(spark, table, complete=False), default=0) + 1
    folder = f"{home_folder(spark, table)}/version={number}"
    with unsorted_writes(spark):
        df.write.partitionBy(*partition_by).parquet(folder)
    return folder


def _create(
    spark: SparkSession, table: str, schema: StructType, folder: str, partition_by: Sequence[str], by_partition: bool
) -> None:
    columns = [c for c in schema.names if c not in partition_by] + list(partition_by)
    fields = ", ".join(f"`{c}` {schema[c].dataType.simpleString()}" for c in columns)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    with _setting(spark, BY_PARTITION_KEY, str(by_partition).lower()):
        spark.sql(f"CREATE TABLE {_quote(table)} ({fields}) USING parquet{parts} LOCATION '{_escaped(folder)}'")
        if by_partition and partition_by:
            spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")


def _knows_partitions(spark: SparkSession, table: str) -> bool:
    """Whether the catalog knows the folder of each partition."""
    return not spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Partition Provider'").isEmpty()


def attach_folder(spark: SparkSession, rows: DataFrame, table: str, folder: str) -> None:
    """Register a layer folder that was written elsewhere, say by a stream, as a new ``table``.

    ``rows`` are read from that folder; each of their partitions stays where it is.
    """
    ensure_table(spark, rows, table, by_partition=True)
    parts = rows.select(*PARTITION_COLUMNS).distinct().collect()
    places = [
        f"PARTITION ({_partition_spec(p.asDict())}) LOCATION '{_escaped(folder)}/{'/'.join(f'{k}={v}' for k, v in p.asDict().items())}'"
        for p in parts
    ]
    if places:
        spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS {' '.join(places)}")


def add_columns(spark: SparkSession, table: str, columns: Sequence[tuple[str, DataType]]) -> None:
    """Define further columns of ``table``; stored rows read NULL there."""
    fields = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in columns)
    spark.sql(f"ALTER TABLE {_quote(table)} ADD COLUMNS ({fields})")


def point_partition(spark: SparkSession, table: str, spec: dict[str, object], folder: str) -> None:
    """Let one partition of ``table`` read ``folder`` from now on."""
    spark.sql(f"ALTER TABLE {_quote(table)} PARTITION ({_partition_spec(spec)}) SET LOCATION '{_escaped(folder)}'")


def publish_version(
    spark: SparkSession,
    table: str,
    schema: StructType,
    folder: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    by_partition: bool = False,
) -> None:
    """Point ``table`` to the version in ``folder``, creating the table on first use.

    A table of the same columns changes over in one step of the catalog. Otherwise, and
    where the catalog knows each partition, the new table is complete under another name
    before it takes the place of the old one.
    """
    if not table_exists(spark, table):
        _create(spark, table, schema, folder, partition_by, by_partition)
        return
    now = {(f.name, f.dataType.simpleString()) for f in spark.table(table).schema}
    same = now == {(f.name, f.dataType.simpleString()) for f in schema}
    if same and not by_partition and not _knows_partitions(spark, table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{_escaped(folder)}'")
        return
    ready = f"{table}_next"
    drop_table(spark, ready)
    _create(spark, ready, schema, folder, partition_by, by_partition)
    drop_table(spark, table)
    spark.sql(f"ALTER TABLE {_quote(ready)} RENAME TO {_quote(table)}")


def ensure_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    by_partition: bool = False,
) -> None:
    """Register ``table`` with the columns of ``df`` if the catalog doesn't know it.

    Versions may exist already, written by a session whose catalog is gone. The table
    then is the latest complete one.
    """
    if table_exists(spark, table):
        return
    found = versions(spark, table)
    folder = found[max(found)] if found else write_version(spark, df.where("false"), table, partition_by)
    _create(spark, table, df.schema, folder, partition_by, by_partition)


def read_back(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """The table as just written, in the writer's column order.

    Partitioned tables store partition columns last; reading back in the order
    of the written DataFrame keeps each layer's published column order.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*columns)


def append(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    by_partition: bool = False,
) -> DataFrame:
    """Append rows under their partitions, creating the table on first use."""
    ensure_table(spark, df, table, partition_by, by_partition)
    with unsorted_writes(spark):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=False)
    return read_back(spark, table, df.columns)


def overwrite(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    by_partition: bool = False,
) -> DataFrame:
    """Replace the whole table with ``df``, its columns included, as a new version."""
    folder = write_version(spark, df, table, partition_by)
    publish_version(spark, table, df.schema, folder, partition_by, by_partition)
    return read_back(spark, table, df.columns)


def _partition_spec(values: dict[str, object]) -> str:
    def lit(v: object) -> str:
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"

    return ", ".join(f"`{k}` = {lit(v)}" for k, v in values.items())


def empty_partitions(spark: SparkSession, table: str, specs: Iterable[dict[str, object]]) -> None:
    """Leave no row in the partitions named by ``specs``."""
    known = _knows_partitions(spark, table)
    for spec in specs:
        part = f"{_quote(table)} {{}}PARTITION ({_partition_spec(spec)})"
        if known:
            spark.sql(f"ALTER TABLE {part.format('DROP IF EXISTS ')}")
        else:
            columns = ", ".join(f"`{c}`" for c in spark.table(table).columns if c not in spec)
            with _setting(spark, OVERWRITE_MODE_KEY, "static"):
                spark.sql(f"INSERT OVERWRITE {part.format('')} SELECT {columns} FROM {_quote(table)} WHERE false")


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    specs: Sequence[dict[str, object]],
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    probe: DataFrame | None = None,
    by_partition: bool = False,
) -> DataFrame:
    """Replace exactly the partitions in ``specs`` with the rows of ``df``.

    Rows outside ``specs`` are not written. Partitions in ``specs`` that receive no
    rows are dropped. The table is created if absent. Other partitions keep their
    files untouched. Rerunning after a failure converges to the same content.

    ``probe`` is the same rows before any write layout (a rebalance): the check of
    which partitions have rows then reads only the partition columns, without
    shuffling every row first.
    """
    keys = list(partition_by)
    wanted = F.lit(False)
    for spec in specs:
        cond = F.lit(True)
        for k in keys:
            cond = cond & (F.col(k) == F.lit(spec[k]))
        wanted = wanted | cond
    rows = df.where(wanted)
    ensure_table(spark, df, table, partition_by, by_partition)
    # Which requested partitions have rows: a distinct over the partition keys,
    # at most len(specs) small records reach the driver.
    probed = rows if probe is None else probe.where(wanted)
    present = {
        tuple(str(r[k]) for k in keys) for r in probed.select(*keys).distinct().collect()
    }
    target_cols = spark.table(table).columns
    with _setting(spark, OVERWRITE_MODE_KEY, "dynamic"), unsorted_writes(spark):
        if present:
            rows.select(*target_cols).write.insertInto(table, overwrite=True)
    empty = [s for s in specs if tuple(str(s[k]) for k in keys) not in present]
    if empty:
        empty_partitions(spark, table, empty)
    return read_back(spark, table, df.columns)


# Rows a per-period side may hold and still be broadcast: far above any real number
# of monthly periods, far below what a broadcast should carry.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Meant for small written tables (the count reads their metadata-sized data);
    beyond the bound the join is left to the planner, which shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def publish_view(spark: SparkSession, view: str, query: str) -> None:
    """Drop and recreate a persistent view; it reads its source at query time."""
    spark.sql(f"DROP VIEW IF EXISTS {_quote(view)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS {query}")


def list_objects(spark: SparkSession, database: str) -> DataFrame:
    """Tables and views of a database: ``name``, ``kind`` ('table' or 'view')."""
    tables = spark.sql(f"SHOW TABLES IN {_quote(database)}").where("NOT isTemporary")
    views = spark.sql(f"SHOW VIEWS IN {_quote(database)}").where("NOT isTemporary")
    view_names = views.select(F.col("viewName").alias("name"), F.lit(True).alias("is_view"))
    return (
        tables.select(F.col("tableName").alias("name"))
        .join(view_names, "name", "left")
        .select(
            "name",
            F.when(F.col("is_view"), F.lit("view")).otherwise(F.lit("table")).alias("kind"),
        )
        .orderBy("name")
    )


def partition_summary(spark: SparkSession, table: str, layer: str) -> DataFrame:
    """Rows and load stamps per partition of a layer."""
    return (
        spark.table(table)
        .groupBy(
            *P.period_keys(),
            F.col("dat_import"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer).alias("layer"), "year", "month", "dat_import", "rows")
    )
