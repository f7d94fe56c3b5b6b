"""The two published gold views: the metrics by load stamp, over the silver table.

The views are not materialised: each read aggregates silver as it is then. Both
split their groups by load stamp, so a month loaded at two times shows twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from medallion.operators.metrics import HOURLY_BY_IMPORT_SQL, MAY, MONTHLY_BY_IMPORT_SQL

def monthly_view_sql(source: str) -> str:
    return MONTHLY_BY_IMPORT_SQL.format(source=source)


def hourly_view_sql(source: str, month: int = MAY) -> str:
    return HOURLY_BY_IMPORT_SQL.format(source=source, month=int(month))


def view_schemas(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    """One row per view column: view_name, column_name, ordinal (1-based), data_type.

    Reads catalog metadata only.
    """
    rows = []
    for v in views:
        for i, f in enumerate(spark.table(v).schema.fields, start=1):
            rows.append((v.split(".")[-1], f.name, i, f.dataType.simpleString()))
    schema = StructType(
        [
            StructField("view_name", StringType()),
            StructField("column_name", StringType()),
            StructField("ordinal", IntegerType()),
            StructField("data_type", StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
