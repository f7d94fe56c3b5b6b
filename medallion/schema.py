"""Column definitions of the layers.

Landing files drift in name case, column order and numeric width, so the raw
layout is described by name and target type only; the conform step matches
names without regard to case and casts to these types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 19 columns every yellow-taxi landing file must carry, with their bronze types,
# in the order of the published trip-record data dictionary.
REQUIRED_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("vendorid", LongType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("ratecodeid", DoubleType()),
    ("store_and_fwd_flag", StringType()),
    ("pulocationid", LongType()),
    ("dolocationid", LongType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
)

# Columns that newer exports add; files without them get NULL.
OPTIONAL_COLUMNS: tuple[tuple[str, DataType], ...] = (("cbd_congestion_fee", DoubleType()),)

# Columns that describe where a landing row came from rather than the trip itself.
LINEAGE_COLUMNS = ("source_file", "delivered_at")

PARTITION_COLUMNS = ("year", "month")
STAMP_COLUMN = "dat_import"

BRONZE_SCHEMA = StructType(
    [StructField(n, t) for n, t in REQUIRED_COLUMNS + OPTIONAL_COLUMNS]
    + [
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField(STAMP_COLUMN, TimestampType()),
    ]
)

# Silver keeps eight columns, in this order, with passenger_count, year and month as int.
SILVER_SCHEMA = StructType(
    [
        StructField("vendorid", LongType()),
        StructField("passenger_count", IntegerType()),
        StructField("total_amount", DoubleType()),
        StructField("tpep_pickup_datetime", TimestampType()),
        StructField("tpep_dropoff_datetime", TimestampType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField(STAMP_COLUMN, TimestampType()),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

REQUIRED_NAMES = tuple(n for n, _ in REQUIRED_COLUMNS)
OPTIONAL_NAMES = tuple(n for n, _ in OPTIONAL_COLUMNS)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)
BRONZE_DATA_COLUMNS = tuple(c for c in BRONZE_COLUMNS if c != STAMP_COLUMN)


class MissingColumnError(ValueError):
    """A required column is absent from a landing layout or a layer."""


class ExtraColumnError(ValueError):
    """A landing layout carries a column bronze does not know."""
