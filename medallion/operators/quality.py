"""Silver rules: the column set, types and data-quality filters applied to bronze.

A bronze row reaches silver when its amount is present (NaN counts as present),
its passenger count truncated toward zero is above 0, and its pickup, drop-off
and period are present. Everything else is kept as delivered: zero, negative and
NaN amounts, NULL vendors, repeated rows, drop-offs before pickups and pickups
outside the file's month. Rows that fail are quarantined with the first rule they
break, so that silver plus its rejects always equals bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.functions import periods as P
from medallion.schema import SILVER_SCHEMA, MissingColumnError

# Reasons of the quarantine, in the order the rules are checked.
REJECT_REASONS = (
    "null_total_amount",
    "passenger_count_not_positive",
    "null_pickup",
    "null_dropoff",
    "null_period",
)


def require_columns(df: DataFrame, columns, label: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{label} lacks required column(s) {', '.join(missing)}")


def passengers_int(col: str = "passenger_count") -> Column:
    """Passenger count truncated toward zero to int (1.9 gives 1, 0.9 gives 0)."""
    return F.col(col).cast("int")


def _rule_columns(passengers: Column) -> list[tuple[str, Column]]:
    """(reason, failing) pairs over bronze columns, in check order."""
    return [
        ("null_total_amount", F.col("total_amount").isNull()),
        ("passenger_count_not_positive", F.coalesce(passengers <= 0, F.lit(True))),
        ("null_pickup", F.col("tpep_pickup_datetime").isNull()),
        ("null_dropoff", F.col("tpep_dropoff_datetime").isNull()),
        ("null_period", F.col("year").isNull() | F.col("month").isNull()),
    ]


def keep_condition() -> Column:
    """True for a bronze row that passes every silver rule."""
    cond = F.lit(True)
    for _, failing in _rule_columns(passengers_int()):
        cond = cond & ~failing
    return cond


def silver_projection() -> list[Column]:
    """The eight silver columns, retyped, in silver order."""
    casts = {
        "passenger_count": passengers_int(),
        "year": F.col("year").cast("int"),
        "month": F.col("month").cast("int"),
    }
    return [
        casts.get(f.name, F.col(f.name).cast(f.dataType)).alias(f.name) for f in SILVER_SCHEMA.fields
    ]


def silver_clean(bronze: DataFrame) -> DataFrame:
    """Apply silver's columns, types and rules to bronze rows, without writing.

    One filter and one projection: the filter's NULL checks reach the Parquet
    scan as pushed filters and only the eight needed columns are read.
    """
    require_columns(bronze, [f.name for f in SILVER_SCHEMA.fields], "bronze")
    return bronze.where(keep_condition()).select(*silver_projection())


def reject_reason() -> Column:
    """The first silver rule a bronze row fails, NULL when it passes."""
    expr = None
    for reason, failing in _rule_columns(passengers_int()):
        expr = F.when(failing, F.lit(reason)) if expr is None else expr.when(failing, F.lit(reason))
    return expr


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows that silver drops, with bronze values and the first failing rule."""
    cols = [f.name for f in SILVER_SCHEMA.fields]
    require_columns(bronze, cols, "bronze")
    return (
        bronze.select(*cols, reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per period: bronze rows failing each rule (counted independently) and the
    anomalies silver lets through.

    One pass over bronze with a map-side partial aggregate per period; silver's
    counts are computed from the same scan by conditioning on the keep predicate.
    """
    p = passengers_int()
    keep = keep_condition()
    pickup = F.col("tpep_pickup_datetime")
    amount = F.col("total_amount")
    y, m = F.col("year").cast("int"), F.col("month").cast("int")
    outside = (F.year(pickup) != y) | (F.month(pickup) != m)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return (
        bronze.groupBy(y.alias("year"), m.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            n(amount.isNull()).alias("null_total"),
            n(F.coalesce(p <= 0, F.lit(True))).alias("bad_passengers"),
            n(pickup.isNull()).alias("null_pickup"),
            n(F.col("tpep_dropoff_datetime").isNull()).alias("null_dropoff"),
            n(keep).alias("silver_rows"),
            n(keep & (amount < 0)).alias("negative_amount"),
            n(keep & (amount == 0)).alias("zero_amount"),
            n(keep & F.isnan(amount)).alias("nan_amount"),
            n(keep & (F.col("tpep_dropoff_datetime") < pickup)).alias("backward"),
            n(keep & outside).alias("outside_period"),
        )
    )


def duplicate_groups(silver: DataFrame) -> DataFrame:
    """Distinct silver rows stored more than once, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. The partial
    aggregate collapses repeats inside each task before the shuffle.
    """
    cols = [f.name for f in SILVER_SCHEMA.fields]
    return (
        silver.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def out_of_period(silver: DataFrame) -> DataFrame:
    """Per period, silver pickups before, within or after the file's calendar month.

    ``far_rows`` counts pickups more than 31 days outside the month (stray clocks).
    """
    pickup = F.col("tpep_pickup_datetime")
    start = F.make_timestamp(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = start + F.expr("INTERVAL 1 MONTH")
    before = pickup < start
    after = pickup >= end
    far = (pickup < start - F.expr("INTERVAL 31 DAYS")) | (pickup > end + F.expr("INTERVAL 31 DAYS"))

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return silver.groupBy("year", "month").agg(
        n(~before & ~after).alias("in_period"),
        n(before).alias("before_period"),
        n(after).alias("after_period"),
        n(far).alias("far_rows"),
    )


def trips_in_month(silver: DataFrame, month: int = 5) -> DataFrame:
    """Silver trips of one calendar month of every year, by the file's month."""
    return silver.where(F.col("month") == F.lit(month))



# Charges that make up total_amount in the monthly exports.
AMOUNT_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def amount_parts_check(trips: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per period, trips whose total differs from the sum of its charges.

    Missing charges count as 0. A NaN total is counted apart, not as a mismatch.
    ``max_gap`` is the largest absolute difference among mismatches. Totals that do
    not add up point at exports whose total includes a charge bronze does not carry,
    or at corrupted amounts; the averages of the gold layer use the total as is.
    """
    parts = None
    for c in AMOUNT_PARTS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        parts = term if parts is None else parts + term
    total = F.col("total_amount")
    gap = F.abs(total - parts)
    valid = total.isNotNull() & ~F.isnan(total)
    # whole cents: a gap of one cent may lie just above 0.01 as a double
    mismatch = valid & (F.round(gap, 2) > F.lit(tolerance))
    return (
        trips.groupBy(*P.period_keys())
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(mismatch, 1)).alias("parts_mismatch"),
            F.count(F.when(total.isNotNull() & F.isnan(total), 1)).alias("nan_total"),
            F.max(F.when(mismatch, gap)).alias("max_gap"),
        )
        .orderBy("year", "month")
    )


def trip_distance_anomalies(
    trips: DataFrame, max_miles: float = 500.0, max_hours: float = 24.0
) -> DataFrame:
    """Per period, trips with zero or implausible distances and durations.

    ``absurd_distance`` counts trips longer than ``max_miles``; ``long_duration``
    trips whose drop-off is more than ``max_hours`` after pickup; ``backward``
    drop-offs before pickups. One scan, one partial aggregate per period.
    """
    miles = F.col("trip_distance")
    seconds = F.col("tpep_dropoff_datetime").cast("long") - F.col("tpep_pickup_datetime").cast("long")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return (
        trips.groupBy(*P.period_keys())
        .agg(
            F.count(F.lit(1)).alias("trips"),
            n(miles == 0).alias("zero_distance"),
            n(miles < 0).alias("negative_distance"),
            n(miles > F.lit(max_miles)).alias("absurd_distance"),
            n(seconds < 0).alias("backward"),
            n(seconds > F.lit(max_hours * 3600)).alias("long_duration"),
            F.max(miles).alias("max_distance"),
        )
        .orderBy("year", "month")
    )


def flag_values(bronze: DataFrame) -> DataFrame:
    """Raw ``store_and_fwd_flag`` values, their normalised form and row counts.

    The landing files carry the flag in mixed case and padded (``n``, `` N``,
    ``Y ``); normalising trims and upper-cases it, and anything but ``Y``/``N``
    stays as it is so it can be reviewed.
    """
    norm = F.upper(F.trim(F.col("store_and_fwd_flag")))
    return (
        bronze.groupBy("store_and_fwd_flag")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "store_and_fwd_flag",
            norm.alias("normalised"),
            F.coalesce(norm.isin("Y", "N"), F.lit(False)).alias("is_valid"),
            "rows",
        )
        .orderBy(F.asc_nulls_first("store_and_fwd_flag"))
    )


def rejects_by_reason(bronze: DataFrame) -> DataFrame:
    """Rows silver drops per period and first failing rule, to trend rule failures."""
    return (
        bronze.select(*P.period_keys(), reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("year", "month", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("year", "month", "reason")
    )
