"""The load-request log: validation, expansion to periods and last coverage.

Operators ask for loads by writing log lines (mode and periods). Lines are
messy: mode in other case or padded or misspelt, periods malformed or repeated,
lines written twice. These operators turn the log into valid, de-duplicated
requests that can drive reloads, entirely with column expressions, higher-order
array functions and joins against the landing listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.functions import periods as P
from medallion.sources.landing import yellow_file_periods

# Reasons a request is refused, in the order they are checked.
ERRORS = ("unknown mode", "no periods", "malformed period", "missing file")


def _trimmed_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def normalised_mode(mode: Column) -> Column:
    """``full`` or ``incremental`` after trimming and lower-casing; NULL means full."""
    m = _trimmed_lower(mode)
    return (
        F.when(mode.isNull(), F.lit("full"))
        .when(m.isin("full", "incremental"), m)
    )


def validate_requests(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per distinct request: normalised mode, distinct periods, validity and reason.

    Repeated log lines (same ``request_id``) are identical copies and count once.
    Each log line is exploded to its distinct periods and matched against the
    yellow files of the listing (one row per period, so the join broadcasts it); a
    single hash aggregation keyed by the whole line then folds the copies and the
    per-period checks back into one row, so the log is scanned and shuffled once
    and nothing is sorted.
    """
    raw = F.col("periods")
    have = yellow_file_periods(listing).withColumn("has_file", F.lit(True))
    per_period = requests.select(
        "request_id",
        "requested_at",
        "mode",
        "periods",
        F.explode_outer(F.array_distinct(raw)).alias("period"),
    ).join(have, "period", "left")
    folded = per_period.groupBy(
        "request_id",
        F.col("requested_at").cast("timestamp").alias("requested_at"),
        F.col("mode").alias("raw_mode"),
        F.col("periods").alias("raw_periods"),
    ).agg(F.max(F.col("period").isNotNull() & F.col("has_file").isNull()).alias("missing_file"))
    raw = F.col("raw_periods")
    incremental = F.col("mode") == F.lit("incremental")
    no_periods = raw.isNull() | (F.size(raw) == 0)
    malformed = F.exists(raw, lambda x: ~P.is_valid_period(x))
    error = (
        F.when(F.col("mode").isNull(), F.lit(ERRORS[0]))
        .when(incremental & no_periods, F.lit(ERRORS[1]))
        .when(incremental & malformed, F.lit(ERRORS[2]))
        .when(incremental & F.coalesce(F.col("missing_file"), F.lit(False)), F.lit(ERRORS[3]))
    )
    return (
        folded.withColumn("mode", normalised_mode(F.col("raw_mode")))
        .withColumn("error", error)
        .select(
            "request_id",
            "requested_at",
            "mode",
            F.when(incremental & F.col("error").isNull(), F.array_distinct(raw)).alias("periods"),
            F.col("error").isNull().alias("is_valid"),
            "error",
        )
    )


def request_periods(validated: DataFrame) -> DataFrame:
    """One row per valid incremental request and distinct period, with its parts."""
    return (
        validated.where(F.col("is_valid") & (F.col("mode") == "incremental"))
        .select("request_id", "requested_at", F.explode("periods").alias("period"))
        .select(
            "request_id",
            "requested_at",
            "period",
            P.period_year("period").alias("year"),
            P.period_month("period").alias("month"),
        )
    )


def last_request_per_period(validated: DataFrame, listing: DataFrame) -> DataFrame:
    """For each period, the last valid request that covered it.

    A full request covers every period with a yellow file; an incremental one its
    listed periods. The last full request is a single-row aggregate attached to
    every period as a scalar subquery, so full requests are never multiplied by
    periods. Aggregates use ``max``/``max_by`` over fixed-width columns, which
    Spark runs as hash aggregates; the result structs are built afterwards.
    """

    last = [
        F.max("request_id").alias("request_id"),
        F.max_by("requested_at", "request_id").alias("requested_at"),
    ]

    def entry(mode: str) -> Column:
        return F.struct(
            F.col("request_id").alias("request_id"),
            F.col("requested_at").alias("requested_at"),
            F.lit(mode).alias("mode"),
        )

    incremental = (
        request_periods(validated)
        .groupBy("period")
        .agg(*last)
        .select("period", entry("incremental").alias("inc"))
    )
    last_full = (
        validated.where(F.col("is_valid") & (F.col("mode") == "full"))
        .agg(*last)
        .select(F.when(F.col("request_id").isNotNull(), entry("full")).alias("full"))
        .scalar()
    )
    return (
        yellow_file_periods(listing)
        .join(incremental, "period", "full")
        .select("period", F.greatest(F.col("inc"), last_full).alias("last"))
        .where(F.col("last").isNotNull())
        .select(
            "period",
            F.col("last.request_id").alias("last_request_id"),
            F.col("last.requested_at").alias("requested_at"),
            F.col("last.mode").alias("mode"),
        )
    )
