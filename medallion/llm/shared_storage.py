"""Intermediate tables in storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_IDS = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`, or the warehouse folder where that isn't set."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Compute df once into the shared checkpoint folder, so that lost executors don't cost its lineage."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def rows_by_id(df: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    """Rows of df whose `column` is in `ids` (how: left_semi) or is not (left_anti).

    `ids` is a saved table of one column of that name. Up to BROADCAST_IDS long ids
    (16 MB) go to the executors, so that df isn't shuffled; more ids shuffle both.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids.hint("merge"), column, how)
