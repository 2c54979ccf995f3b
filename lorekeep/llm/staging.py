"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.session import run_dir

BROADCAST_ROWS = 100_000


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` below the shared folder and read it back.

    The copy outlives lost executors, is computed once however often it is used, and has
    a known size, so the planner can tell whether it is small enough to broadcast.
    """
    spark = table.sparkSession
    path = run_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``rows`` (narrow) rows."""
    return F.broadcast(table) if table.count() <= rows else table
