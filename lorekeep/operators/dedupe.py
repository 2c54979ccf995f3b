"""Collapse exact redelivered copies without shuffling the unique rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables where rows equal in ``keys`` are exact copies.

    Only the keys are shuffled to find the repeated ones.  Rows with a unique key
    pass through; the few repeated keys are joined out and deduplicated on their
    own.  Spark sizes the repeated-key table at run time and broadcasts it when
    it is small, else falls back to a shuffle join.
    """
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    unique_rows = df.join(repeated, keys, "left_anti")
    repeated_rows = df.join(repeated, keys, "left_semi").dropDuplicates(keys)
    return unique_rows.unionByName(repeated_rows)
