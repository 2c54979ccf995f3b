"""Read the catalog's Parquet tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lorekeep.schema import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
