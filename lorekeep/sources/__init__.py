"""Readers and writers: Parquet tables, raw catalog files and stored bookmark lists."""

from lorekeep.sources.tables import read_table

__all__ = ["read_table"]
