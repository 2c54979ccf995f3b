"""Streaming jobs over a folder of tables, run until the files present are processed.

Each job reads its table (one Parquet file or a folder of them) as a file
stream, runs with an available-now trigger (every file present, then stop) and
returns the resulting table.  Its checkpoint and output lie in ``state``; called
again with the same ``state`` it processes only files that are new.  Without
one it starts afresh in a new folder of the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lorekeep.session import run_dir
from lorekeep.streaming import bookmarks, catalog


def _table_glob(folder: str, table: str) -> str:
    """A pattern naming only the table; unlike a plain path it may be a file as well as a folder."""
    return os.path.join(folder, f"{table}.parque[t]")


def _folders(spark: SparkSession, job: str, state: str | None) -> tuple[str, str]:
    base = state or run_dir(spark, job)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_bookmark_state(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_bookmark_state", state)
    toggles = bookmarks.read_toggle_stream(spark, _table_glob(folder, "star_toggles"))
    bookmarks.start_bookmark_state(toggles, out, checkpoint).awaitTermination()
    return bookmarks.read_bookmark_state(spark, out)


def stream_bookmark_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_bookmark_counts", state)
    toggles = bookmarks.read_toggle_stream(spark, _table_glob(folder, "star_toggles"))
    bookmarks.start_bookmark_counts(toggles, out, checkpoint).awaitTermination()
    return bookmarks.read_bookmark_counts(spark, out)


def stream_toggle_states(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_toggle_states", state)
    toggles = bookmarks.read_toggle_stream(spark, _table_glob(folder, "star_toggles"))
    bookmarks.start_toggle_states(toggles, out, checkpoint).awaitTermination()
    return bookmarks.read_toggle_states(spark, out)


def ingest_catalog_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "ingest_catalog_stream", state)
    files = catalog.read_file_stream(spark, _table_glob(folder, "catalog_files"))
    catalog.start_catalog_ingest(files, out, checkpoint).awaitTermination()
    return catalog.write_ingested_records(spark, out)


def stream_catalog_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_catalog_counts", state)
    files = catalog.read_file_stream(spark, _table_glob(folder, "catalog_files"))
    catalog.start_catalog_counts(files, out, checkpoint).awaitTermination()
    return catalog.read_catalog_counts(spark, out)
