"""Catalog-wide jobs over a folder of tables, one function per view.

Every function takes ``(spark, folder)``, reads the tables it needs from
``folder`` under their declared schemas, and returns the view as a lazy
DataFrame.  Per-user and per-record views use the defaults in
:mod:`lorekeep.plans.params`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators import (
    bookmarks,
    browse as browse_ops,
    layout,
    pages,
    related,
    search_success as successes,
    summary,
    timeline as timeline_ops,
)
from lorekeep.sources import shelves
from lorekeep.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lore_records")


def _toggles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "star_toggles")


# Column jobs


# Browsing


def filter_classified(spark: SparkSession, folder: str) -> DataFrame:
    return browse_ops.filter_classified(_records(spark, folder))


def record_cards(spark: SparkSession, folder: str) -> DataFrame:
    return browse_ops.record_cards(_records(spark, folder))


def record_details(spark: SparkSession, folder: str) -> DataFrame:
    """Details of every record named in the toggle log."""
    ids = _toggles(spark, folder).select(F.col("record_id").alias("id"))
    return browse_ops.record_details(_records(spark, folder), ids)


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.tag_counts(_records(spark, folder))


def record_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return bookmarks.record_popularity(_toggles(spark, folder), _records(spark, folder))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return bookmarks.user_activity(_toggles(spark, folder))


# Search


# Summaries


def catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summary.catalog_stats(_records(spark, folder), read_table(spark, folder, "lore_categories"))


def level_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return summary.level_histogram(_records(spark, folder))


def level_bars(spark: SparkSession, folder: str) -> DataFrame:
    return summary.level_bars(_records(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_counts(
        _records(spark, folder), read_table(spark, folder, "lore_categories")
    )


def category_icon_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_icon_lookup(
        read_table(spark, folder, "lore_categories"), read_table(spark, folder, "category_icons")
    )


def category_overview(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_overview(
        _records(spark, folder),
        read_table(spark, folder, "lore_categories"),
        read_table(spark, folder, "category_icons"),
    )


def top_classified(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_classified(_records(spark, folder))


# Timeline


def dated_records(spark: SparkSession, folder: str) -> DataFrame:
    return timeline_ops.dated_records(_records(spark, folder))


def undated_records(spark: SparkSession, folder: str) -> DataFrame:
    return timeline_ops.undated_records(_records(spark, folder))


def timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timeline_ops.timeline(_records(spark, folder))


def timeline_positions(spark: SparkSession, folder: str) -> DataFrame:
    return timeline_ops.timeline_positions(_records(spark, folder))


# Related records


def related_all(spark: SparkSession, folder: str) -> DataFrame:
    return related.related_all(_records(spark, folder))


def related_cards(spark: SparkSession, folder: str) -> DataFrame:
    return related.related_cards(_records(spark, folder))


# Ring map


def map_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return layout.map_nodes(_records(spark, folder), read_table(spark, folder, "map_rings"))


def ring_layout(spark: SparkSession, folder: str) -> DataFrame:
    return layout.ring_layout(_records(spark, folder), read_table(spark, folder, "map_rings"))


def map_node_details(spark: SparkSession, folder: str) -> DataFrame:
    return layout.map_node_details(_records(spark, folder), read_table(spark, folder, "map_rings"))


# Bookmarks


def apply_toggles(spark: SparkSession, folder: str) -> DataFrame:
    return bookmarks.apply_toggles(_toggles(spark, folder))


def toggle_states(spark: SparkSession, folder: str) -> DataFrame:
    return bookmarks.toggle_states(_toggles(spark, folder))


def bookmark_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bookmarks.bookmark_counts(_toggles(spark, folder))


def unknown_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    return bookmarks.unknown_bookmarks(_toggles(spark, folder), _records(spark, folder))


def bookmarked_records(spark: SparkSession, folder: str) -> DataFrame:
    return bookmarks.bookmarked_records(_toggles(spark, folder), _records(spark, folder))


def dashboard_all_users(spark: SparkSession, folder: str) -> DataFrame:
    return bookmarks.dashboard_all_users(
        _records(spark, folder), read_table(spark, folder, "lore_categories"), _toggles(spark, folder)
    )


def read_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    return shelves.read_bookmarks(read_table(spark, folder, "shelf_snapshots"))


def invalid_bookmark_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return shelves.invalid_bookmark_payloads(read_table(spark, folder, "shelf_snapshots"))


# Raw catalog deliveries


def search_success(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the records that each logged search found its user then bookmarked."""
    return successes.search_success(read_table(spark, folder, "search_log"), _toggles(spark, folder), _records(spark, folder))
