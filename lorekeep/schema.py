"""Declared schemas of the catalog tables and the catalog order key."""

from __future__ import annotations

from pyspark.sql import types as T

# Catalog order: categories in display order, records in their category's order.
CATALOG_ORDER = ("category_pos", "record_pos")

RECORD_FIELDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("date", T.StringType()),
    ]
)

RECORDS = T.StructType(
    RECORD_FIELDS.fields
    + [
        T.StructField("category_id", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("category_pos", T.IntegerType()),
        T.StructField("record_pos", T.LongType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("category_pos", T.IntegerType()),
    ]
)

CATEGORY_ICONS = T.StructType(
    [T.StructField("category_id", T.StringType()), T.StructField("icon", T.StringType())]
)

MAP_RINGS = T.StructType(
    [
        T.StructField("node_type", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("ring_order", T.IntegerType()),
        T.StructField("radius", T.DoubleType()),
        T.StructField("phase", T.DoubleType()),
        T.StructField("center_x", T.DoubleType()),
        T.StructField("center_y", T.DoubleType()),
    ]
)

CATALOG_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

SHELF_SNAPSHOTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

STAR_TOGGLES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

SEARCH_LOG = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("query", T.StringType()),
    ]
)

# The nested catalog document: {"categories": [{"id", "name", "records": [...]}]}.
CATALOG_DOCUMENT = T.StructType(
    [
        T.StructField(
            "categories",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("records", T.ArrayType(RECORD_FIELDS)),
                    ]
                )
            ),
        )
    ]
)

TABLES = {
    "lore_records": RECORDS,
    "lore_categories": CATEGORIES,
    "category_icons": CATEGORY_ICONS,
    "map_rings": MAP_RINGS,
    "catalog_files": CATALOG_FILES,
    "shelf_snapshots": SHELF_SNAPSHOTS,
    "star_toggles": STAR_TOGGLES,
    "search_log": SEARCH_LOG,
}
