"""Browsing: filters by category and level, classified records, cards and details."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.functions import escape_html, hashtags, level_key, level_num
from lorekeep.operators.ranking import with_global_rank
from lorekeep.schema import CATALOG_ORDER, RECORDS


def filter_category(records: DataFrame, category_id: str) -> DataFrame:
    """All stored columns of the records in one category (exact id)."""
    return records.where(F.col("category_id") == F.lit(category_id)).select(*RECORDS.fieldNames())


def filter_level(records: DataFrame, level: int) -> DataFrame:
    """Records whose parsed level equals ``level``."""
    return (
        records.select("id", "level", level_num("level").alias("level_num"), "category_id")
        .where(F.col("level_num") == F.lit(level))
    )


def filter_classified(records: DataFrame, min_level: int = 4) -> DataFrame:
    """Records whose parsed level is at least ``min_level``."""
    return (
        records.select("id", "level", level_num("level").alias("level_num"))
        .where(F.col("level_num") >= F.lit(min_level))
    )


def browse_filter(
    records: DataFrame, category_id: str | None = None, level: int | None = None
) -> DataFrame:
    """Records of a category and/or level; nothing when neither is chosen."""
    if category_id is None and level is None:
        return records.where(F.lit(False))
    out = records
    if category_id is not None:
        out = out.where(F.col("category_id") == F.lit(category_id))
    if level is not None:
        out = out.where(level_num("level") == F.lit(level))
    return out


def browse(
    records: DataFrame, category_id: str | None = None, level: int | None = None
) -> DataFrame:
    """``id, category_id, level_num, rank`` of the browsed records in catalog order."""
    chosen = browse_filter(records, category_id, level).select(
        "id", "category_id", level_num("level").alias("level_num"), *CATALOG_ORDER
    )
    return with_global_rank(chosen, list(CATALOG_ORDER)).select(
        "id", "category_id", "level_num", "rank"
    )


def card_columns() -> list:
    """The columns of a record's list card (without the bookmark star)."""
    return [
        escape_html("title").alias("title_html"),
        escape_html("summary").alias("summary_html"),
        "level",
        "date",
        "category_name",
        hashtags("tags").alias("hashtags"),
    ]


def record_cards(records: DataFrame) -> DataFrame:
    """Every record's list card, body left out, text escaped for HTML."""
    return records.select(
        "id",
        escape_html("title").alias("title_html"),
        escape_html("summary").alias("summary_html"),
        "level",
        level_key("level").alias("level_key"),
        "date",
        hashtags("tags").alias("hashtags"),
        "category_name",
    )


DETAIL_COLUMNS = ("id", "title", "summary", "body", "level", "date", "category_name", "tags")


def record_details(records: DataFrame, ids: DataFrame | Iterable[str]) -> DataFrame:
    """Full details of the records named in ``ids`` (a list, or a DataFrame with ``id``)."""
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col("id")).where(F.col("id").isNotNull()).distinct()
        return records.join(wanted, "id", "left_semi").select(*DETAIL_COLUMNS)
    id_list = sorted({i for i in ids if i is not None})
    return records.where(F.col("id").isin(id_list)).select(*DETAIL_COLUMNS)
