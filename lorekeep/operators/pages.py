"""Page views for one user: record cards with the user's bookmark stars.

Each page is a filter or ranking over the records plus a left join of one
user's bookmark set, which is folded from that user's clicks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.functions import escape_html, hashtags, level_key
from lorekeep.operators.bookmarks import flag_records, user_bookmarks
from lorekeep.operators.browse import browse_filter, card_columns
from lorekeep.operators.ranking import with_global_rank
from lorekeep.operators.related import related_records
from lorekeep.operators.search import search_filter
from lorekeep.operators.summary import top_classified
from lorekeep.schema import CATALOG_ORDER
from lorekeep.sources.shelves import payload_ids

_CARD_SOURCE = ["id", "title", "summary", "level", "date", "category_name", "tags", *CATALOG_ORDER]


def _ranked_cards(chosen: DataFrame, toggles: DataFrame, user_id: int) -> DataFrame:
    ranked = with_global_rank(chosen.select(*_CARD_SOURCE), list(CATALOG_ORDER))
    flagged = flag_records(ranked, user_bookmarks(toggles, user_id))
    return flagged.select("id", "rank", *card_columns(), "is_bookmarked")


def browse_page(
    records: DataFrame,
    toggles: DataFrame,
    user_id: int,
    category_id: str | None = None,
    level: int | None = None,
) -> DataFrame:
    """Cards of the browsed records, in catalog order, with the user's stars."""
    return _ranked_cards(browse_filter(records, category_id, level), toggles, user_id)


def search_page(records: DataFrame, toggles: DataFrame, query: str | None, user_id: int) -> DataFrame:
    """Cards of every record matching ``query``; category and level filters do not apply."""
    return _ranked_cards(search_filter(records, query), toggles, user_id)


def bookmarks_page(records: DataFrame, toggles: DataFrame, user_id: int) -> DataFrame:
    """Cards of the user's bookmarked records that exist, in catalog order."""
    marks = user_bookmarks(toggles, user_id).select(F.col("record_id").alias("id"))
    chosen = records.join(marks, "id", "left_semi").select(*_CARD_SOURCE)
    ranked = with_global_rank(chosen, list(CATALOG_ORDER))
    return ranked.select("id", "rank", *card_columns())


def top_classified_cards(
    records: DataFrame, toggles: DataFrame, user_id: int, k: int = 6, min_level: int = 4
) -> DataFrame:
    """The top-k classified cards with escaped text and the user's stars."""
    top = top_classified(records, k, min_level)
    rows = top.join(records, "id")
    flagged = flag_records(rows, user_bookmarks(toggles, user_id))
    return flagged.select("rank", "id", "level_num", *card_columns(), "is_bookmarked")


def record_detail_page(
    records: DataFrame, toggles: DataFrame, record_id: str, user_id: int, k: int = 4
) -> DataFrame:
    """The detail view of one record: escaped body, metadata, star and related ids."""
    one = records.where(F.col("id") == F.lit(record_id))
    # At most k related rows, gathered into one ordered array.
    related_ids = related_records(records, record_id, k).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "related_id"))),
            lambda r: r["related_id"],
        )
    ).scalar()
    flagged = flag_records(one, user_bookmarks(toggles, user_id))
    return flagged.withColumn("related_ids", related_ids).select(
        "id",
        "title",
        escape_html("body").alias("body_html"),
        "level",
        level_key("level").alias("level_key"),
        "date",
        "category_name",
        hashtags("tags").alias("hashtags"),
        "is_bookmarked",
        F.coalesce("related_ids", F.array().cast("array<string>")).alias("related_ids"),
    )


def shelf_pages(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Every user's bookmarks page from the stored lists: ``user_id, bookmarks, cards``.

    ``bookmarks`` counts the list's distinct ids, those of no record included; ``cards`` holds
    the records that exist, in catalog order.  A list that can't be read is empty.  Order
    is made within each page, so no ranking of all pages is needed.
    """
    lists = snapshots.select("user_id", F.coalesce(payload_ids("payload"), F.array().cast("array<string>")).alias("ids"))
    card = F.struct(
        "id", escape_html("title").alias("title_html"), escape_html("summary").alias("summary_html"),
        "level", "date", "category_name", hashtags("tags").alias("hashtags"),
    )
    cards = records.select("id", F.struct(*CATALOG_ORDER, "id", card.alias("card")).alias("placed"))
    marks = lists.select("user_id", F.explode("ids").alias("id"))
    pages = marks.join(cards, "id").groupBy("user_id").agg(F.array_sort(F.collect_list("placed"))["card"].alias("cards"))
    none = F.array().cast(pages.schema["cards"].dataType)
    return lists.select("user_id", F.size("ids").cast("bigint").alias("bookmarks")).join(pages, "user_id", "left").select(
        "user_id", "bookmarks", F.coalesce("cards", none).alias("cards")
    )
