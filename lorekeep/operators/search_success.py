"""Which searches serve their users: bookmarks made from the results on screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.functions import text_match
from lorekeep.operators.bookmarks import clean_toggle_log
from lorekeep.operators.ranking import with_group_rank
from lorekeep.operators.search import normalized_log


def latest_search(clicks: DataFrame, searches: DataFrame) -> DataFrame:
    """Each of ``clicks(user_id, ts, ...)`` with ``search``: its user's latest one at or before it.

    ``searches(user_id, ts, search_id, q)``; of equal times the largest ``search_id`` counts.
    A user's time line is cut into days, so that a very busy user is spread over many tasks:
    within a day a window looks back, and the last search of earlier days is carried over.
    """
    search = F.struct("ts", "search_id", "q")
    clicks = clicks.withColumn("day", F.to_date("ts"))
    searches = searches.select("user_id", "ts", "search_id", F.to_date("ts").alias("day"), search.alias("search"))
    by_day = searches.groupBy("user_id", "day").agg(F.max("search").alias("search"))
    days = by_day.unionByName(clicks.select("user_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("user_id", "day").agg(F.max("search").alias("search"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_id", "day", F.last("search", ignorenulls=True).over(before).alias("carried"))

    events = searches.unionByName(clicks.withColumn("is_click", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "day").orderBy("ts", F.asc_nulls_first("is_click"), "search_id")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.withColumn("search", F.last("search", ignorenulls=True).over(so_far)).where("is_click")
    seen = seen.join(carried, ["user_id", "day"]).withColumn("search", F.coalesce("search", "carried"))
    return seen.select(*(c for c in clicks.columns if c != "day"), "search")


def search_success(search_log: DataFrame, toggles: DataFrame, records: DataFrame) -> DataFrame:
    """``search_id, user_id, bookmarked``: how many records a search found that its user then added.

    Results stay on screen until the user's next search that isn't blank.  Only clicks that add
    a bookmark count, and a record counts once per search.  Whether a search finds a record
    is tested only for the records clicked after it.
    """
    numbered = with_group_rank(clean_toggle_log(toggles), ["user_id", "record_id"], ["seq"], "n")
    adds = numbered.where("n % 2 = 1").select("user_id", "record_id", "ts")
    searches = normalized_log(search_log).where("q <> ''").select("user_id", "ts", "search_id", "q")
    shown = latest_search(adds, searches).where("search is not null")
    shown = shown.select("search.search_id", "search.q", F.col("record_id").alias("id")).distinct()
    found = shown.join(records.select("id", "title", "summary", "tags", "body"), "id").where(text_match(F.col("q")))
    counts = found.groupBy("search_id").agg(F.count("*").alias("n"))
    return search_log.join(counts, "search_id", "left").select(
        "search_id", "user_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("bookmarked")
    )
