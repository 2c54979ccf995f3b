"""Bookmark stars: fold a log of toggle clicks into per-user bookmark sets.

Each click flips one record for one user.  Rows equal in ``(user_id, seq)``
are redelivered copies of one click and count once; clicks without a record
id are quarantined.  The state of a pair after the log is the parity of its
click count, and its ``added_seq`` (the position in the user's list) is the
largest seq among its clicks.  Parity and max ignore arrival order, so late
rows change nothing.

Folding is two aggregations, each combined map-side before its shuffle: one
keyed by the click (which drops copies) and one keyed by the pair.  A hot user
or a hot pair never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.functions import level_num
from lorekeep.operators.ranking import with_group_rank
from lorekeep.schema import CATALOG_ORDER
from lorekeep.sources.shelves import encode_ids, payload_ids


def clean_toggle_log(toggles: DataFrame) -> DataFrame:
    """One row per distinct click ``(user_id, seq)`` with a record id."""
    return (
        toggles.where(F.col("record_id").isNotNull())
        .groupBy("user_id", "seq")
        .agg(F.first("record_id").alias("record_id"), F.first("ts").alias("ts"))
        .select("user_id", "seq", "record_id", "ts")
    )


def quarantined_toggles(toggles: DataFrame) -> DataFrame:
    """Clicks without a record id, kept aside by the cleaning step."""
    return toggles.where(F.col("record_id").isNull())


def toggle_counts(toggles: DataFrame) -> DataFrame:
    """``user_id, record_id, n, last_seq`` per toggled pair (copies counted once)."""
    clicks = (
        toggles.where(F.col("record_id").isNotNull())
        .select("user_id", "record_id", "seq")
        .distinct()
    )
    return clicks.groupBy("user_id", "record_id").agg(
        F.count("*").alias("n"), F.max("seq").alias("last_seq")
    )


def _is_on(n: Column) -> Column:
    return n % 2 == 1


def apply_toggles(toggles: DataFrame) -> DataFrame:
    """The current bookmark set: ``user_id, record_id, added_seq``."""
    return (
        toggle_counts(toggles)
        .where(_is_on(F.col("n")))
        .select("user_id", "record_id", F.col("last_seq").alias("added_seq"))
    )


def user_bookmarks(toggles: DataFrame, user_id: int) -> DataFrame:
    """One user's bookmark set; the user filter reaches the Parquet scan."""
    return apply_toggles(toggles.where(F.col("user_id") == F.lit(user_id)))


def toggle_states(toggles: DataFrame) -> DataFrame:
    """For every distinct click, whether its record is bookmarked right after it.

    The click's number within its pair is a group rank, so a pair clicked very
    often is still spread over many tasks.
    """
    clicks = clean_toggle_log(toggles).select("user_id", "seq", "record_id")
    numbered = with_group_rank(clicks, ["user_id", "record_id"], ["seq"], name="_n")
    return numbered.select("user_id", "seq", "record_id", _is_on(F.col("_n")).alias("bookmarked"))


def bookmark_counts(toggles: DataFrame) -> DataFrame:
    """``user_id, n`` for every user with a toggle; ids without a record count too."""
    return toggle_counts(toggles).groupBy("user_id").agg(
        F.sum(F.when(_is_on(F.col("n")), 1).otherwise(0)).cast("bigint").alias("n")
    )


def unknown_bookmarks(toggles: DataFrame, records: DataFrame) -> DataFrame:
    """Bookmarks whose id matches no record: counted, but shown in no list."""
    known = records.select(F.col("id").alias("record_id"))
    return apply_toggles(toggles).join(known, "record_id", "left_anti").select(
        "user_id", "record_id", "added_seq"
    )


def bookmarked_records(toggles: DataFrame, records: DataFrame) -> DataFrame:
    """For every user, the bookmarked records that exist, ranked in catalog order."""
    marks = apply_toggles(toggles).select("user_id", F.col("record_id").alias("id"))
    rows = marks.join(records.select("id", "title", "category_id", *CATALOG_ORDER), "id")
    ranked = with_group_rank(rows, ["user_id"], list(CATALOG_ORDER))
    return ranked.select("user_id", "id", "title", "category_id", "rank")


def with_bookmark_flag(records: DataFrame, toggles: DataFrame, user_id: int) -> DataFrame:
    """Every record with ``is_bookmarked`` for one user."""
    return flag_records(records, user_bookmarks(toggles, user_id)).select("id", "is_bookmarked")


def flag_records(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Left-join one user's bookmark set (``record_id``) onto records as ``is_bookmarked``."""
    on = marks.select(F.col("record_id").alias("id"), F.lit(True).alias("_on"))
    return records.join(on, "id", "left").withColumn(
        "is_bookmarked", F.coalesce("_on", F.lit(False))
    ).drop("_on")


def bookmark_payloads(toggles: DataFrame) -> DataFrame:
    """``user_id, payload``: each user's bookmarked ids by added_seq, as a JSON list."""
    on = F.when(_is_on(F.col("n")), F.struct("last_seq", "record_id"))
    per_user = toggle_counts(toggles).groupBy("user_id").agg(
        F.array_sort(F.collect_list(on)).alias("_marks")
    )
    return per_user.select(
        "user_id", encode_ids(F.transform("_marks", lambda m: m["record_id"])).alias("payload")
    )


def refresh_shelves(snapshots: DataFrame, toggles: DataFrame) -> DataFrame:
    """Merge each stored list with the toggle log: ``user_id, payload``.

    A pair is on when its click count plus one (if it was in the stored list)
    is odd.  Untouched stored ids keep their stored order and come first; the
    rest follow by their last click.
    """
    stored = snapshots.select("user_id", F.posexplode(payload_ids("payload")).alias("pos", "record_id"))
    counts = toggle_counts(toggles)
    merged = stored.join(counts, ["user_id", "record_id"], "full_outer")
    n = F.coalesce(F.col("n"), F.lit(0))
    in_start = F.col("pos").isNotNull().cast("int")
    keep = (n + in_start) % 2 == 1
    order = F.struct(
        (n > 0).cast("int").alias("k1"),
        F.when(n == 0, F.col("pos")).otherwise(F.col("last_seq")).cast("bigint").alias("k2"),
        F.col("record_id"),
    )
    users = (
        snapshots.select("user_id")
        .unionByName(toggles.where(F.col("record_id").isNotNull()).select("user_id"))
        .distinct()
    )
    lists = merged.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.when(keep, order))).alias("_marks")
    )
    return users.join(lists, "user_id", "left").select(
        "user_id",
        encode_ids(
            F.transform(F.coalesce("_marks", F.array()), lambda m: m["record_id"])
        ).alias("payload"),
    )


def dashboard(
    records: DataFrame, categories: DataFrame, toggles: DataFrame, user_id: int
) -> DataFrame:
    """One row of dashboard figures for one user."""
    spark = records.sparkSession
    marks = user_bookmarks(toggles, user_id)
    return spark.range(1).select(*_catalog_figures(records, categories)).withColumn(
        "bookmarks", marks.agg(F.count("*").cast("bigint")).scalar()
    )


def dashboard_all_users(
    records: DataFrame, categories: DataFrame, toggles: DataFrame
) -> DataFrame:
    """Dashboard figures for every user with toggles; the catalog figures are shared."""
    counts = bookmark_counts(toggles)
    return counts.select("user_id", *_catalog_figures(records, categories), F.col("n").alias("bookmarks"))


def _catalog_figures(records: DataFrame, categories: DataFrame) -> list[Column]:
    n_records = records.agg(F.count("*").cast("bigint")).scalar()
    n_categories = categories.agg(F.count("*").cast("bigint")).scalar()
    classified = records.agg(
        F.count_if(level_num("level") >= 4).cast("bigint")
    ).scalar()
    return [
        n_records.alias("records"),
        n_categories.alias("categories"),
        classified.alias("classified"),
    ]


def record_popularity(toggles: DataFrame, records: DataFrame) -> DataFrame:
    """``id, bookmarked_by``: users who have each record bookmarked now, 0 included."""
    per_record = apply_toggles(toggles).groupBy("record_id").agg(
        F.count("*").cast("bigint").alias("bookmarked_by")
    )
    return records.select("id").join(
        per_record.withColumnRenamed("record_id", "id"), "id", "left"
    ).select("id", F.coalesce("bookmarked_by", F.lit(0)).cast("bigint").alias("bookmarked_by"))


def user_activity(toggles: DataFrame) -> DataFrame:
    """``user_id, day, clicks, records, added, removed, bookmarks`` per user and click day.

    ``clicks`` counts distinct clicks with a record id (copies once), ``records``
    the distinct records clicked; ``added`` and ``removed`` split those clicks by
    whether the record is bookmarked right after them (pair order is ``seq``).
    ``bookmarks`` is the user's running net count after the day: the sum of
    ``added - removed`` over this and earlier click days.  A user's clicks are
    spread by the pair rank; only the per-day rows (one per active day) meet in
    the running-sum window.
    """
    clicks = clean_toggle_log(toggles)
    numbered = with_group_rank(clicks, ["user_id", "record_id"], ["seq"], name="_n")
    on = _is_on(F.col("_n"))
    daily = numbered.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.count("*").cast("bigint").alias("clicks"),
        F.count_distinct("record_id").cast("bigint").alias("records"),
        F.sum(F.when(on, 1).otherwise(0)).cast("bigint").alias("added"),
        F.sum(F.when(on, 0).otherwise(1)).cast("bigint").alias("removed"),
    )
    so_far = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(
        "bookmarks", F.sum(F.col("added") - F.col("removed")).over(so_far).cast("bigint")
    )
