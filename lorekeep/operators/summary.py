"""Catalog summaries: totals, level histogram and bars, category tiles, top-k, random pick."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.functions import DEFAULT_ICON, escape_html, level_num
from lorekeep.schema import CATALOG_ORDER

LEVELS = (1, 2, 3, 4, 5)


def _count(df: DataFrame):
    return df.agg(F.count("*").cast("bigint")).scalar()


def catalog_stats(records: DataFrame, categories: DataFrame) -> DataFrame:
    """One row: number of records and number of categories (empty ones included)."""
    spark = records.sparkSession
    return spark.range(1).select(
        _count(records).alias("records"), _count(categories).alias("categories")
    )


def level_histogram(records: DataFrame) -> DataFrame:
    """Records at each level 1 to 5, zero-filled; other levels fall in no bucket."""
    spark = records.sparkSession
    counts = (
        records.select(level_num("level").alias("level_num"))
        .where(F.col("level_num").isin(*LEVELS))
        .groupBy("level_num")
        .agg(F.count("*").alias("n"))
    )
    buckets = spark.range(LEVELS[0], LEVELS[-1] + 1).select(F.col("id").alias("level_num"))
    return buckets.join(counts, "level_num", "left").select(
        "level_num", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def level_bars(records: DataFrame) -> DataFrame:
    """The histogram plus each bar's length as a percentage of the largest bucket."""
    hist = level_histogram(records)
    largest = F.greatest(F.max("n").over(Window.partitionBy()), F.lit(1))
    return hist.select(
        "level_num", "n", (F.col("n") / largest * 100.0).cast("double").alias("pct")
    )


def category_counts(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Records per category, one row per category, zero-filled."""
    counts = records.groupBy("category_id").agg(F.count("*").alias("n"))
    return categories.join(counts, "category_id", "left").select(
        "category_id",
        "category_name",
        "category_pos",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def category_icon_lookup(
    categories: DataFrame, icons: DataFrame, default_icon: str = DEFAULT_ICON
) -> DataFrame:
    """Each category with its icon, or ``default_icon`` where none is set."""
    return categories.join(icons.select("category_id", "icon"), "category_id", "left").select(
        "category_id",
        "category_name",
        "category_pos",
        F.coalesce("icon", F.lit(default_icon)).alias("icon"),
    )


def category_overview(
    records: DataFrame, categories: DataFrame, icons: DataFrame, default_icon: str = DEFAULT_ICON
) -> DataFrame:
    """Dashboard tiles: icon, escaped name and record count per category."""
    counts = category_counts(records, categories).select("category_id", "n")
    labelled = category_icon_lookup(categories, icons, default_icon)
    return labelled.join(counts, "category_id").select(
        "category_id",
        "category_pos",
        escape_html("category_name").alias("category_name_html"),
        "icon",
        "n",
    )


def top_classified(records: DataFrame, k: int = 6, min_level: int = 4) -> DataFrame:
    """The ``k`` most classified records: level descending, ties in catalog order."""
    ranked = (
        records.select("id", level_num("level").alias("level_num"), *CATALOG_ORDER)
        .where(F.col("level_num") >= F.lit(min_level))
        .orderBy(F.desc("level_num"), *CATALOG_ORDER)
        .limit(k)
    )
    # At most k rows remain, so this window is small by construction.
    order = Window.orderBy(F.desc("level_num"), *CATALOG_ORDER)
    return ranked.select("id", "level_num", F.row_number().over(order).cast("bigint").alias("rank"))


def random_record(records: DataFrame, seed: int | None = None) -> DataFrame:
    """One whole record chosen by ``seed``; the same seed and data give the same record.

    Each record gets a 64-bit hash of (seed, id); the smallest wins.  The pick
    depends only on the seed and the records, never on partitioning or file
    order, and a top-1 is taken per partition before the final merge.  Without
    a seed a new one is drawn, so repeated calls may pick different records.
    """
    if seed is None:
        seed = random.getrandbits(63)
    key = F.xxhash64(F.lit(seed).cast("bigint"), F.col("id"))
    cols = records.columns
    return records.withColumn("_key", key).orderBy("_key", "id").limit(1).select(*cols)


def tag_counts(records: DataFrame) -> DataFrame:
    """``tag, records``: how many records carry each exact tag (repeats in one record count once).

    The sizes behind a tag cloud, and the fan-out the related-records job faces.
    """
    return (
        records.select("id", F.explode(F.array_distinct("tags")).alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count("*").cast("bigint").alias("records"))
    )
