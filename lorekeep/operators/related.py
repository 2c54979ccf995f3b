"""Records related by a shared tag: exact, case-sensitive tag equality, first k in catalog order.

Relatedness is not ranked by overlap, excludes the record itself and crosses
categories; after the first-k cut it is not symmetric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.schema import CATALOG_ORDER

_ORD = list(CATALOG_ORDER)


def related_records(records: DataFrame, record_id: str, k: int = 4) -> DataFrame:
    """``related_id, rank``: the first ``k`` records sharing a tag with ``record_id``.

    The seed record is one row, so it is broadcast and every record is tested
    against its tags in a single scan.
    """
    seed = records.where(F.col("id") == F.lit(record_id)).select(
        F.col("id").alias("_seed_id"), F.col("tags").alias("_seed_tags")
    )
    shared = F.coalesce(F.arrays_overlap(F.col("tags"), F.col("_seed_tags")), F.lit(False))
    hits = records.join(
        F.broadcast(seed), shared & (F.col("id") != F.col("_seed_id")), "inner"
    ).select(F.col("id").alias("related_id"), *_ORD)
    first_k = hits.orderBy(*_ORD).limit(k)
    # At most k rows remain, so this window is small by construction.
    return first_k.select(
        "related_id", F.row_number().over(Window.orderBy(*_ORD)).cast("bigint").alias("rank")
    )


def related_all(
    records: DataFrame, k: int = 4, carry: Sequence[str] = ()
) -> DataFrame:
    """``id, related_id, rank`` for every record at once, plus ``related_<c>`` for ``carry``.

    A tag held by m records would give m*m pairs.  Instead only the first k + 1
    holders of each tag (in catalog order) are joined back to all holders.  This
    is exact: if B is among A's first k relatives, then on a tag they share only
    A and at most k - 1 earlier relatives of A can come before B, so B is among
    that tag's first k + 1 holders.  The per-tag cut is a ranked window with a
    small limit, which Spark applies before the shuffle as well as after it.
    """
    assign = records.select(
        "id", *_ORD, *carry, F.explode(F.array_distinct("tags")).alias("tag")
    ).where(F.col("tag").isNotNull())
    by_tag = Window.partitionBy("tag").orderBy(*_ORD)
    leaders = (
        assign.withColumn("_r", F.row_number().over(by_tag))
        .where(F.col("_r") <= k + 1)
        .select(
            "tag",
            F.col("id").alias("related_id"),
            F.col("category_pos").alias("_b_cat"),
            F.col("record_pos").alias("_b_rec"),
            *[F.col(c).alias(f"related_{c}") for c in carry],
        )
    )
    pairs = (
        assign.select("id", "tag")
        .join(leaders, "tag")
        .where(F.col("id") != F.col("related_id"))
        .drop("tag")
    )
    by_record = Window.partitionBy("id").orderBy("_b_cat", "_b_rec")
    ranked = (
        pairs.withColumn("rank", F.dense_rank().over(by_record))
        .where(F.col("rank") <= k)
        .dropDuplicates(["id", "related_id"])
    )
    return ranked.select(
        "id",
        "related_id",
        F.col("rank").cast("bigint").alias("rank"),
        *[f"related_{c}" for c in carry],
    )


def related_cards(records: DataFrame, k: int = 4) -> DataFrame:
    """Related links for every record with the related record's title and category name."""
    return related_all(records, k, carry=("title", "category_name")).select(
        "id", "rank", "related_id", "related_title", "related_category_name"
    )
