"""The timeline: records ordered by the year in their free-text date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.functions import year_of
from lorekeep.operators.ranking import with_global_rank
from lorekeep.schema import CATALOG_ORDER


def dated_records(records: DataFrame) -> DataFrame:
    """``id, date, year`` of the records whose date yields a year."""
    return records.select("id", "date", year_of("date").alias("year")).where(
        F.col("year").isNotNull()
    )


def undated_records(records: DataFrame) -> DataFrame:
    """``id, date`` of the records whose date yields no year."""
    return records.where(year_of("date").isNull()).select("id", "date")


def _timeline_order():
    return [F.col("year").asc_nulls_last(), *[F.col(c).asc() for c in CATALOG_ORDER]]


def timeline(records: DataFrame) -> DataFrame:
    """``id, year, rank``: dated records by year, then undated ones, ties in catalog order."""
    keyed = records.select("id", year_of("date").alias("year"), *CATALOG_ORDER)
    return with_global_rank(keyed, _timeline_order()).select("id", "year", "rank")


def timeline_positions(records: DataFrame) -> DataFrame:
    """Each record's section, 0-based position within it and alternating side.

    One global ranking serves both sections: the undated section starts right
    after the last dated record, so its positions are shifted by the dated count.
    """
    ranked = timeline(records)
    n_dated = records.where(year_of("date").isNotNull()).agg(F.count("*")).scalar()
    dated = F.col("year").isNotNull()
    position = F.when(dated, F.col("rank") - 1).otherwise(F.col("rank") - 1 - n_dated)
    return ranked.select(
        "id",
        F.when(dated, F.lit("dated")).otherwise(F.lit("undated")).alias("section"),
        "year",
        position.cast("bigint").alias("position"),
    ).withColumn("side", F.when(F.col("position") % 2 == 0, "left").otherwise("right"))
