"""One spelling for every tag of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.functions import trim_unicode


def harmonise_tags(records: DataFrame) -> DataFrame:
    """The records with each tag in its most frequent spelling, blank and repeated tags dropped.

    Tags that differ only in case or outer white space are one tag.  Of its trimmed forms the one
    that most records hold wins, then the first by code point.  Null tags stay null.  ``id`` is unique.
    """
    forms = records.select("id", F.transform("tags", trim_unicode).alias("forms"))
    held = forms.select(F.explode(F.array_distinct("forms")).alias("form")).where("form <> ''")
    counts = held.groupBy("form").agg(F.count("*").alias("n")).withColumn("tag", F.lower("form"))
    spellings = counts.groupBy("tag").agg(F.min_by("form", F.struct(-F.col("n"), "form")).alias("spelling"))

    tags = forms.select("id", F.posexplode("forms").alias("pos", "form")).where("form <> ''")
    spelled = tags.withColumn("tag", F.lower("form")).join(spellings, "tag")
    ordered = F.array_sort(F.collect_list(F.struct("pos", "spelling")))
    lists = spelled.groupBy("id").agg(F.array_distinct(ordered["spelling"]).alias("_spelled"))

    new_tags = F.when(F.col("tags").isNotNull(), F.coalesce("_spelled", F.array().cast("array<string>")))
    joined = records.join(lists, "id", "left").withColumn("tags", new_tags)
    return joined.select(*records.columns)
