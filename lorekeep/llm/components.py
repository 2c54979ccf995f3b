"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``(id, component_id)`` from ``links(a, b)``.

    Alternates two steps until nothing changes: every id hands its larger neighbours to the
    smallest one, then its smaller neighbours. Each step keeps the components, never adds
    links, and shortens paths, so a few rounds do even for long chains. The result is a star
    around each component's smallest id. Ids without links are not returned.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    stars = stored(links.where("a <> b").select(low, high).distinct(), "links")
    known = None
    while True:
        both = stars.select(F.col("low").alias("u"), F.col("high").alias("v")).union(stars.select("high", "low"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high"))
        larger = larger.distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("m"))
        smaller = larger.join(least, "high").select(
            F.col("m").alias("low"), F.when(F.col("low") == F.col("m"), F.col("high")).otherwise(F.col("low")).alias("high")
        )
        stars = stored(smaller.distinct(), "stars")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state[0] == 0 or (known is not None and state == known):
            break
        known = state
    members = stars.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return members.union(stars.select("low", "low").distinct())
