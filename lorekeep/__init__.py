"""lorekeep: catalog analytics for categorised, tagged lore records on Spark.

The library turns raw catalog deliveries and bookmark click logs into the
tables behind a catalog browser: flattened records with parsed clearance
levels and years, browse and search results, summaries, a timeline, tag
relations, ring-map coordinates and per-user bookmark sets.  Every job is a
DataFrame plan, so Spark partitions and shuffles the work.
"""

__all__ = ["schema"]
