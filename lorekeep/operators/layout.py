"""The ring map: records of chosen categories placed evenly on circles.

``map_rings`` names, for each node type, a category, a ring order and the
circle (radius, phase, centre).  Member i of n sits at angle
``i / n * 2*pi + phase``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.operators.ranking import with_global_rank
from lorekeep.schema import CATALOG_ORDER

_NODE_ORDER = ["ring_order", *CATALOG_ORDER, "node_type"]
# Each ring's members stay together, also where two rings share a place.
_RING_ORDER = ["ring_order", "node_type", *CATALOG_ORDER]


def _members(records: DataFrame, rings: DataFrame, record_cols) -> DataFrame:
    return records.select("category_id", *CATALOG_ORDER, *record_cols).join(
        rings, "category_id"
    )


def map_nodes(records: DataFrame, rings: DataFrame) -> DataFrame:
    """``node_type, id, title, category_id, node_pos`` in ring order, then catalog order."""
    members = _members(records, rings.select("node_type", "category_id", "ring_order"), ["id", "title"])
    ranked = with_global_rank(members, _NODE_ORDER, name="_pos")
    return ranked.select(
        "node_type", "id", "title", "category_id", (F.col("_pos") - 1).alias("node_pos")
    )


def ring_layout(records: DataFrame, rings: DataFrame) -> DataFrame:
    """``node_type, id, i, n, x, y`` for every member of every ring.

    Members are numbered by one global ranking in ring then catalog order; each
    ring's first rank and size come from a small per-ring aggregate, so no
    window holds a whole ring in one task.
    """
    members = _members(records, rings, ["id"])
    ranked = with_global_rank(members, _RING_ORDER, name="_pos")
    per_ring = ranked.groupBy("node_type").agg(
        F.min("_pos").alias("_first"), F.count("*").alias("n")
    )
    placed = ranked.join(per_ring, "node_type").withColumn(
        "i", (F.col("_pos") - F.col("_first")).cast("bigint")
    )
    angle = F.col("i") / F.col("n") * 2.0 * F.pi() + F.col("phase")
    return placed.select(
        "node_type",
        "id",
        "i",
        F.col("n").cast("bigint").alias("n"),
        (F.col("center_x") + F.col("radius") * F.cos(angle)).alias("x"),
        (F.col("center_y") + F.col("radius") * F.sin(angle)).alias("y"),
    )


def map_node_details(records: DataFrame, rings: DataFrame) -> DataFrame:
    """Full details of every map node record, tagged with its node type."""
    return records.join(rings.select("node_type", "category_id"), "category_id").select(
        "node_type", "id", "title", "summary", "body", "level", "date", "tags", "category_name"
    )
