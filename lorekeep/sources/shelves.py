"""Stored bookmark lists ("shelves"): one JSON array of record ids per user.

A payload that is null, not JSON, or JSON that is not an array is unusable and
reads as an empty list.  Elements that are not JSON strings are dropped, and a
repeated id keeps its first place.  Decoding stays inside each row, so reading
the lists needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.json_text import json_strings


def payload_ids(payload: Column | str = "payload") -> Column:
    """The distinct string ids of a payload in first-appearance order; null if unusable."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.array_distinct(json_strings(payload))


def read_bookmarks(snapshots: DataFrame) -> DataFrame:
    """One row per (user_id, distinct id) of each stored list, with 1-based ``position``."""
    ids = snapshots.select("user_id", payload_ids("payload").alias("ids"))
    exploded = ids.select("user_id", F.posexplode("ids").alias("pos", "record_id"))
    return exploded.select(
        "user_id", "record_id", (F.col("pos") + 1).cast("bigint").alias("position")
    )


def invalid_bookmark_payloads(snapshots: DataFrame) -> DataFrame:
    """Stored payloads that cannot be read as a list of ids (treated as empty lists)."""
    return snapshots.where(payload_ids("payload").isNull()).select("user_id", "payload", "saved_at")


def encode_ids(ids: Column) -> Column:
    """Compact JSON array of strings; '[]' for an empty list."""
    return F.coalesce(F.to_json(ids), F.lit("[]"))


def write_shelves(shelves: DataFrame, path: str) -> None:
    """Overwrite the stored lists: ``shelves`` has ``user_id`` and ``payload``."""
    shelves.select("user_id", "payload").write.mode("overwrite").parquet(path)
