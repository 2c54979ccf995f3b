"""Bookmark state kept current from a stream of toggle clicks.

One streaming aggregation, keyed by the pair ``(user_id, record_id)``, keeps
the set of distinct seqs of each pair in Spark's state store.  A redelivered
click (same ``user_id`` and ``seq``) adds nothing to the set, in whichever
batch it arrives, and parity, last seq and click order all follow seq, never
arrival order.  In update mode each micro-batch emits only the pairs it
changed.

The sinks write each micro-batch to its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a restart replaces its own output and
nothing is counted twice.  Readers take the newest row per key: the bookmark
table keeps pairs whose click count is odd, the counts are that table per
user, and click states are re-emitted for every click of a changed pair, so a
late click corrects the clicks after it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from lorekeep.schema import STAR_TOGGLES


def read_toggle_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    name_glob: str | None = None,
) -> DataFrame:
    """``star_toggles`` Parquet files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(STAR_TOGGLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    # Deliveries may land in nested folders (for example one per day).
    reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def pair_seqs(toggles: DataFrame) -> DataFrame:
    """Streaming ``user_id, record_id, seqs`` (sorted distinct seqs) for changed pairs."""
    return (
        toggles.where(F.col("record_id").isNotNull())
        .groupBy("user_id", "record_id")
        .agg(F.collect_set("seq").alias("seqs"))
        .select("user_id", "record_id", F.array_sort("seqs").alias("seqs"))
    )


def _pair_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        "user_id",
        "record_id",
        F.size("seqs").cast("bigint").alias("n"),
        F.array_max("seqs").alias("added_seq"),
    )


def _click_rows(batch: DataFrame) -> DataFrame:
    clicks = batch.select("user_id", "record_id", F.posexplode("seqs").alias("pos", "seq"))
    return clicks.select("user_id", "seq", "record_id", (F.col("pos") % 2 == 0).alias("bookmarked"))


def _snapshots(out: str) -> str:
    return out.rstrip("/") + "_snapshots"


def _newest_snapshot(spark: SparkSession, out: str, below: int | None = None) -> int | None:
    """The batch id of the newest snapshot (older than ``below`` if given), or None."""
    root = _snapshots(out)
    try:
        marks = spark.read.parquet(root).select("upto")
    except AnalysisException:
        return None
    if below is not None:
        marks = marks.where(F.col("upto") < below)
    return marks.agg(F.max("upto").alias("upto")).first().upto


def current_rows(spark: SparkSession, out: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Newest row per key: the newest snapshot plus the batches written after it.

    With ``upto`` (when compacting batch ``upto``) only older snapshots and
    batches up to ``upto`` count, so a replayed batch never reads the snapshot
    it is rewriting.
    """
    base = _newest_snapshot(spark, out, below=upto)
    batches = spark.read.parquet(out)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    if base is not None:
        snapshot = (
            spark.read.parquet(_snapshots(out))
            .where(F.col("upto") == base)
            .drop("upto")
            .withColumn("batch_id", F.lit(base))
        )
        batches = snapshot.unionByName(batches.where(F.col("batch_id") > base))
    return _latest(batches, keys)


def start_keyed(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    prepare,
    available_now: bool,
    keys: list[str] | None = None,
    compact_every: int | None = None,
):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare(batch).write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
        if compact_every and keys and batch_id % compact_every == compact_every - 1:
            snapshot = current_rows(spark, out, keys, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(
                os.path.join(_snapshots(out), f"upto={batch_id}")
            )

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its newest batch; each key has few batches."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch_id")


_PAIR_KEYS = ["user_id", "record_id"]
_CLICK_KEYS = ["user_id", "seq"]


def start_bookmark_state(
    toggles: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = None,
):
    """Start keeping the pair table under ``out`` current from a toggle stream."""
    return start_keyed(
        pair_seqs(toggles), out, checkpoint, _pair_rows, available_now, _PAIR_KEYS, compact_every
    )


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    """``user_id, record_id, n, added_seq``: every pair ever toggled, as of now."""
    return current_rows(spark, out, _PAIR_KEYS)


def read_bookmark_state(spark: SparkSession, out: str) -> DataFrame:
    """The current bookmark set: ``user_id, record_id, added_seq`` for pairs that are on."""
    pairs = read_pairs(spark, out)
    return pairs.where(F.col("n") % 2 == 1).select("user_id", "record_id", "added_seq")


def start_bookmark_counts(
    toggles: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = None,
):
    """Start keeping the pair table behind the per-user counts current."""
    return start_bookmark_state(toggles, out, checkpoint, available_now, compact_every)


def read_bookmark_counts(spark: SparkSession, out: str) -> DataFrame:
    """``user_id, n``: bookmarked ids per user (ids without a record included)."""
    on = F.when(F.col("n") % 2 == 1, 1).otherwise(0)
    return read_pairs(spark, out).groupBy("user_id").agg(F.sum(on).cast("bigint").alias("n"))


def start_toggle_states(
    toggles: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = None,
):
    """Start emitting click states; a changed pair re-emits all of its clicks."""
    return start_keyed(
        pair_seqs(toggles), out, checkpoint, _click_rows, available_now, _CLICK_KEYS, compact_every
    )


def read_toggle_states(spark: SparkSession, out: str) -> DataFrame:
    """``user_id, seq, record_id, bookmarked`` as of the newest batch that touched each click."""
    latest = current_rows(spark, out, _CLICK_KEYS)
    return latest.select("user_id", "seq", "record_id", "bookmarked")
