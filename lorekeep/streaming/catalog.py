"""Catalog ingest from a stream of arriving delivery files.

A redelivered file (same ``file_id``) is dropped by streaming deduplication,
whose state survives restarts through the checkpoint.  Each micro-batch parses
its new files once and stores the flattened record rows and the invalid files
in its own ``batch_id=<n>`` folders (overwritten if the batch is replayed).
The records table is read from the staged rows: null ids and every copy of an
id seen more than once across all batches are withdrawn, including copies
staged long before the repeat arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.functions import level_num
from lorekeep.schema import CATALOG_FILES
from lorekeep.sources import catalog_files
from lorekeep.streaming.bookmarks import current_rows, start_keyed


def read_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None, name_glob: str | None = None
) -> DataFrame:
    """``catalog_files`` Parquet files under ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(CATALOG_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    # Deliveries may land in nested folders (for example one per day).
    reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def start_catalog_ingest(files: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start staging the records of newly arrived, distinct catalog files under ``out``."""
    distinct = files.dropDuplicates(["file_id"])

    def stage(batch: DataFrame, batch_id: int) -> None:
        parsed = catalog_files.parse_files(batch).drop("content")
        parsed.write.mode("overwrite").parquet(os.path.join(out, "parsed", f"batch_id={batch_id}"))
        stored = batch.sparkSession.read.parquet(os.path.join(out, "parsed", f"batch_id={batch_id}"))
        catalog_files.records_of(stored).write.mode("overwrite").parquet(
            os.path.join(out, "staged", f"batch_id={batch_id}")
        )
        catalog_files.invalid_of(stored).write.mode("overwrite").parquet(
            os.path.join(out, "quarantine", "files", f"batch_id={batch_id}")
        )

    writer = (
        distinct.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(stage)
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_ingested_records(spark: SparkSession, out: str) -> DataFrame:
    """The records table: accepted rows of every staged batch, repeated ids withdrawn."""
    staged = spark.read.parquet(os.path.join(out, "staged")).drop("batch_id")
    return catalog_files.accepted_records(staged)


def write_ingested_records(spark: SparkSession, out: str) -> DataFrame:
    """Write the records table of everything staged so far to ``records`` under ``out``."""
    records = os.path.join(out, "records")
    read_ingested_records(spark, out).write.mode("overwrite").parquet(records)
    return spark.read.parquet(records)


_COUNT_KEYS = ["id", "empty_category_id"]


def record_places(files: DataFrame) -> DataFrame:
    """Streaming ``first`` and ``last`` place of every record id, and of every category by itself.

    A place is the file and the position in it, so a redelivered file repeats its places and changes
    nothing, while an id that occurs again has two different ones.  The state of an id has one size,
    however often it occurs.  Rows that stand for a category have its id in ``empty_category_id``.
    """
    parsed = catalog_files.parse_documents(files).where("valid")
    categories = parsed.select("file_id", F.posexplode("doc.categories").alias("category_index", "c"))
    categories = categories.where("c is not null")
    # One entry without a record stands for the category, so that empty ones are known too.
    numbered = F.transform(F.col("c.records"), lambda r, i: F.struct(i.alias("pos"), r["id"].alias("id"), r["level"].alias("level")))
    itself = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("level")))
    entries = categories.select(
        "file_id", "category_index", F.col("c.id").alias("category_id"),
        F.explode(F.concat(itself, F.coalesce(numbered, F.slice(itself, 1, 0)))).alias("r"),
    ).where("r.pos = -1 or r.id is not null")
    place = F.struct("file_id", "category_index", "r.pos", "category_id", level_num(F.col("r.level")).alias("level_num"))
    keyed = entries.select(
        F.col("r.id").alias("id"), F.when(F.col("r.pos") == -1, F.col("category_id")).alias("empty_category_id"), place.alias("place")
    )
    return keyed.groupBy(*_COUNT_KEYS).agg(F.min("place").alias("first"), F.max("place").alias("last"))


def start_catalog_counts(files: DataFrame, out: str, checkpoint: str, available_now: bool = True, compact_every: int | None = None):
    """Start keeping the places behind the catalog counts current under ``out``."""

    def rows(batch: DataFrame) -> DataFrame:
        once = F.col("id").isNotNull() & F.col("first").eqNullSafe(F.col("last"))
        return batch.select(*_COUNT_KEYS, "first.category_id", "first.level_num", once.alias("counts"))

    return start_keyed(record_places(files), out, checkpoint, rows, available_now, _COUNT_KEYS, compact_every)


def read_catalog_counts(spark: SparkSession, out: str) -> DataFrame:
    """Records per category in all, classified, and at levels 1 to 5, as of now.

    The newest row of an id replaces its earlier ones: once it repeats, it is no longer counted.
    """
    places = current_rows(spark, out, _COUNT_KEYS)

    def number(condition: Column) -> Column:
        return F.count_if(F.col("counts") & F.coalesce(condition, F.lit(False))).cast("bigint")

    level = F.col("level_num")
    levels = [number(level == n).alias(f"level_{n}") for n in range(1, 6)]
    return places.groupBy("category_id").agg(
        number(F.lit(True)).alias("records"), number(level >= 4).alias("classified"), *levels
    )
