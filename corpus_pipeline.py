"""A training corpus from raw documents, in stages that can each be rerun on their own.

Every stage takes all documents that the one before it kept, and its result is stored as
Parquet and read again. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.llm.near_duplicates import near_duplicates
from lorekeep.llm.packing import pack_documents
from lorekeep.llm.private_data import find_private_data, redact
from lorekeep.llm.quality import LEAST_SCORE, fit_quality, with_quality
from lorekeep.llm.source_mix import mix_sources, repeat_copies
from lorekeep.llm.staging import broadcast_if_small, stored
from lorekeep.llm.tokens import vocabulary
from lorekeep.session import share_library

# Workers also hold what earlier stages left there, so packing remembers fewer words than it could.
KEPT_WORDS = 200_000


def _recounted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their changed texts have it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    share_library(spark)
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    return with_quality(docs, network, score).where(F.col(score) >= LEAST_SCORE).drop(score)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, whatever the rows' ids; rows without words all stay."""
    share_library(spark)
    doc = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), doc)
    found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "doc.text"))
    keys = found.groupBy(F.col("doc_id").alias("key")).agg(
        F.bool_and("kept").alias("kept"), ((F.count("*") > 1) & (F.max("n_shingles") > 0)).alias("repeated")
    )
    # Only the keys of rows that are not simply kept.
    keys = broadcast_if_small(stored(keys.where("repeated or not kept"), "copies"))
    once = rows.join(keys, "key", "left_anti").select("doc")
    repeated = keys.where("kept")
    if not repeated.isEmpty():
        once = once.union(rows.join(repeated, "key").groupBy("key").agg(F.min("doc").alias("doc")).select("doc"))
    return once.select("doc.*")


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _recounted(redact(find_private_data(docs)))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the documents of each source as often as its target asks for."""
    return _recounted(repeat_copies(mix_sources(docs)))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the corpus into training sequences; one row per piece of a document, with its ids."""
    share_library(spark)
    return pack_documents(docs, vocabulary(), kept_words=KEPT_WORDS)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("private_data", without_private_data),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return stored(STAGES[-1][1](spark, docs, folder), f"corpus-{STAGES[-1][0]}")
