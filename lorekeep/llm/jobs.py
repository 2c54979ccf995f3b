"""The corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.llm.collocations import collocations
from lorekeep.llm.contamination import find_contamination
from lorekeep.llm.conversation_trie import conversation_trie, ordered_turns, share_heads
from lorekeep.llm.near_duplicates import near_duplicates
from lorekeep.llm.near_vectors import near_vectors
from lorekeep.llm.nearest_vectors import nearest_vectors
from lorekeep.llm.packing import pack_documents
from lorekeep.llm.private_data import KINDS, find_private_data, listed
from lorekeep.llm.quality import LEAST_SCORE, fit_quality, with_quality
from lorekeep.llm.repeated_passages import remove_repeated_passages
from lorekeep.llm.source_mix import mix_sources
from lorekeep.llm.token_grammar import read_token_shards, write_token_shards
from lorekeep.llm.tokens import vocabulary
from lorekeep.session import run_dir, share_library


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_grammar(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as grammar-compressed token shards, read them back and digest them."""
    path = run_dir(spark, "token-shards")
    write_token_shards(_table(spark, folder, "documents"), vocabulary(), path)
    ids = read_token_shards(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece with its digest."""
    pieces = pack_documents(_table(spark, folder, "documents"), vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents' sources to their target shares; how many words each document gives."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all documents: counts by kind, a digest of the fixed forms, all spans."""
    found = find_private_data(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = {f"n_{kind}": F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in KINDS}
    return found.select(
        "doc.doc_id",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles have a similarity of 0.8 or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of one label whose cosine is 0.93 or more."""
    return near_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings to every one whose id is divisible by 20."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def passages_once(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents the passages of 13 words that an earlier one has; digest what is kept."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _held_out() -> Column:
    """A quarter of all documents by a checksum of their ids, from which no label is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a network learned from the labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    network = fit_quality(docs, _table(spark, folder, "labels").where(~_held_out()))
    return with_quality(docs, network).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark's passages of ten words in all documents: words hit, and a digest of the items."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def shared_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations' beginnings, each conversation opened as its family's first one is."""
    conversations = _table(spark, folder, "conversations")
    return conversation_trie(share_heads(ordered_turns(conversations)), conversations)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in every language of all documents."""
    return collocations(_table(spark, folder, "documents"))
