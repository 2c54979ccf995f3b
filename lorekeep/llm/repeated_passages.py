"""Removing passages that an earlier document already has, by level-wise doubling of windows.

Windows of about half the asked length are looked for first, and only those that occur in
several documents are extended to the full length. Of the short windows, each full one
needs just the one with the least hash, so about a quarter of them is ever shuffled, and no
repeated passage is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.words import Words, split_words, spread, text_slices, window_hashes, word_hashes

WINDOW_WORDS = 13

WINDOWS = "hash bigint, doc bigint, row bigint, start int"


def _full_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows within one text, and the rows they belong to."""
    n = np.maximum(np.diff(words.first) - length + 1, 0)
    return spread(words.first[:-1], n), np.repeat(np.arange(len(n)), n)


def _anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each full window its short window of the least hash (the first of equals), by first words.

    Equal full windows have it at the same place.
    """
    half = (length + 1) // 2
    short = window_hashes(hashes, half)
    within = length - half + 1
    if len(short) < within:
        return np.zeros(0, np.int64)
    least = short[: len(short) - within + 1].copy()
    at = np.zeros(len(least), np.int64)
    for k in range(1, within):
        other = short[k : k + len(least)]
        smaller = other < least
        least[smaller] = other[smaller]
        at[smaller] = k
    return at + np.arange(len(least))


def _batch(rows: pa.RecordBatch, hashes: np.ndarray, owner: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    owner = pa.array(owner)
    columns = [rows.column("doc").take(owner), rows.column("row").take(owner), pa.array(starts.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *columns], ["hash", "doc", "row", "start"])


def _short_windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows.column("text"))
                hashes = word_hashes(words)
                starts, owner = _full_windows(words, length)
                chosen = _anchors(hashes, length)[starts]
                new = np.diff(chosen, prepend=-1) != 0
                chosen, owner = chosen[new], owner[new]
                short = window_hashes(hashes, (length + 1) // 2)
                yield _batch(rows, short[chosen], owner, chosen - words.first[owner])

    return windows


def _extended_windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch.filter(batch.column("starts").is_valid())):
                words = split_words(rows.column("text"))
                hashes = word_hashes(words)
                repeated = _marked(words, rows.column("starts"), 1)
                starts, owner = _full_windows(words, length)
                kept = repeated[_anchors(hashes, length)[starts]]
                starts, owner = starts[kept], owner[kept]
                yield _batch(rows, window_hashes(hashes, length)[starts], owner, starts - words.first[owner])

    return windows


def _marked(words: Words, starts: pa.Array, length: int) -> np.ndarray:
    """Which words lie in windows of ``length`` words with these starts (lists by row)."""
    lists = starts.cast(pa.large_list(pa.int32())).fill_null([]) if starts.null_count else starts
    at = lists.flatten().to_numpy() + np.repeat(words.first[:-1], np.diff(lists.offsets.to_numpy()))
    change = np.bincount(at, minlength=len(words.starts) + length + 1)
    change[length:] -= np.bincount(at, minlength=len(change))[:-length]
    return np.cumsum(change)[: len(words.starts)] > 0


def _of_repeated(later_only: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From windows sorted by hash and document keep those that several documents have.

    ``later_only`` leaves out the first document's. Rows stream through; only those of a
    run's first document wait for a second one.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last_hash, first_doc = [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, docs = batch.column("hash").to_numpy(), batch.column("doc").to_numpy()
            opens = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            sizes = np.diff(opens, append=len(hashes))
            firsts = docs[opens].copy()
            if hashes[0] == last_hash:
                firsts[0] = first_doc
            several = docs[opens + sizes - 1] > firsts
            if hashes[0] == last_hash and several[0]:
                yield from waiting
            if hashes[0] != last_hash or several[0] or len(opens) > 1:
                waiting = []
            later = docs > np.repeat(firsts, sizes)
            keep = later if later_only else np.repeat(several, sizes)
            yield batch.filter(pa.array(keep)).select(["row", "start"])
            last_hash, first_doc = hashes[-1], firsts[-1]
            if not later_only and not several[-1]:
                waiting.append(batch.slice(int(opens[-1])).select(["row", "start"]))

    return repeated


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word in a window of ``window_words`` words that a smaller ``doc_id`` also has.

    Returns ``doc_id, text`` (the words kept, joined by single spaces), ``n_words`` and
    ``n_removed`` for every row of ``docs(doc_id, text)``. Windows are judged on the input. A
    null text has no words; a null ``doc_id`` comes before all others; rows that repeat a
    ``doc_id`` keep what they share; other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("doc"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("row", F.xxhash64("doc", "text"))

    def repeated(windows: DataFrame, later_only: bool) -> DataFrame:
        ordered = windows.repartition("hash").sortWithinPartitions("hash", "doc")
        found = ordered.mapInArrow(_of_repeated(later_only), "row bigint, start int")
        return found.groupBy("row").agg(F.collect_set("start").alias("starts"))

    # Both joins read one shuffle of the texts, as nothing else tells their left sides apart.
    short = repeated(texts.select("doc", "row", "text").mapInArrow(_short_windows(window_words), WINDOWS), False)
    full = texts.join(short, "row", "left").mapInArrow(_extended_windows(window_words), WINDOWS)
    covered = texts.join(repeated(full, True), "row", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows.column("text"))
                removed = _marked(words, rows.column("starts"), window_words)
                sums = np.concatenate([[0], np.cumsum(removed)])
                kept = []
                for i, text in enumerate(rows.column("text").cast(pa.binary()).to_pylist()):
                    own = text.split()
                    a, b = words.first[i], words.first[i + 1]
                    if sums[b] > sums[a]:
                        own = [own[k] for k in np.flatnonzero(~removed[a:b]).tolist()]
                    kept.append(b" ".join(own))
                n_words, n_removed = np.diff(words.first), np.diff(sums[words.first])
                columns = [rows.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(n_words), pa.array(n_removed)], ["doc_id", "text", "n_words", "n_removed"]
                )

    return covered.mapInArrow(remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")
