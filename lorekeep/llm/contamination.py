"""Benchmark passages in training texts: found by their word windows, removed as spans or documents.

The distinct windows of the benchmark are a hash set that every worker holds while it scans
whole texts once. A window whose hash is in the set is compared word by word with the
benchmark's before it counts. The set has a bounded size: a benchmark with more windows is
scanned for in several passes, each of which adds to what the ones before it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.staging import stored
from lorekeep.llm.words import split_words, spread, text_slices, window_hashes, word_hashes

WINDOW_WORDS = 10
# Windows that a worker holds at once, about 100 bytes each.
HELD_WINDOWS = 1_000_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_IS_SEPARATOR = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_FOUND = "doc_id bigint, text string, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


class Windows(NamedTuple):
    """Distinct windows of one length, in order of their hashes; window i has the words ``words[i]``."""

    hashes: np.ndarray
    words: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


def _item_windows(length: int):
    """Every window of every item as the hashes of its words; a shorter item is one window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows.column("text"), _IS_SEPARATOR)
                hashes = word_hashes(words, lower=True).astype("<u8").tobytes()
                for i, item in enumerate(rows.column("item").to_pylist()):
                    first, end = int(words.first[i]), int(words.first[i + 1])
                    if first == end:
                        continue
                    starts = range(first, max(first, end - length) + 1)
                    found = [hashes[8 * k : 8 * min(k + length, end)] for k in starts]
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.string()), pa.array(found)], ["item", "window"])

    return windows


def _held(table: pa.Table) -> list[Windows]:
    """The windows of a table ``(window, items)`` by length, ready to be searched."""
    sizes = np.array([len(window) // 8 for window in table.column("window").to_pylist()], np.int64)
    held = []
    for length in np.unique(sizes).tolist():
        rows = table.filter(pa.array(sizes == length))
        words = np.frombuffer(b"".join(rows.column("window").to_pylist()), "<u8").reshape(-1, length)
        hashes = window_hashes(words.ravel(), length)[::length]
        order = np.argsort(hashes)
        items = rows.column("items").take(pa.array(order)).to_pylist()
        first = np.concatenate([[0], np.cumsum([len(i) for i in items])]).astype(np.int64)
        held.append(Windows(hashes[order], words[order], first, np.array([x for i in items for x in i], object)))
    return held


def _scan(held):
    """Add the windows of a broadcast set to the ``spans`` and ``items`` of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows.column("text"), _IS_SEPARATOR)
                hashes = word_hashes(words, lower=True)
                before = rows.column("spans").to_pylist()
                items = {i: set(names) for i, names in enumerate(rows.column("items").to_pylist()) if names}
                change = np.zeros(len(hashes) + 1, np.int64)
                for i, spans in enumerate(before):
                    for span in spans:
                        change[words.first[i] + span["start"]] += 1
                        change[words.first[i] + span["end"]] -= 1
                for windows in held.value:
                    length = windows.words.shape[1]
                    hashed = window_hashes(hashes, length)
                    low = np.searchsorted(windows.hashes, hashed)
                    at = np.flatnonzero(windows.hashes[np.minimum(low, len(windows.hashes) - 1)] == hashed)
                    row = np.searchsorted(words.first, at, side="right") - 1
                    within = at + length <= words.first[row + 1]
                    at, row = at[within], row[within]
                    # Different windows may have one hash, so each is compared with all of them.
                    n = np.searchsorted(windows.hashes, hashed[at], side="right") - low[at]
                    window, at, row = spread(low[at], n), np.repeat(at, n), np.repeat(row, n)
                    same = np.ones(len(at), bool)
                    for k in range(length):
                        same &= hashes[at + k] == windows.words[window, k]
                    np.add.at(change, at[same], 1)
                    np.add.at(change, at[same] + length, -1)
                    for i, w in np.unique(np.stack([row[same], window[same]], axis=1), axis=0).tolist():
                        items.setdefault(i, set()).update(windows.items[windows.first_item[w] : windows.first_item[w + 1]])
                hit = np.cumsum(change)[:-1] > 0
                opens, closes = hit.copy(), hit.copy()
                opens[1:] &= ~hit[:-1]
                closes[:-1] &= ~hit[1:]
                # A text's edge ends a span.
                edges = words.first[(words.first > 0) & (words.first < len(hit))]
                opens[edges] |= hit[edges]
                closes[edges - 1] |= hit[edges - 1]
                opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
                offsets = np.searchsorted(opens, words.first)
                shift = np.repeat(words.first[:-1], np.diff(offsets))
                ends = [pa.array((x - shift).astype(np.int32)) for x in (opens, closes)]
                spans = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(ends, ["start", "end"]))
                named = pa.array([sorted(items.get(i, ())) for i in range(rows.num_rows)], pa.list_(pa.string()))
                columns = [rows.column("doc_id"), rows.column("text"), pa.array(np.diff(words.first)), spans, named]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "spans", "items"])

    return scan


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, held_windows: int = HELD_WINDOWS
) -> DataFrame:
    """Find the passages of ``docs(doc_id, text)`` that ``benchmark(item_id, text)`` also has.

    A window is ``window_words`` consecutive words of an item, or the whole of a shorter item
    with words. Returns every row of ``docs`` as ``doc_id, text, n_words``, with ``spans`` (runs
    of words inside windows, from ``start`` to before ``end``, counted from 0) and ``items``
    (the distinct ids of items with a window there, sorted as strings). Letter case (A to Z)
    and punctuation don't count. Null texts have no words; items without an id mark spans but
    are not named; repeated rows are treated alike; other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    windows = items.distinct().mapInArrow(_item_windows(window_words), "item string, window binary")
    windows = stored(windows.groupBy("window").agg(F.collect_set("item").alias("items")), "benchmark-windows")
    held = F.greatest(F.lit(1), F.size("items"))
    passes = -(-(windows.agg(F.sum(held)).first()[0] or 0) // held_windows)
    found = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for i in range(max(1, passes)):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(max(1, passes))) == i)
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(_held(part.toArrow()))), _FOUND)
        if i < passes - 1:
            found = stored(found, "contamination")
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            words = split_words(rows.column("text"), _IS_SEPARATOR)
            texts = rows.column("text").cast(pa.binary()).to_pylist()
            size = np.cumsum([0, *(len(text or b"") for text in texts)])
            for i, spans in enumerate(rows.column("spans").to_pylist()):
                kept, at = [], 0
                for span in spans:
                    first, end = int(words.first[i]) + span["start"], int(words.first[i]) + span["end"]
                    kept.append(texts[i][at : words.starts[first] - size[i]])
                    at = (words.starts[end] if end < words.first[i + 1] else words.ends[end - 1]) - size[i]
                if spans:
                    texts[i] = b"".join([*kept, texts[i][at:]])
            columns = [rows.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text"])


def remove_spans(found: DataFrame) -> DataFrame:
    """The documents ``(doc_id, text)`` without the spans that ``find_contamination`` found."""
    return found.select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id bigint, text string")


def remove_documents(found: DataFrame) -> DataFrame:
    """The documents ``(doc_id, text)`` in which ``find_contamination`` found nothing."""
    return found.where(F.size("spans") == 0).select("doc_id", "text")
