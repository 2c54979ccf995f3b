"""A byte-level convolutional network that scores the quality of whole texts.

Learned filters slide over the bytes of a text, and in each overlapping chunk every filter
keeps its strongest response. A chunk's responses give one value, and the mean over all
chunks one probability. Besides a byte the filters see whether the text repeats itself there,
which tells running text from one word said again and again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lorekeep.llm.words import spread, text_bytes, text_slices

FILTERS = 16
WIDTH = 6
STRIDE = 2
BLOCK = 64  # filter positions; a chunk is two neighbouring blocks
REPEAT = 8  # bytes that must recur
RECENT = 48  # within so many bytes
LEAST_SCORE = 0.7

TRAINING_ROWS = 4096
STEPS = 400
BATCH = 256
RATE = 0.02


class Network(NamedTuple):
    """Filter weights by place and input symbol, and how their responses are combined."""

    filters: np.ndarray  # WIDTH x 512 x FILTERS
    offsets: np.ndarray
    weights: np.ndarray
    bias: float


def symbols_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Input symbols of all texts in a row, and the offset of each text.

    A symbol is a byte, plus 256 where the text repeats itself. Texts are padded with zeros
    to the width of a filter at least.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    symbols = data.astype(np.int16)
    if len(data) >= REPEAT:
        eights = np.ndarray(len(data) - REPEAT + 1, "<u8", np.ascontiguousarray(data), strides=(1,))
        n = sizes // REPEAT
        at = spread(np.zeros(len(n), np.int64), n) * REPEAT
        ahead, at = at, at + np.repeat(offsets[:-1], n)
        repeats = np.zeros(len(at), bool)
        for gap in range(1, RECENT):
            repeats |= (ahead >= gap) & (eights[at] == eights[np.maximum(at - gap, 0)])
        symbols[spread(at[repeats], np.full(int(repeats.sum()), REPEAT))] += 256
    padded = np.maximum(sizes, WIDTH)
    starts = np.cumsum(padded) - padded
    out = np.zeros(int(padded.sum()), np.int16)
    out[spread(starts, sizes)] = symbols
    return out, np.append(starts, len(out))


def blocks_of(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter positions of all texts, where blocks of them start, and each text's number of blocks."""
    n = (np.diff(offsets) - WIDTH) // STRIDE + 1
    n_blocks = -(-n // BLOCK)
    before = np.cumsum(n) - n
    positions = np.repeat(offsets[:-1], n) + STRIDE * spread(np.zeros(len(n), np.int64), n)
    starts = np.repeat(before, n_blocks) + BLOCK * spread(np.zeros(len(n), np.int64), n_blocks)
    return positions, starts, n_blocks


def scores(network: Network, texts: pa.Array) -> np.ndarray:
    """The probability that each text is of good quality."""
    symbols, offsets = symbols_of(texts)
    positions, starts, n_blocks = blocks_of(offsets)
    if not len(positions):
        return np.zeros(0)
    strongest = []
    # Blocks of the slice in portions that fit the processor's cache.
    for low in range(0, len(starts), 64):
        here = starts[low : low + 65]
        stop = here[64] if len(here) == 65 else len(positions)
        at = positions[here[0] : stop]
        response = network.filters[0][symbols[at]]
        for place in range(1, WIDTH):
            response += network.filters[place][symbols[at + place]]
        strongest.append(np.maximum.reduceat(response, here[:64] - here[0], axis=0))
    strongest = np.concatenate(strongest)
    first = np.cumsum(n_blocks) - n_blocks
    last = first + n_blocks - 1
    # Each block with the next one; a text's last block only if it is the only one.
    chunks = np.maximum(strongest, np.append(strongest[1:], strongest[-1:], axis=0))
    chunks[last] = strongest[last]
    value = np.maximum(chunks + network.offsets, 0) @ network.weights + network.bias
    value[last[n_blocks > 1]] = 0
    mean = np.add.reduceat(value.astype(np.float64), first) / np.maximum(n_blocks - 1, 1)
    return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def train(texts: pa.Array, good: np.ndarray, steps: int = STEPS, seed: int = 13) -> Network:
    """Fit a network to labelled texts by gradient steps on chunks drawn from all over them.

    Good and bad texts are drawn equally often. Where either is missing the network gives
    every text the label there is, and without any text it calls all good.
    """
    random = np.random.default_rng(seed)
    filters = random.normal(0, 0.1, (WIDTH, 512, FILTERS)).astype(np.float32)
    offsets, weights = np.zeros(FILTERS, np.float32), random.normal(0, 0.5, FILTERS).astype(np.float32)
    bias = np.zeros(1, np.float32)
    if good.all() or not good.any():
        return Network(filters, offsets, weights * 0, -30.0 if len(good) and not good.any() else 30.0)
    symbols, starts = symbols_of(texts)
    sizes = np.diff(starts)
    groups = [np.flatnonzero(good), np.flatnonzero(~good)]
    values = [filters, offsets, weights, bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    inside = STRIDE * np.arange(2 * BLOCK)
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(group, BATCH // 2) for group in groups])
        room = np.maximum(sizes[rows] - WIDTH - inside[-1], 0)
        at = starts[rows] + (random.random(BATCH) * (room + 1)).astype(np.int64)
        # A text shorter than a chunk repeats its last position, which changes no maximum.
        at = np.minimum(at[:, None] + inside, (starts[rows] + sizes[rows] - WIDTH)[:, None])
        seen = symbols[at[:, :, None] + np.arange(WIDTH)]
        response = sum(filters[place][seen[:, :, place]] for place in range(WIDTH))
        peak = response.argmax(axis=1)
        held = np.take_along_axis(response, peak[:, None], 1)[:, 0] + offsets
        active = np.maximum(held, 0)
        error = 1 / (1 + np.exp(-np.clip(active @ weights + bias, -30, 30))) - good[rows]
        back = (error[:, None] * weights * (held > 0) / BATCH).astype(np.float32)
        gradient = np.zeros_like(filters)
        for place in range(WIDTH):
            np.add.at(gradient[place], (seen[np.arange(BATCH)[:, None], peak, place], np.arange(FILTERS)), back)
        gradients = [gradient, back.sum(0), active.T @ error / BATCH + 1e-3 * weights, error.mean(keepdims=True)]
        rate = RATE * (1 - step / (steps + 1))
        for value, grad, (mean, square) in zip(values, gradients, moments, strict=True):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            scale = np.sqrt(square / (1 - 0.99**step)) + 1e-8
            value -= (rate * mean / (1 - 0.9**step) / scale).astype(np.float32)
    return Network(filters, offsets, weights, float(bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Fit a network to ``docs(doc_id, text)`` with ``labels(doc_id, quality)``.

    At most ``rows`` labelled documents are used, drawn by a hash of their ids. Labels that
    are null or name no document are ignored.
    """
    drawn = labels.where("quality is not null").select("doc_id", (F.col("quality") > 0).alias("good"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").toArrow()
    texts = sample.column("text").cast(pa.large_string()).combine_chunks()
    return train(texts, sample.column("good").to_numpy().astype(bool))


def with_quality(docs: DataFrame, network: Network, column: str = "score") -> DataFrame:
    """Add the score of ``text`` to every row; other columns pass through as they are.

    Null and empty texts are scored like any other, as padding alone. ``column`` must be a new name.
    """
    schema = StructType([*docs.schema.fields, StructField(column, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                found = pa.array(scores(network, rows.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([*rows.columns, found], [*rows.schema.names, column])

    return docs.mapInArrow(score, schema)
