"""Words of whole Arrow text columns as numpy arrays: positions and 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13.
All functions work on a slice of a column at once; ``text_slices`` keeps such a
slice small however long the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SEPARATORS = (9, 10, 11, 12, 13, 32)

_IS_SEPARATOR = np.isin(np.arange(256), SEPARATORS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# One random 64-bit value per byte, and the odd base of the rolling sums.
_BYTE_VALUE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a column slice; row i owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(
    batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes of text, one row at least each."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    start = 0
    while start < batch.num_rows:
        within = int(np.searchsorted(np.cumsum(sizes[start:]), limit, side="right"))
        yield batch.slice(start, max(1, within))
        start += max(1, within)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, is_separator: np.ndarray = _IS_SEPARATOR) -> Words:
    """Find the words of every text of a column; ``is_separator`` tells it for each of the 256 bytes."""
    data, offsets = text_bytes(column)
    inside = ~is_separator[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    # A text's edge parts words as a separator does.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges]
    finishes[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        powers = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        powers[0] = 1
        known = np.multiply.accumulate(powers)
        # One very long text doesn't keep its table in the worker.
        if len(known) <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` reads A to Z as a to z."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    data = _LOWER[words.data] if lower else words.data
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    value = (sums[words.ends] - sums[words.starts]) * _powers(_BASE_INVERSE, len(data) + 1)[words.starts]
    return mix(value + (words.ends - words.starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value = value * np.uint64(_BASE) + hashes[k : k + n]
    return mix(value)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all ranges ``starts[i] .. starts[i] + lengths[i]``, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
