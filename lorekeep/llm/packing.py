"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt at random into groups of bounded size, and each group is packed on
its own by first-fit decreasing. A tournament tree over the sequences' free space finds
the first one with room in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.tokens import KEPT_WORDS, binary_rows, encoder
from lorekeep.llm.words import spread, text_slices

SEQUENCE_TOKENS = 2048
GROUP_DOCS = 2048
LEAST_CUT = 16

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece: longest pieces first, each into the first sequence with room."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the larger one of room[2 i] and room[2 i + 1]
    placed = np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        placed[piece] = node - leaves
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


def fill_gaps(
    owner: np.ndarray, start: np.ndarray, length: np.ndarray, placed: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Empty the last sequences into the free space of the others, cutting pieces to size."""
    free = capacity - np.bincount(placed, length).astype(np.int64)
    gaps = [s for s in np.argsort(free, kind="stable").tolist() if free[s] >= LEAST_CUT]
    pieces = dict.fromkeys(gaps)
    for piece in np.flatnonzero(free[placed] >= LEAST_CUT).tolist():
        pieces[placed[piece]] = [*(pieces[placed[piece]] or []), piece]
    owner, start, length, placed = owner.tolist(), start.tolist(), length.tolist(), placed.tolist()
    taker = 0
    for giver in reversed(gaps):
        for piece in pieces[giver]:
            while length[piece] and taker < len(gaps) and gaps[taker] != giver:
                part = min(length[piece], int(free[gaps[taker]]))
                if part == length[piece]:
                    placed[piece] = gaps[taker]
                else:
                    owner.append(owner[piece])
                    start.append(start[piece])
                    length.append(part)
                    placed.append(gaps[taker])
                    start[piece] += part
                    length[piece] -= part
                free[gaps[taker]] -= part
                if free[gaps[taker]] < LEAST_CUT:
                    taker += 1
                if placed[piece] != giver:
                    break
        if taker >= len(gaps) or gaps[taker] == giver:
            break
    return tuple(np.array(x, np.int64) for x in (owner, start, length, placed))


def _pack_group(group: int, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int) -> pa.RecordBatch:
    n_full, rest = sizes // capacity, sizes % capacity
    owner = np.repeat(np.arange(len(sizes)), n_full)
    start = spread(np.zeros(len(sizes), np.int64), n_full) * capacity
    full = len(owner)
    tails = np.flatnonzero(rest)
    packed = fill_gaps(
        tails, n_full[tails] * capacity, rest[tails], first_fit_decreasing(rest[tails], capacity), capacity
    )
    owner, start = np.concatenate([owner, packed[0]]), np.concatenate([start, packed[1]])
    length = np.concatenate([np.full(full, capacity), packed[2]])
    sequence = np.concatenate([np.arange(full), full + packed[3]])
    order = np.lexsort((start, owner, sequence))
    owner, start, length, sequence = owner[order], start[order], length[order], sequence[order]
    before = np.cumsum(length) - length
    opens = np.flatnonzero(np.diff(sequence, prepend=-1))
    offset = before - np.repeat(before[opens], np.diff(opens, append=len(sequence)))
    doc_start = np.cumsum(sizes) - sizes
    columns = [pa.array(x) for x in (start, length, sizes[owner], (group << 32) + sequence, offset)]
    piece_ids = binary_rows(ids[spread(doc_start[owner] + start, length)], length)
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(owner)), *columns, piece_ids], names)


def pack_documents(
    docs: DataFrame,
    vocabulary_text: str,
    capacity: int = SEQUENCE_TOKENS,
    group_docs: int = GROUP_DOCS,
    seed: int = 11,
    kept_words: int = KEPT_WORDS,
) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: where it starts in the document, its length
    and ids (little-endian unsigned 32-bit integers), the document's number of tokens, the
    sequence and the offset there. A document longer than a sequence is cut into full ones
    and a rest. Space that first-fit decreasing leaves open is filled with cuts, so at most
    about one sequence of a group needs padding. Documents end with id 1, so a null or
    empty text is one token. Rows that repeat a ``doc_id`` are packed each; other columns
    are ignored; an empty table gives no rows. Workers remember the ids of about ``kept_words``
    words.
    """
    groups = max(1, -(-docs.count() // group_docs))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, current, held = encoder(vocabulary_text, kept_words), None, []

        def close() -> pa.RecordBatch:
            doc_ids, ids, sizes = zip(*held, strict=True)
            return _pack_group(current, pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(sizes), capacity)

        for batch in batches:
            for rows in text_slices(batch):
                group = rows.column("grp").to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
                for a, b in zip(edges, edges[1:], strict=False):
                    if held and group[a] != current:
                        yield close()
                        held = []
                    current = int(group[a])
                    part = rows.slice(a, b - a)
                    held.append((part.column("doc_id"), *coder.encode(part.column("text"))))
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    dealt = rows.withColumn("grp", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups)).cast("int"))
    return dealt.repartition("grp").sortWithinPartitions("grp", "doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
