"""Counting quotient filters of word-id n-grams: exact counters in little more than their information.

An n-gram of 2 to 5 word ids (32 bits each) is packed into three lanes, and the first lane is
permuted, invertibly, by the others. Its top bits are then spread evenly: they choose the part
a counter belongs to and, below that, its quotient. The quotient is kept by place alone (one
bit per counter and one per quotient), and everything else, the full remainder, is kept as it
is. So no two n-grams share a counter, and the ids can be read back.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lorekeep.llm.words import mix

_SALTS = np.array([0x8CB92BA72F3D8DD7, 0x2545F4914F6CDD1D], np.uint64)
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Counters(NamedTuple):
    """Counters in order of their permuted keys; ``lanes[0]`` is the permuted one."""

    lanes: tuple[np.ndarray, ...]
    counts: np.ndarray


def _unmix(values: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    first, second = (np.uint64(pow(m, -1, 1 << 64)) for m in _MULTIPLIERS)
    values = (values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))) * second
    values = (values ^ (values >> np.uint64(27)) ^ (values >> np.uint64(54))) * first
    return values ^ (values >> np.uint64(30)) ^ (values >> np.uint64(60))


def permuted(ids: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Pack and permute n-grams given as one array per place; two places make a lane."""
    lanes = [np.zeros(len(ids[0]), np.uint64) for _ in ids[::2]]
    for k, own in enumerate(ids):
        lanes[k // 2] |= own.astype(np.uint64) << np.uint64(0 if k % 2 else 32)
    for lane, salt in zip(lanes[1:], _SALTS, strict=False):
        lanes[0] ^= mix(lane ^ salt)
    return mix(lanes[0]), *lanes[1:]


def unpermuted(lanes: tuple[np.ndarray, ...], length: int) -> np.ndarray:
    """The word ids of permuted n-grams, one row each."""
    first = _unmix(lanes[0])
    for lane, salt in zip(lanes[1:], _SALTS, strict=False):
        first ^= mix(lane ^ salt)
    lanes = (first, *lanes[1:])
    low = np.uint64(0xFFFFFFFF)
    return np.stack([(lanes[k // 2] & low) if k % 2 else (lanes[k // 2] >> np.uint64(32)) for k in range(length)], axis=1)


def counted(lanes: tuple, counts: np.ndarray | None = None) -> tuple[Counters, np.ndarray]:
    """Add up equal keys, in order; also returns which counter each given key went to."""
    order = np.argsort(lanes[0], kind="stable")
    first, *rest = (lane[order] for lane in lanes)
    same = first[1:] == first[:-1]
    alike = np.logical_and.reduce([same, *(lane[1:] == lane[:-1] for lane in rest)])
    if (same != alike).any():
        # Different keys with one permuted lane: rare, and put in order by the other lanes.
        order = np.lexsort(lanes[::-1])
        first, *rest = (lane[order] for lane in lanes)
        alike = np.logical_and.reduce([lane[1:] == lane[:-1] for lane in (first, *rest)])
    new = np.concatenate([np.ones(min(1, len(order)), bool), ~alike])
    opens = np.flatnonzero(new)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    if counts is None:
        sums = np.diff(opens, append=len(order))
    else:
        sums = np.add.reduceat(counts[order], opens) if len(opens) else counts[:0]
    return Counters((first[opens], *(lane[opens] for lane in rest)), sums), place


def part_edges(counters: Counters, part_bits: int) -> np.ndarray:
    """Where each of the ``2 ** part_bits`` parts of a sorted set begins, and the last one ends."""
    parts = counters.lanes[0] >> np.uint64(64 - part_bits) if part_bits else np.zeros(len(counters.counts), np.uint64)
    return np.searchsorted(parts, np.arange((1 << part_bits) + 1, dtype=np.uint64))


def _layout(n: int, part_bits: int, length: int) -> tuple[int, int, int]:
    """Quotient bits, bytes of the first lane's remainder, and bytes of the other lanes."""
    quotient_bits = min(max(n, 1).bit_length() - 1, 63 - part_bits)
    return quotient_bits, (64 - part_bits - quotient_bits + 7) // 8, 4 * (length - 2)


def to_filter(counters: Counters, part_bits: int, length: int) -> bytes:
    """Write the sorted counters of one part as a quotient filter."""
    n = len(counters.counts)
    quotient_bits, own_bytes, _ = _layout(n, part_bits, length)
    rest = counters.lanes[0] << np.uint64(part_bits)
    remainder_bits = 64 - part_bits - quotient_bits
    within = rest >> np.uint64(part_bits)
    quotients = (within >> np.uint64(remainder_bits)).astype(np.int64)
    places = np.zeros(n + (1 << quotient_bits), bool)
    places[quotients + np.arange(n)] = True
    remainders = within & np.uint64((1 << remainder_bits) - 1)
    columns = [remainders.astype("<u8").view(np.uint8).reshape(n, 8)[:, :own_bytes]]
    # The second lane holds places 3 and 4, the third place 5, in its upper half.
    if length > 2:
        columns.append(counters.lanes[1].astype(">u8").view(np.uint8).reshape(n, 8)[:, : 4 if length == 3 else 8])
    if length > 4:
        columns.append(counters.lanes[2].astype(">u8").view(np.uint8).reshape(n, 8)[:, :4])
    small = np.minimum(counters.counts, 255).astype(np.uint8)
    large = counters.counts[counters.counts >= 255].astype("<i8")
    return b"".join([np.packbits(places).tobytes(), np.concatenate(columns, axis=1).tobytes(), small.tobytes(), large.tobytes()])


def from_filter(data: bytes, n: int, part: int, part_bits: int, length: int) -> Counters:
    """Read back what ``to_filter`` wrote."""
    quotient_bits, own_bytes, other_bytes = _layout(n, part_bits, length)
    raw = np.frombuffer(data, np.uint8)
    at = (n + (1 << quotient_bits) + 7) // 8
    quotients = np.flatnonzero(np.unpackbits(raw[:at], count=n + (1 << quotient_bits))) - np.arange(n)
    width = own_bytes + other_bytes
    rows = raw[at : at + n * width].reshape(n, width)
    at += n * width
    counts = raw[at : at + n].astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", offset=at + n)

    def lane(columns: np.ndarray, low: bool) -> np.ndarray:
        whole = np.zeros((n, 8), np.uint8)
        whole[:, : columns.shape[1]] = columns
        return whole.view("<u8" if low else ">u8").ravel().astype(np.uint64)

    first = lane(rows[:, :own_bytes], True) | quotients.astype(np.uint64) << np.uint64(64 - part_bits - quotient_bits)
    if part_bits:
        first |= np.uint64(part) << np.uint64(64 - part_bits)
    others = rows[:, own_bytes:]
    return Counters((first, *(lane(others[:, k : k + 8], False) for k in range(0, other_bytes, 8))), counts)


def merged(filters: list[Counters]) -> tuple[Counters, np.ndarray]:
    """Merge sorted filters of one part; also returns which counter each given one went to, one after another."""
    lanes = tuple(map(np.concatenate, zip(*(f.lanes for f in filters), strict=True)))
    return counted(lanes, np.concatenate([f.counts for f in filters]))
