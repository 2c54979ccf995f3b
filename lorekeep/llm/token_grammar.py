"""A corpus as token ids, compressed shard by shard with a Re-Pair grammar.

A shard is one Parquet row holding whole documents in ascending id order. Frequent
pairs of neighbouring symbols are replaced by new symbols again and again; the row
keeps the rules, how many ids each rule stands for, and what is left of the
sequence. The expansion lengths lead from a token position to the symbol that covers
it, so a few ids can be decoded without the rest (``decode_slice``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lorekeep.llm.tokens import binary_rows, encoder
from lorekeep.llm.words import spread, text_slices

SHARD_TOKENS = 1 << 20
ROUNDS = 10
LEAST_COUNT = 8
TABLE_BITS = 18

SHARD_SCHEMA = (
    "part int, shard int, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "first_rule bigint, rules binary, rule_tokens binary, symbols binary, symbol_bytes int"
)


def compress(ids: np.ndarray, rounds: int = ROUNDS) -> tuple[int, np.ndarray, np.ndarray]:
    """Re-Pair: the first rule's symbol, the rules' pairs of symbols, and the remaining sequence.

    Each round counts all neighbouring pairs in a hash table (of pairs that meet in one
    slot, one is counted now and the others in a later round), gives the frequent ones a
    symbol each, and replaces them from left to right without overlap. Symbols stay below
    65,536 where the ids do, so that the sequence fits 16 bits.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    room = (1 << 16) - first if first < 1 << 16 else 1 << 16
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    made = 0
    for round_ in range(rounds):
        share = (room - made) if round_ == rounds - 1 else (room - made) // 3
        if len(symbols) < 2 or share < 1:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        held = np.zeros(1 << TABLE_BITS, np.uint64)
        held[slots] = pairs
        own = held[slots] == pairs
        counts = np.bincount(slots[own], minlength=len(held))
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            break
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:share]]
        rule_of = np.full(len(held), -1, np.int64)
        rule_of[frequent] = np.arange(len(frequent))
        rule = np.where(own, rule_of[slots], -1)
        at = np.flatnonzero(rule >= 0)
        # In a run of neighbouring matches every second one is replaced.
        opens = np.diff(at, prepend=-2) > 1
        at = at[(at - np.maximum.accumulate(np.where(opens, at, 0))) % 2 == 0]
        used = np.bincount(rule[at], minlength=len(frequent))
        at = at[used[rule[at]] > 1]
        kept = np.flatnonzero(used > 1)
        number = np.zeros(len(frequent), np.uint32)
        number[kept] = first + made + np.arange(len(kept))
        pair = held[frequent[kept]]
        rules.append(np.stack([pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        made += len(kept)
        symbols[at] = number[rule[at]]
        symbols = np.delete(symbols, at + 1)
    return first, np.concatenate(rules), symbols


def expansions(first: int, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What every rule stands for: all rules' ids in a row, and the number of ids of each."""
    flat, owner = rules.ravel().astype(np.int64), np.repeat(np.arange(len(rules)), 2)
    while len(flat) and (flat >= first).any():
        sizes = np.where(flat >= first, 2, 1)
        left = np.cumsum(sizes) - sizes
        owner = np.repeat(owner, sizes)
        nested = np.flatnonzero(flat >= first)
        out = np.repeat(flat, sizes)
        pair = rules[flat[nested] - first]
        out[left[nested]], out[left[nested] + 1] = pair[:, 0], pair[:, 1]
        flat = out
    return flat.astype(np.uint32), np.bincount(owner, minlength=len(rules)).astype(np.int64)


def _expand(symbols: np.ndarray, first: int, flat: np.ndarray, rule_tokens: np.ndarray) -> np.ndarray:
    nested = symbols >= first
    lengths, starts = np.ones(len(symbols), np.int64), symbols.astype(np.int64)
    rule = symbols[nested].astype(np.int64) - first
    lengths[nested] = rule_tokens[rule]
    # Plain ids are read from a table of themselves in front of the rules' ids.
    starts[nested] = first + (np.cumsum(rule_tokens) - rule_tokens)[rule]
    return np.concatenate([np.arange(first, dtype=np.uint32), flat])[spread(starts, lengths)]


def _unpack(row: dict) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}")
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return symbols, row["first_rule"], rules, np.frombuffer(row["rule_tokens"], "<u4").astype(np.int64)


def decode(row: dict) -> np.ndarray:
    """All ids of a shard."""
    symbols, first, rules, rule_tokens = _unpack(row)
    return _expand(symbols, first, expansions(first, rules)[0], rule_tokens)


def decode_slice(row: dict, start: int, stop: int) -> np.ndarray:
    """The ids at token positions ``start`` to ``stop`` of a shard, from the symbols that cover them."""
    symbols, first, rules, rule_tokens = _unpack(row)
    lengths = np.ones(len(symbols), np.int64)
    lengths[symbols >= first] = rule_tokens[symbols[symbols >= first].astype(np.int64) - first]
    ends = np.cumsum(lengths)
    left, right = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    before = int(ends[left - 1]) if left else 0
    ids = _expand(symbols[left:right], first, expansions(first, rules)[0], rule_tokens)
    return ids[start - before : stop - before]


def _shard_row(part: int, shard: int, start: int, doc_ids: list[pa.Array], ids: np.ndarray, lengths: np.ndarray):
    first, rules, symbols = compress(ids)
    width = 2 if first + len(rules) <= 1 << 16 else 4
    row = {
        "part": part,
        "shard": shard,
        "start": start,
        "n_tokens": len(ids),
        "doc_ids": pa.concat_arrays(doc_ids).to_pylist(),
        "doc_tokens": lengths.tolist(),
        "first_rule": first,
        "rules": rules.astype("<u4").tobytes(),
        "rule_tokens": expansions(first, rules)[1].astype("<u4").tobytes(),
        "symbols": symbols.astype(f"<u{width}").tobytes(),
        "symbol_bytes": width,
    }
    schema = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
        + [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("first_rule", pa.int64())]
        + [("rules", pa.binary()), ("rule_tokens", pa.binary()), ("symbols", pa.binary()), ("symbol_bytes", pa.int32())]
    )
    return pa.RecordBatch.from_pylist([row], schema=schema)


def write_token_shards(
    docs: DataFrame, vocabulary_text: str, path: str, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode ``docs(doc_id, text)`` and write the compressed shards to ``path``.

    Documents lie in ascending ``doc_id`` order over all shards (null first, repeated ids
    side by side); other columns are ignored. Every document ends with id 1; a null or
    empty text is that id alone. A shard is closed once it holds ``shard_tokens`` ids. An
    empty table gives no shard.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, coder = TaskContext.get().partitionId(), encoder(vocabulary_text)
        shard = start = held = 0
        doc_ids, ids, lengths = [], [], []

        def close() -> pa.RecordBatch:
            return _shard_row(part, shard, start, doc_ids, np.concatenate(ids), np.concatenate(lengths))

        for batch in batches:
            for rows in text_slices(batch):
                coded, sizes = coder.encode(rows.column("text"))
                doc_ids.append(rows.column("doc_id"))
                ids.append(coded)
                lengths.append(sizes)
                held += len(coded)
                if held >= shard_tokens:
                    yield close()
                    shard, start, held = shard + 1, start + held, 0
                    doc_ids, ids, lengths = [], [], []
        if doc_ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode written shards: ``(doc_id, start, n_tokens, ids)`` for every document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row per written part: the ids in all parts before it.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["doc_tokens"], np.int64)
                starts = row["before"] + row["start"] + np.cumsum(lengths) - lengths
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, binary_rows(decode(row), lengths)], ["doc_id", "start", "n_tokens", "ids"]
                )

    return shards.join(F.broadcast(parts), "part").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
