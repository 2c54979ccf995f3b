"""The trie of conversation beginnings: which conversations share their first turns, and what that saves.

A beginning is known by two 64-bit hashes, each the exclusive or of its turns' hashes, so those
of all beginnings are running aggregates that may be split anywhere. Equal beginnings are one
node. Totals over subtrees come from parallel tree contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.staging import stored
from lorekeep.llm.tree_totals import subtree_totals
from lorekeep.operators.ranking import with_group_rank

# Running hashes of a long conversation are worked out in blocks of so many turns.
BLOCK_TURNS = 1024
KEY = ["depth", "h1", "h2"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Number every conversation's turns from 1: ``(conv_id, place, t1, t2, words)``.

    Turns follow ``turn`` (null first), then role and text. A null role or text is empty. ``t1``
    and ``t2`` are hashes of role and text, ``words`` the number of words in the text.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"),
    ).withColumns({
        "t1": F.xxhash64("role", "text"),
        "t2": F.xxhash64(F.lit(1), "role", "text"),
        "words": F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"),
    })
    return with_group_rank(turns, ["conv_id"], ["turn", "role", "text"], "place", drop=["role", "text"]).drop("turn")


def share_heads(turns: DataFrame, family: int = 20, most: int = 4) -> DataFrame:
    """Give conversations the first turns of their family's first one, as regenerated replies have.

    Conversation ``c`` starts with the first ``h`` turns of ``c - c % family`` (all if it has
    fewer, none if there is no such conversation), ``h`` being a checksum of ``c`` below ``most``;
    its own turns after its first ``h`` follow. Takes and returns ``ordered_turns``' columns.
    """
    turns = turns.withColumn("h", F.crc32(F.col("conv_id").cast("string")) % most)
    head = turns.where((F.col("conv_id") % family == 0) & (F.col("place") < most))
    head = head.select(F.col("conv_id").alias("base"), *turns.columns[1:-1])
    base = (F.col("conv_id") - F.col("conv_id") % family).alias("base")
    all_ = turns.select("conv_id", "h", base).distinct()
    given = all_.join(head, "base").where("place <= h")
    # Conversations whose family's first one is absent, or shorter than what they should take.
    lengths = head.groupBy("base").agg(F.max("place").alias("has"))
    short = all_.join(lengths, "base", "left").select("conv_id", (F.col("h") - F.coalesce("has", F.lit(0))).alias("missing"))
    own = turns.where("place > h").join(short.where("missing > 0"), "conv_id", "left")
    own = own.withColumn("place", F.col("place") - F.coalesce("missing", F.lit(0)))
    columns = turns.columns[:-1]
    return given.select(columns).union(own.select(columns))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from rows in order of node and id."""
    key, digest = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in KEY], axis=1)
        ids = list(map(str, batch.column("conv_id").to_pylist()))
        opens = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])).tolist()
        done = []
        for start, end in zip(opens, [*opens[1:], len(ids)], strict=True):
            part = ",".join(ids[start:end]).encode()
            if (here := tuple(keys[start].tolist())) == key:
                digest.update(b"," + part)
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = here, sha256(part)
        yield _digests(done)
    if key:
        yield _digests([(*key, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*KEY, "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` as a node of their trie.

    ``turns`` is as ``ordered_turns`` gives it. ``conversations(conv_id)`` names all
    conversations, also those without turns, which end at the root. Returns per node
    ``conv_id`` (its smallest member), ``depth`` in turns, ``parent_conv_id`` (null for the
    root), ``n_convs`` (conversations that start so), ``n_children``, ``n_leaves`` (childless
    nodes of its subtree), ``saved_tokens`` (words that the subtree's nodes need not repeat,
    once per further member) and ``ends_sha256`` (digest of the ids of conversations that end
    there, in order). Without conversations there are no nodes.
    """
    salted = turns.withColumnRenamed("place", "depth").withColumns({
        "s1": F.xxhash64("depth", "t1"), "s2": F.xxhash64("depth", "t2"), "block": F.floor((F.col("depth") - 1) / BLOCK_TURNS)
    })
    salted = stored(salted.select("conv_id", "depth", "block", "s1", "s2", "words"), "turns")
    running = Window.partitionBy("conv_id", "block").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = salted.where((F.col("block") > 0) | (F.col("depth") == BLOCK_TURNS)).select("conv_id").distinct()
    blocks = salted.join(blocks, "conv_id", "left_semi").groupBy("conv_id", "block").agg(*(F.bit_xor(s).alias(s) for s in ("s1", "s2")))
    blocks = blocks.select("conv_id", "block", *(F.bit_xor(s).over(before).alias(f"before_{s}") for s in ("s1", "s2")))
    hashes = {f"h{i}": F.bit_xor(f"s{i}").over(running) for i in (1, 2)}
    starts = salted.withColumns(hashes).join(blocks, ["conv_id", "block"], "left")
    starts = starts.withColumns({f"h{i}": F.col(f"h{i}").bitwiseXOR(F.coalesce(f"before_s{i}", F.lit(0))) for i in (1, 2)})
    starts = starts.select("conv_id", *KEY, *(F.col(f"h{i}").bitwiseXOR(F.col(f"s{i}")).alias(f"p{i}") for i in (1, 2)), "words")

    convs = conversations.select(F.col("conv_id").cast("bigint")).distinct()
    zero = F.lit(0).cast("bigint")
    root = convs.select("conv_id", *(zero.alias(name) for name in (*KEY, "p1", "p2", "words")))
    nodes = starts.union(root).groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.first(name).alias(name) for name in ("p1", "p2", "words"))
    )
    nodes = stored(nodes.withColumn("node", F.struct("depth", "conv_id")), "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("node").alias("parent"))
    nodes = nodes.join(parents, ["depth", "p1", "p2"], "left")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie")

    own = nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    )
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"])

    whole = salted.groupBy("conv_id").agg(F.max("depth").alias("depth"), *(F.bit_xor(f"s{i}").alias(f"h{i}") for i in (1, 2)))
    ends = convs.join(whole, "conv_id", "left").fillna(0).repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    ends = ends.select(*KEY, "conv_id").mapInArrow(_digest_ends, "depth bigint, h1 bigint, h2 bigint, ends_sha256 string")
    return nodes.join(totals, "node").join(ends, KEY, "left").select(
        "conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
