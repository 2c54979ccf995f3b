"""Near-duplicate documents by word shingles, found with a chosen-path similarity join.

Equal shingle sets are one class from the start. Every class then walks down several
random trees: at a node it follows a few of its minimum hashes, so similar sets stay
together and others part. Small nodes are compared by their sketches, which are all that a tree
carries. Large nodes are branched again as long as that saves comparisons. The others are crowds
of documents that have much in common. Groups of candidates and crowds are compared on the
full sets, in blocks spread over tasks, and only links that hold a block's groups together are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.components import connected_components
from lorekeep.llm.staging import stored
from lorekeep.llm.words import mix, split_words, spread, text_bytes, text_slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
SKETCH = 40
ROOTS = 6
# How many minimum hashes a large node follows on average. Sets of a similarity of 0.8 share
# one with that probability, so more than 1 / 0.8 keep a pair together somewhere.
BRANCHES = 1.5
SMALL_NODE = 48
# A large node is branched if its children have at most this share of its pairs to compare.
LEAST_GAIN = 0.75
# A task compares the members of two blocks, of about so many documents and shingles each.
BLOCK = 512
BLOCK_SHINGLES = 500_000
# Of SKETCH minimum hashes, sets of a similarity of 0.8 share fewer than this share in
# about one case of 100,000.
LEAST_SHARED = 0.5

_SEEDS = np.random.default_rng(29).integers(0, 1 << 63, SKETCH, dtype=np.uint64)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text in a row, and each text's number of them.

    Words are compared in lower case (A to Z only). A text of fewer words is one shingle;
    without words it has none.
    """
    words = split_words(texts)
    hashes = word_hashes(words, lower=True)
    n_words = np.diff(words.first)
    # Windows over the whole slice; those across a text's end are left out.
    all_windows = window_hashes(hashes, length)
    n = np.maximum(n_words - length + 1, 0)
    shingles = all_windows[spread(words.first[:-1], n)]
    owner = np.repeat(np.arange(len(n)), n)
    short = np.flatnonzero((n_words > 0) & (n_words < length))
    whole = [window_hashes(hashes[words.first[i] : words.first[i + 1]], int(n_words[i])) for i in short]
    owner, shingles = np.concatenate([owner, short]), np.concatenate([shingles, *whole])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(n))


def sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A byte of the minimum of each set under each of SKETCH random hash functions."""
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    out = np.zeros((len(sizes), SKETCH), np.uint8)
    if len(filled):
        for k, seed in enumerate(_SEEDS):
            hashed = ((shingles ^ seed) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            out[filled, k] = np.minimum.reduceat(hashed.astype(np.uint32), starts).astype(np.uint8)
    return out


def _describe(length: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in text_slices(batch):
                shingles, sizes = shingle_sets(rows.column("text"), length)
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[0], np.cumsum(h)]).astype(np.uint64) for h in (shingles, mix(shingles))]
                keys = [pa.array((s[ends] - s[ends - sizes]).view(np.int64)) for s in sums]
                sketch = pa.array([bytes(x) for x in sketches(shingles, sizes)], pa.binary())
                columns = [pa.array(np.arange(row, row + len(sizes))), rows.column("id"), rows.column("text"), pa.array(sizes), *keys, sketch]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "text", "n_shingles", "key1", "key2", "sketch"])
                row += len(sizes)

    return describe


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within small nodes whose sizes and sketches allow the asked similarity."""
    for batch in batches:
        members = batch.column("members")
        sizes = np.diff(members.offsets.to_numpy())
        flat = members.flatten()
        ids, n = flat.field("id").to_numpy(), flat.field("n_shingles").to_numpy()
        sketch = text_bytes(flat.field("sketch"))[0].reshape(-1, SKETCH)
        first = np.cumsum(sizes) - sizes
        # Each member with the ones after it in its node, a bounded number of rows at a time.
        last = np.repeat(first + sizes, sizes)
        at = np.arange(len(ids))
        for low in range(0, len(ids), 4096):
            here = at[low : low + 4096]
            after = last[here] - here - 1
            a, b = np.repeat(here, after), spread(here + 1, after)
            fits = 100 * np.minimum(n[a], n[b]) >= LEAST_PERCENT * np.maximum(n[a], n[b])
            a, b = a[fits], b[fits]
            alike = (sketch[a] == sketch[b]).mean(axis=1) >= LEAST_SHARED if len(a) else fits[:0]
            a, b = ids[a[alike]], ids[b[alike]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _child_nodes(rows: DataFrame, branches: float) -> DataFrame:
    """Follow ``branches`` minimum hashes not yet used on the path, chosen at random by the node.

    The node also decides whether it follows one more or less where ``branches`` isn't whole.
    """
    free = F.filter(F.sequence(F.lit(0), F.lit(SKETCH - 1)), lambda k: F.getbit("used", k) == 0)
    ranked = F.array_sort(F.transform(free, lambda k: F.struct(F.xxhash64("node", k).alias("draw"), k.alias("k"))))
    whole, part = int(branches), round(branches % 1 * 1000)
    n = F.lit(whole) + (F.pmod(F.xxhash64("node"), F.lit(1000)) < part).cast("int")
    paths = rows.withColumn("k", F.explode(F.slice(ranked["k"], F.lit(1), n)))
    return paths.select(
        "id", "n_shingles", "sketch", F.col("node").alias("parent"),
        F.xxhash64("node", "k", F.substring("sketch", F.col("k") + 1, F.lit(1))).alias("node"),
        F.col("used").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("k"))).alias("used"),
    )


def candidate_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where ``classes(id, n_shingles, sketch)`` of the asked similarity meet.

    Returns pairs ``(a, b)`` from small nodes that look alike, and the members ``(node, id, blocks)``
    of crowds, which are yet to be compared.
    """
    found, crowds = [], []
    top = classes.select("*", F.lit(0).cast("bigint").alias("node"), F.lit(0).cast("bigint").alias("used"))
    rows = stored(_child_nodes(top, ROOTS), "tree-level")
    for depth in range(1, SKETCH + 1):
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1")
        nodes = stored(nodes, "tree-nodes")
        small = rows.join(nodes.where(F.col("n") <= SMALL_NODE).select("node"), "node")
        members = small.groupBy("node").agg(F.collect_list(F.struct("id", "n_shingles", "sketch")).alias("members"))
        found.append(stored(members.select("members").mapInArrow(_compare_nodes, "a bigint, b bigint").distinct(), "pairs"))
        large = nodes.where(F.col("n") > SMALL_NODE)
        if large.isEmpty():
            break
        within = rows.join(large.select("node"), "node")
        # Without a free minimum hash there are no children, and every large node is a crowd.
        children = stored(_child_nodes(within, BRANCHES if depth < SKETCH else 0), "tree-level")
        left = children.groupBy("parent", "node").agg(F.count("*").cast("double").alias("n"))
        left = left.groupBy("parent").agg(F.sum(F.col("n") * F.col("n")).alias("left"))
        gains = F.coalesce(F.col("left") <= LEAST_GAIN * F.col("n").cast("double") * F.col("n"), F.lit(False))
        large = large.join(left.withColumnRenamed("parent", "node"), "node", "left").withColumn("gains", gains)
        large = stored(large, "large-nodes")
        blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("total") / BLOCK_SHINGLES)).cast("int").alias("blocks")
        crowds.append(rows.join(large.where("not gains").select("node", blocks), "node").select("node", "id", "blocks"))
        rows = children.join(large.where("gains").select(F.col("node").alias("parent")), "parent", "left_semi")
    none = classes.where("false").select(F.col("id").alias("node"), "id", F.lit(1).alias("blocks"))
    return reduce(DataFrame.union, found).distinct(), reduce(DataFrame.union, crowds, none)


def _shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each set has in common with each other one."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, n = np.unique(shingles, return_inverse=True, return_counts=True)
    # A shingle of one set only is shared with none.
    column = np.where(n > 1, np.cumsum(n > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(sizes), 4096), np.float32)
        has[owner[here], column[here] - low] = 1
        shared += has @ has.T
    return shared


def _spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links enough to reach everything that the symmetric matrix ``linked`` connects."""
    unseen = np.ones(len(linked), bool)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(len(linked)):
        waiting = [start] if unseen[start] else []
        unseen[start] = False
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(linked[at] & unseen)
            unseen[new] = False
            waiting.extend(new.tolist())
            a.append(np.full(len(new), at))
            b.append(new)
    return np.concatenate(a), np.concatenate(b)


def _link_block(length: int):
    def link(members: pa.Table) -> pa.Table:
        slices = [rows for batch in members.to_batches() for rows in text_slices(batch)]
        sets = [shingle_sets(rows.column("text"), length) for rows in slices]
        ids = np.concatenate([rows.column("id").to_numpy() for rows in slices])
        sizes = np.concatenate([n for _, n in sets])
        shared = _shared_shingles(np.concatenate([s for s, _ in sets]), sizes)
        a, b = _spanning_links(100 * shared.astype(np.int64) >= LEAST_PERCENT * (sizes[:, None] + sizes - shared))
        return pa.table({"a": ids[a], "b": ids[b]})

    return link


def crowd_links(crowds: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Links ``(a, b)`` that connect all near duplicates within each crowd; ``texts(id, text)`` has one row per id."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = crowds.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Two blocks are compared as one set, so a block by itself only if there is no other.
    members = members.where("own <> other or blocks = 1")
    members = members.select("node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id")
    return members.join(texts, "id").groupBy("node", "i", "j").applyInArrow(_link_block(length), "a bigint, b bigint")


def _confirm(length: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256)
                left, n = shingle_sets(rows.column("text_a"), length)
                right, m = shingle_sets(rows.column("text_b"), length)
                owner = np.concatenate([np.repeat(np.arange(len(n)), n), np.repeat(np.arange(len(m)), m)])
                both = np.concatenate([left, right])
                order = np.lexsort((both, owner))
                owner, both = owner[order], both[order]
                twice = (owner[1:] == owner[:-1]) & (both[1:] == both[:-1])
                shared = np.bincount(owner[1:][twice], minlength=len(n))
                kept.append(100 * shared >= LEAST_PERCENT * (n + m - shared))
            keep = pa.array(np.concatenate(kept)) if kept else pa.array([], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return confirm


def _confirmed_links(pairs: DataFrame, crowds: DataFrame, classes: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Links ``(a, b)`` enough to connect all near duplicates among candidate pairs and crowds.

    Candidates that hang together are compared as one small crowd, so that each text is moved
    once, not once a pair. Only where too many hang together is every pair looked at by itself.
    """
    groups = stored(connected_components(pairs), "candidate-groups")
    sizes = groups.join(classes.select("id", "n_shingles"), "id").groupBy("component_id")
    sizes = sizes.agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    large = sizes.where((F.col("n") > BLOCK) | (F.col("total") > 2 * BLOCK_SHINGLES) & (F.col("n") > 2))
    large = stored(large.select("component_id"), "large-groups")
    together = groups.join(large, "component_id", "left_anti")
    together = together.select(F.xxhash64(F.lit("group"), "component_id").alias("node"), "id", F.lit(1).alias("blocks"))
    links = crowd_links(crowds.union(together), texts, length)
    if large.isEmpty():
        return links
    apart = pairs.join(groups.join(large, "component_id").select(F.col("id").alias("a")), "a")
    named = [texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return links.union(apart.join(named[0], "a").join(named[1], "b").mapInArrow(_confirm(length), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose sets of word shingles have a similarity of 0.8 or more.

    Returns ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` reachable by links)
    and ``kept`` (whether it is that one). Documents without words are linked with nothing;
    rows that repeat a ``doc_id`` are equal documents of that id; other columns are ignored;
    an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string"))
    described = stored(
        texts.mapInArrow(
            _describe(shingle_words), "row bigint, id bigint, text string, n_shingles bigint, key1 bigint, key2 bigint, sketch binary"
        ),
        "shingle-sets",
    )
    same = ["n_shingles", "key1", "key2"]
    first = F.min(F.struct("id", "row", "sketch")).alias("first")
    classes = stored(
        described.where("n_shingles > 0").groupBy(*same).agg(first).select(*same, "first.*"), "shingle-classes"
    )
    pairs, crowds = candidate_pairs(classes.select("id", "n_shingles", "sketch"))
    pairs, crowds = stored(pairs, "candidates"), stored(crowds, "crowds")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(crowds.select("id")).distinct()
    wanted = classes.select("id", "row").join(wanted, "id", "left_semi")
    wanted = stored(described.select("row", "text").join(wanted, "row").select("id", "text"), "candidate-texts")
    groups = connected_components(_confirmed_links(pairs, crowds, classes, wanted, shingle_words))
    classes = classes.select("id", *same).join(groups, "id", "left").select(
        *same, F.coalesce("component_id", "id").alias("component_id")
    )
    found = described.select("id", *same).join(classes, same, "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
