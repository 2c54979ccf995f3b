"""Totals over every subtree of a forest of any depth, by parallel tree contraction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.staging import stored


def _heads(node: str, turn: int) -> Column:
    """A coin that every node tosses anew in each round."""
    return F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(2)) == 0


def subtree_totals(tree: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum whole-number ``measures`` over each node's subtree, itself included.

    ``tree(node, parent, *measures)`` has one row per node; a root's parent is null. Nodes may
    be of any type that can be compared. Returns ``(node, *measures)``.

    Each round rakes all leaves, whose totals are known, into their parents, and then
    compresses unary chains: a node with one child left is taken out if its coin shows heads
    and its parent's tails, so no two neighbours go at once. Its child keeps in ``x_`` columns
    what it has to pass on for it. The tree is gone after a number of rounds that grows with the
    logarithm of its size, also if it is one long chain. The rounds are then undone from
    the last to the first: the total of a node taken out follows from its child's.
    """
    alive = stored(
        tree.select("node", "parent", *(F.col(m).cast("bigint") for m in measures), *(F.lit(0).cast("bigint").alias(f"x_{m}") for m in measures)),
        "tree",
    )
    rounds = []
    while not alive.isEmpty():
        parents = alive.where("parent is not null").select(F.col("parent").alias("node")).distinct()
        marked = alive.join(parents.withColumn("inner", F.lit(True)), "node", "left").withColumn("leaf", F.col("inner").isNull())
        passed = [F.coalesce(F.sum(F.when(F.col("leaf"), F.col(m) + F.col(f"x_{m}"))), F.lit(0)).alias(f"in_{m}") for m in measures]
        gathered = marked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *passed, F.count_if(~F.col("leaf")).alias("left"), F.min(F.when(~F.col("leaf"), F.col("node"))).alias("child")
        )
        compressed = (F.col("left") == 1) & F.col("parent").isNotNull() & _heads("node", len(rounds)) & ~_heads("parent", len(rounds))
        raked = stored(
            marked.join(gathered, "node", "left").select(
                "node", "parent", "leaf", "child",
                (~F.col("leaf") & F.coalesce(compressed, F.lit(False))).alias("compressed"),
                *((F.col(m) + F.coalesce(f"in_{m}", F.lit(0))).alias(m) for m in measures), *(f"x_{m}" for m in measures),
            ),
            "tree-raked",
        )
        out = raked.where("compressed").select(
            F.col("child").alias("node"), F.col("node").alias("over"), F.col("parent").alias("up"),
            *(F.col(m).alias(f"own_{m}") for m in measures), *(F.col(f"x_{m}").alias(f"on_{m}") for m in measures),
        )
        is_over = F.col("over").isNotNull()
        rest = stored(
            raked.where("not leaf and not compressed").join(out, "node", "left").select(
                "node", F.when(is_over, F.col("up")).otherwise(F.col("parent")).alias("parent"), *measures,
                *(F.when(is_over, F.col(f"x_{m}") + F.col(f"own_{m}") + F.col(f"on_{m}")).otherwise(F.col(f"x_{m}")).alias(f"x_{m}") for m in measures),
                "over", *((F.col(f"x_{m}") + F.col(f"own_{m}")).alias(f"gap_{m}") for m in measures),
            ),
            "tree-compressed",
        )
        rounds.append((raked.where("leaf").select("node", *measures), rest.where("over is not null")))
        alive = rest.drop("over", *(f"gap_{m}" for m in measures))
    known = [tree.select("node", *(F.col(m).cast("bigint") for m in measures)).where("false")]
    for leaves, taken_out in reversed(rounds):
        later = reduce(DataFrame.union, known).select("node", *(F.col(m).alias(f"total_{m}") for m in measures))
        found = taken_out.join(later, "node").select(
            F.col("over").alias("node"), *((F.col(f"total_{m}") + F.col(f"gap_{m}")).alias(m) for m in measures)
        )
        known += [leaves, stored(found, "tree-totals")]
    return reduce(DataFrame.union, known)
