"""Mixing sources to target weights by Efraimidis-Spirakis sampling, all in Spark SQL functions.

A source whose target exceeds its size is taken whole as often as it fits; the rest of the
target goes to documents in the order of exponential keys scaled by a quality weight, up to
the budget. Of all keys only those in one narrow bucket per source are ever sorted, so a
source holding a third of all rows is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.staging import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BUCKETS = 1 << 14
NOISE = "#$%&*!|<>{}[]\\^~"


def n_words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def plain_text_weight(text: Column) -> Column:
    """Quality weight of a text in [0.1, 1]: lower the more of its characters are markup or noise signs."""
    kept = F.length(F.translate(text, NOISE, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.coalesce(1 - 4 * (1 - kept), F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MOST_COPIES) -> DataFrame:
    """Words to take of each source: ``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the total of
    all sizes by weight; what exceeds ``cap`` times a source's size is shared again among the
    others. Works on one row per source.
    """
    everything = Window.partitionBy()
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("level", cap * F.col("source_size") / F.col("weight"))
    # With the sources of the lowest levels capped, the others take `share` words per weight.
    upward = Window.orderBy("level", F.col("source").asc_nulls_last())
    capped = upward.rowsBetween(Window.unboundedPreceding, -1)
    uncapped = upward.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - cap * F.coalesce(F.sum("source_size").over(capped), F.lit(0))
    table = table.withColumn("share", left / F.sum("weight").over(uncapped))
    share = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(everything)["share"]
    target = F.least(cap * F.col("source_size"), F.coalesce(share, F.lit(0.0)) * F.col("weight"))
    return table.select("source", "source_size", target.cast("double").alias("target"))


def same_source(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the source; null is a source."""
    return left["source"].eqNullSafe(right["source"])


def mix_sources(
    docs: DataFrame,
    weight: Column | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    cap: int = MOST_COPIES,
    seed: int = 5,
) -> DataFrame:
    """How many words the mix takes of each document of ``docs(doc_id, text, source, ...)``.

    Returns ``doc`` (all columns of the row as a struct, so no name can clash), ``size`` in
    words, ``source_size``, ``target`` and ``taken``, repeats counted: at most ``cap`` times the
    size. The document in which a source's budget ends is taken up to that word. Documents
    of null or empty text have size 0; rows that repeat a ``doc_id`` in a source are taken
    alike; a null source is a source; an empty table gives no rows. The keys come from
    ``doc_id`` and ``seed``, so reruns agree.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / (plain_text_weight(F.col("text")) if weight is None else weight)
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"),
        F.col("doc_id").alias("id"),
        "source",
        n_words(F.col("text")).alias("size"),
        key.alias("key"),
    ).withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * BUCKETS))
    slim = stored(rows.drop("doc"), "mix-keys")

    buckets = stored(slim.groupBy("source", "bucket").agg(F.sum("size").alias("n")), "mix-buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("n").alias("source_size")), weights, cap)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0))
    budget = F.greatest(F.lit(0.0), F.col("target") - whole * F.col("source_size"))
    sources = stored(targets.withColumns({"whole": whole, "budget": budget}), "mix-targets")

    # The one bucket per source in which its budget ends, and the last key taken there.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    running = buckets.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ends = running.join(sources, same_source(running, sources)).where(F.col("before") < F.col("budget"))
    ends = ends.groupBy(running["source"]).agg(F.max(F.struct("bucket", "before", "budget")).alias("last"))
    ends = stored(ends.select("source", "last.*"), "mix-ends")
    edge = slim.join(
        broadcast_if_small(ends), same_source(slim, ends) & (slim["bucket"] == ends["bucket"])
    ).select(slim["source"], "id", "key", "size", "before", "budget")
    order = Window.partitionBy("source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    taken = edge.withColumn("left", F.col("budget") - reached).where(F.col("left") > 0)
    taken = taken.groupBy("source").agg(F.max(F.struct("key", "id", "left")).alias("last"))
    plan = sources.join(ends, same_source(sources, ends), "left").join(taken, same_source(sources, taken), "left")
    plan = stored(
        plan.select(sources["source"], "source_size", "target", "whole", ends["bucket"].alias("end"), "last"),
        "mix-plan",
    )

    here, last = F.struct("key", "id"), F.struct("last.key", "last.id")
    in_end = F.col("bucket") == F.col("end")
    extra = (
        F.when((F.col("bucket") < F.col("end")) | (in_end & (here < last)), F.col("size"))
        .when(in_end & (here == last), F.least(F.col("size"), F.round("last.left").cast("bigint")))
        .otherwise(0)
    )
    taken = F.least(cap * F.col("size"), F.col("whole") * F.col("size") + extra)
    joined = rows.join(broadcast_if_small(plan), same_source(rows, plan))
    return joined.select("doc", "size", "source_size", "target", taken.alias("taken"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: a row for each copy taken, the last one cut to the words taken of it."""
    n = F.ceil(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    rows = mixed.select("doc", "size", "taken", F.posexplode(F.array_repeat(F.lit(0), n)).alias("copy", "_"))
    words = F.col("taken") - F.col("copy") * F.col("size")
    start = F.slice(F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, words.cast("int"))
    text = F.when(words < F.col("size"), F.array_join(start, "")).otherwise(F.col("doc.text"))
    return rows.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
