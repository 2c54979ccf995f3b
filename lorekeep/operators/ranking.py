"""Global 1-based positions in a sort order without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves the whole table into one
task.  Here the rows are range-partitioned on the sort key, numbered inside each
partition, and shifted by the sizes of the partitions before them.  Only one
row per partition (their counts) is combined on one task.

The numbered rows are checkpointed to the shared folder before the partition
sizes are taken: both the sizes and the rows then come from the same stored
partitions, whatever order an upstream shuffle delivered rows in, and a lost
executor does not force a re-partitioning.  Callers pass narrow frames (keys
and the few columns they need) to keep that write small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.session import shared_dir

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def with_global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    num_partitions: int | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order`` over the whole table.

    ``order`` must be a total order (unique over the rows) so positions are
    deterministic when tasks are retried. Columns in ``drop`` only serve the
    order and are left out of the stored rows.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    shared_dir(spark)
    numbered = (
        df.repartitionByRange(num_partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _ROW_BITS))
        .drop(*drop)
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_rid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_rid", "_part", "_offset")
    )


def with_group_rank(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
    num_partitions: int | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its group.

    Equivalent to ``row_number()`` over a window partitioned by ``groups``, but
    a group holding a large share of the rows is spread over many tasks: rows
    get one global position in ``(groups, order)``, and each group's first
    position comes from a small aggregate (combined map-side) joined back.
    """
    keyed = with_global_rank(df, [*groups, *order], name="_pos", num_partitions=num_partitions, drop=drop)
    first = keyed.groupBy(*groups).agg(F.min("_pos").alias("_first"))
    return (
        keyed.join(first, list(groups))
        .withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("bigint"))
        .drop("_pos", "_first")
    )
