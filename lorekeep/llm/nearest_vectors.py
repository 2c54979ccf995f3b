"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (random signs and a Hadamard transform, three times) turns each unit
vector, and the signed axis nearest to it is its bucket. Several rotations give several
tables. A query looks into the buckets of its nearest axes in each table, and all vectors
found there are ranked by their exact inner product. As long vectors have large inner products
in any direction, vectors are indexed by ranges of similar length, and every range is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.staging import stored
from lorekeep.llm.vectors import is_usable, matrix, unit_rows, with_vector

TABLES = 8
PROBES = 16
NEAREST = 20
BLOCK = 2048
# Vectors of one range differ by this factor in length; a range of few vectors is ranked whole.
RANGE = 1.25
FEW = 4096


def signed_axes(units: np.ndarray, table: int, seed: int = 7) -> np.ndarray:
    """Each row's coordinates along the signed axes of a table's rotation: all positive, then all negative ones."""
    size = 1 << max(0, units.shape[1] - 1).bit_length()
    turned = np.zeros((len(units), size))
    turned[:, : units.shape[1]] = units
    random = np.random.default_rng([seed, table, size])
    for _ in range(3):
        turned *= random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = turned.reshape(len(units), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            turned = turned.reshape(len(units), size)
            half *= 2
        turned /= np.sqrt(size)
    return np.concatenate([turned, -turned], axis=1)


def _bucket_rows(tables: int, probes: int):
    """The ``probes`` nearest signed axes of each vector in each table."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = unit_rows(matrix(batch.column("vector")))
            for table in range(tables):
                along = signed_axes(units, table)
                nearest = np.argsort(-along, axis=1, kind="stable")[:, :probes]
                rows = pa.array(np.repeat(np.arange(len(units)), nearest.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(rows), table, np.int32)),
                        pa.array(nearest.ravel().astype(np.int32)),
                        *(column.take(rows) for column in batch.columns),
                    ],
                    ["tbl", "bucket", *batch.schema.names],
                )

    return buckets


def _rank_block(nearest: int):
    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        if not queries.num_rows or not rows.num_rows:
            return pa.table({"query_id": none, "vec_id": none, "score": np.zeros(0)})
        q, v = (matrix(t.column("vector").combine_chunks()) for t in (queries, rows))
        query_ids, ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
        score = q @ v.T
        score[query_ids[:, None] == ids[None, :]] = -np.inf
        k = min(nearest, len(ids))
        least = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k]
        # Ties stay together here, and are parted by exact scores and ids.
        slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max()
        i, j = np.nonzero((score >= (least - slack)[:, None]) & (score > -np.inf))
        exact = (q[i] * v[j]).sum(axis=1)
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        top = place < nearest
        return pa.table({"query_id": query_ids[i[top]], "vec_id": ids[j[top]], "score": exact[top]})

    return rank


def _length_range(vector: Column) -> Column:
    """The number of the range that a vector's length falls into; length 1 is in the middle of range 0."""
    vector = F.transform(vector, lambda x: F.abs(x.cast("double")))
    largest = F.array_max(vector)
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    return F.round((F.log(largest) + F.log(squares) / 2) / math.log(RANGE)).cast("int")


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    nearest: int = NEAREST,
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """The ``nearest`` rows to each query row by inner product: ``(query_id, rank, vec_id, score)``.

    Every row is indexed, the queries too; a row is no neighbour of its own id. Vectors that
    are null, zero or not finite take no part, and all others must have one number
    of components. Ties go to the smaller id. Large buckets are dealt into blocks, and each query visits all of
    them. An empty table gives no rows.
    """
    rows = with_vector(vectors.withColumn("is_query", is_query), vector_column).where(is_usable(F.col("vector")))
    rows = rows.select(F.col(id_column).cast("bigint").alias("id"), "is_query", "vector")
    rows = stored(rows.withColumn("rng", _length_range(F.col("vector"))), "vectors")
    kind = dict(rows.dtypes)["vector"]
    # One number per range: lengths of doubles have a few thousand at most.
    sizes = {row.rng: row["count"] for row in rows.groupBy("rng").count().collect()}
    large, small = ([r for r, n in sizes.items() if (n > FEW) == more] for more in (True, False))

    def whole(table: DataFrame) -> DataFrame:
        return table.select(F.lit(0).alias("tbl"), F.lit(0).alias("bucket"), "rng", "id", "vector")

    def ranges(numbers: list[int]) -> Column:
        return F.explode(F.array(*map(F.lit, numbers)).cast("array<int>")).alias("rng")

    schema = f"tbl int, bucket int, rng int, id bigint, vector {kind}"
    hashed = rows.where(F.col("rng").isin(large)).select("rng", "id", "vector").mapInArrow(_bucket_rows(tables, 1), schema)
    index = stored(hashed.union(whole(rows.where(F.col("rng").isin(small)))), "vector-index")
    queries = rows.where("is_query").select("id", "vector")
    probed = queries.mapInArrow(_bucket_rows(tables, probes), f"tbl int, bucket int, id bigint, vector {kind}")
    probed = probed.select("tbl", "bucket", ranges(large), "id", "vector")
    asked = stored(probed.union(whole(queries.select(ranges(small), "id", "vector"))), "queries")

    place = ["rng", "tbl", "bucket"]

    def blocks(table: DataFrame, name: str) -> DataFrame:
        n = F.ceil(F.count("*") / BLOCK).cast("int")
        return table.groupBy(*place).agg(n.alias(name))

    # One row per bucket of each range and table, so never more than ranges x tables x signed axes.
    grid = F.broadcast(stored(blocks(index, "n_rows").join(blocks(asked, "n_asked"), place), "buckets"))
    keys = [*place, "i", "j"]

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    index = index.join(grid, place).withColumn("i", own("n_rows")).withColumn("j", every("n_asked"))
    asked = asked.join(grid, place).withColumn("j", own("n_asked")).withColumn("i", every("n_rows"))
    found = (
        asked.select(*keys, "id", "vector")
        .groupBy(*keys)
        .cogroup(index.select(*keys, "id", "vector").groupBy(*keys))
        .applyInArrow(_rank_block(nearest), "query_id bigint, vec_id bigint, score double")
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
