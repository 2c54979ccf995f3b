"""Near-duplicate embeddings by sorted projection passes.

In every pass vectors are sorted by a string of random hash bits (on which side of random
planes through their label's mean they lie) and compared with a bounded number of neighbours. The linked pairs of all
passes are united into components, and links are then counted within these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.components import connected_components
from lorekeep.llm.staging import stored
from lorekeep.llm.vectors import is_usable, matrix, unit_rows, with_vector

LEAST_COSINE = 0.93
NEIGHBOURS = 32
BITS = 48
MISSED = 0.002
# A label whose vectors' cosines average more than this is parted as if it were this.
LEAST_APART = 0.85
BLOCK = 1024


def passes_needed(rows: int, least_cosine: float, neighbours: int = NEIGHBOURS, missed: float = MISSED) -> int:
    """Passes after which a pair just similar enough is missed with probability ``missed`` at most.

    Two vectors are neighbours if the bits that part the rows into runs of ``neighbours`` agree.
    """
    bits = math.log2(max(2.0, rows / neighbours))
    met = (1 - math.acos(least_cosine) / math.pi) ** bits
    return max(4, math.ceil(math.log(missed) / math.log(1 - met)))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each batch's unit vectors by label."""
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("grp", "size")], axis=1)
        for key in np.unique(keys, axis=0):
            own = unit_rows(matrix(batch.column("vector").filter(pa.array((keys == key).all(axis=1)))))
            columns = [pa.array([int(key[0])]), pa.array([int(key[1])], pa.int32()), pa.array([len(own)]), pa.array([own.sum(axis=0).tolist()])]
            yield pa.RecordBatch.from_arrays(columns, ["grp", "size", "n", "sums"])


def label_means(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """For each label of ``vectors(grp, size, vector)`` its mean direction and the passes it needs.

    Planes through the origin don't part vectors that share a direction, so they are put
    through the mean. Seen from there, two vectors just similar enough lie further apart.
    """
    sums = vectors.select("grp", "size", "vector").mapInArrow(_sums, "grp bigint, size int, n bigint, sums array<double>")
    places = sums.select("grp", "size", "n", F.posexplode("sums").alias("place", "x")).groupBy("grp", "size", "place")
    places = places.agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
    means = places.groupBy("grp", "size").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "x")))["x"].alias("sums"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                mean = np.array(row["sums"]) / row["n"]
                shared = min(float(mean @ mean), LEAST_APART)
                passes = passes_needed(row["n"], (least_cosine - shared) / (1 - shared))
                columns = [pa.array([row["grp"]]), pa.array([row["size"]], pa.int32()), pa.array([mean.tolist()]), pa.array([passes], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["grp", "size", "mean", "passes"])

    return means.mapInArrow(finish, "grp bigint, size int, mean array<double>, passes int")


def _project(seed: int):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                values = unit_rows(matrix(rows.column("vector"))) - matrix(rows.column("mean"))
                passes, rows = rows.column("passes").to_numpy(), rows.drop_columns(["mean", "passes"])
                for k in range(int(passes.max())):
                    planes = np.random.default_rng([seed, k, int(size)]).standard_normal((int(size), BITS))
                    now = passes > k
                    code = ((values[now] @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64))).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(code), k, np.int32)), pa.array(code), *rows.filter(pa.array(now)).columns],
                        ["pass", "code", *rows.schema.names],
                    )

    return project


def _compare_neighbours(least_cosine: float, neighbours: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_ids, last_units = None, None, None
        for batch in batches:
            keys = [batch.column(name).to_numpy() for name in ("pass", "grp", "size")]
            cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            edges = [0, *cuts.tolist(), batch.num_rows] if batch.num_rows else []
            for start, stop in zip(edges, edges[1:], strict=False):
                rows, key = batch.slice(start, stop - start), tuple(k[start] for k in keys)
                ids, units = rows.column("id").to_numpy(), unit_rows(matrix(rows.column("vector")))
                if key == last_key:
                    ids, units = np.concatenate([last_ids, ids]), np.concatenate([last_units, units])
                for gap in range(1, min(neighbours + 1, len(ids))):
                    near = np.flatnonzero(np.einsum("ij,ij->i", units[:-gap], units[gap:]) >= least_cosine)
                    if len(near):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[near]), pa.array(ids[near + gap])], ["a", "b"])
                last_key, last_ids, last_units = key, ids[-neighbours:], units[-neighbours:]

    return compare


def _count_links(least_cosine: float):
    def count(asking: pa.Table, others: pa.Table) -> pa.Table:
        n = np.zeros(asking.num_rows, np.int64)
        if asking.num_rows and others.num_rows:
            a, b = (unit_rows(matrix(t.column("vector").combine_chunks())) for t in (asking, others))
            n = (a @ b.T >= least_cosine) @ others.column("copies").to_numpy()
        return pa.table({"id": asking.column("id"), "n": n})

    return count


def near_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    least_cosine: float = LEAST_COSINE,
    seed: int = 3,
) -> DataFrame:
    """Link vectors of one label whose cosine is ``least_cosine`` or more.

    Returns ``id, n_links, component_id`` (the smallest id reachable by links) and ``kept``
    (whether it is that one). Vectors that are null, zero or not finite, or have no label,
    are linked with nothing. Equal vectors are compared once. Within a component links are
    counted in blocks, so a large one is many tasks; one in which all vectors lie within half
    the angle of one of them needs no comparing, as all its pairs are links. An empty table
    gives no rows.
    """
    rows = with_vector(vectors, vector_column)
    rows = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"), "vector")
    usable = F.col("label").isNotNull() & is_usable(F.col("vector"))
    # -0.0 and 0.0 are one value.
    vector = F.transform("vector", lambda x: x + F.lit(0).cast("float"))
    vector = vector.cast(dict(rows.dtypes)["vector"])
    keyed = rows.select("id", F.when(usable, F.struct("label", vector.alias("vector"))).alias("key"))
    classes = keyed.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = stored(
        classes.select(
            "id", "copies", F.xxhash64("key.label").alias("grp"), F.size("key.vector").alias("size"), "key.vector", "key"
        ),
        "vector-classes",
    )
    kind = dict(classes.dtypes)["vector"]
    slim = classes.select("id", "grp", "size", "vector")
    schema = f"pass int, code bigint, id bigint, grp bigint, size int, vector {kind}"
    means = stored(label_means(slim, least_cosine), "vector-means")
    codes = slim.join(means, ["grp", "size"]).select(*slim.columns, "mean", "passes").mapInArrow(_project(seed), schema)
    order = ["pass", "grp", "size", "code", "id"]
    ordered = codes.repartitionByRange(*order).sortWithinPartitions(*order)
    links = ordered.mapInArrow(_compare_neighbours(least_cosine, NEIGHBOURS), "a bigint, b bigint")
    groups = stored(connected_components(links), "vector-groups")

    # Links of each class with the others of its component, copies counted.
    members = stored(slim.join(classes.select("id", "copies"), "id").join(groups, "id"), "vector-members")
    centres = members.where("id = component_id").select("component_id", F.col("vector").alias("centre"))

    def dot(a: str, b: str):
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    cosine = dot("vector", "centre") / F.sqrt(dot("vector", "vector")) / F.sqrt(dot("centre", "centre"))
    spans = members.join(centres, "component_id").groupBy("component_id").agg(
        F.min(cosine).alias("least"), F.sum("copies").alias("total"), F.count("*").alias("n")
    )
    tight = math.cos(math.acos(least_cosine) / 2) + 1e-9
    spans = stored(spans.withColumn("tight", F.coalesce(F.col("least") >= tight, F.lit(False))), "vector-spans")
    sure = members.join(spans.where("tight"), "component_id").select("id", F.col("total").alias("n"))
    loose = members.join(spans.where("not tight"), "component_id")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    loose = loose.withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("id"), blocks).cast("int")})
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = loose.select("component_id", F.col("own").alias("i"), every.alias("j"), "id", "vector")
    others = loose.select("component_id", every.alias("i"), F.col("own").alias("j"), "copies", "vector")
    # toDF gives the second side columns of its own, which a table cogrouped with itself needs.
    counted = (
        asking.groupBy("component_id", "i", "j")
        .cogroup(others.toDF(*others.columns).groupBy("component_id", "i", "j"))
        .applyInArrow(_count_links(least_cosine), "id bigint, n bigint")
    )
    counts = sure.union(counted).groupBy("id").agg(F.sum("n").alias("n"))
    known = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "key", F.coalesce("n", "copies").alias("n"), F.coalesce("component_id", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return keyed.join(known, "key", "left").select(
        "id", (F.coalesce("n", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
