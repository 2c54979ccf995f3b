"""Vector operators against brute force on small made-up embeddings with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lorekeep.llm.near_vectors import near_vectors
from lorekeep.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, size string"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(4)
    centre = r.standard_normal(24)
    values = [(centre + 0.12 * r.standard_normal(24)).tolist() for _ in range(80)]
    values += [(centre + 0.25 * r.standard_normal(24)).tolist() for _ in range(80)]
    values += r.standard_normal((300, 24)).tolist()
    values += [values[0], values[0], None, [0.0] * 24, [float("nan")] * 24, [None] * 24]
    return [(i, v, None if i % 50 == 49 else i % 2, "x", "y") for i, v in enumerate(values)]


def units(rows):
    usable = [(i, np.float32(v).astype(float), label) for i, v, label, *_ in rows if v and None not in v]
    usable = [(i, v, label) for i, v, label in usable if np.isfinite(v).all() and v.any()]
    return usable, np.array([v / np.linalg.norm(v) for _, v, _ in usable])


def test_near_vectors_match_brute_force(spark, rows):
    usable, unit = units(rows)
    linked = unit @ unit.T >= 0.93
    labels = [label for *_, label in usable]
    want = {i: (0, i) for i, *_ in rows}
    for label in (0, 1):
        own = [k for k, other in enumerate(labels) if other == label]
        component = {k: usable[k][0] for k in own}
        for _ in own:
            new = {k: min(component[j] for j in own if linked[k, j] or j == k) for k in own}
            if new == component:
                break
            component = new
        want |= {usable[k][0]: (sum(bool(linked[k, j]) for j in own if j != k), component[k]) for k in own}
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.n_links, r.component_id) for r in found} == want
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_vectors_find_most_and_score_exactly(spark, rows):
    usable, _ = units(rows)
    values = {i: v for i, v, _ in usable}
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, nearest=10).collect()
    hits = total = 0
    for query in [i for i in values if i % 20 == 0]:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - values[query] @ values[r.vec_id]) < 1e-9 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        best = sorted(values, key=lambda i: (i == query, -(values[query] @ values[i]), i))[:10]
        hits, total = hits + len({r.vec_id for r in own} & set(best)), total + 10
    assert hits >= 0.9 * total
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_links_among_vectors_that_share_a_direction(spark):
    """Made-up vectors whose unrelated pairs have a cosine of 0.8; planted pairs are a little closer than asked."""
    r = np.random.default_rng(8)
    shared = np.eye(1, 65, 64)[0] * 2
    apart = np.concatenate([r.standard_normal((6000, 64)) / 8, np.zeros((6000, 1))], axis=1)
    near = apart[:400] + 0.55 * np.concatenate([r.standard_normal((400, 64)) / 8, np.zeros((400, 1))], axis=1)
    values = (np.concatenate([apart, near]) + shared).tolist()
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)], "vec_id bigint, embedding array<float>, label int")
    _, unit = units([(i, v, 1) for i, v in enumerate(values)])
    planted = [i for i in range(400) if unit[i] @ unit[6000 + i] >= 0.93]
    found = {row.id: row.n_links for row in near_vectors(table).collect()}
    assert len(planted) > 300 and sum(found[i] > 0 for i in planted) >= 0.95 * len(planted)


def test_neighbours_of_mixed_lengths_and_in_small_tables(spark, monkeypatch):
    monkeypatch.setattr("lorekeep.llm.nearest_vectors.FEW", 300)
    r = np.random.default_rng(5)
    values = r.standard_normal((4000, 32)) * np.where(np.arange(4000) % 10 == 3, 5, 1)[:, None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0).groupBy("query_id").agg(F.collect_list("vec_id").alias("ids")).collect()
    hits = 0
    for query in found:
        best = [i for i in np.argsort(-(values @ values[query.query_id])).tolist() if i != query.query_id]
        hits += len(set(query.ids) & set(best[:20]))
    assert len(found) == 40 and hits >= 0.9 * 20 * 40
    few = nearest_vectors(table.where("vec_id < 25"), F.lit(True)).groupBy("query_id").count().collect()
    assert [row["count"] for row in few] == [20] * 25
