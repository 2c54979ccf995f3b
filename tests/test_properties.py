"""Distributed rewrites against brute-force Python on generated inputs."""

import datetime as dt

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lorekeep.operators import bookmarks, related
from lorekeep.operators.ranking import with_global_rank
from lorekeep.schema import RECORDS, STAR_TOGGLES
from lorekeep.sources import shelves

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

clicks = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "c", " a", "A", None]), st.integers(1, 40)),
    max_size=60,
)


def replay(rows):
    """Sequential replay of distinct clicks in seq order: state, added_seq, per-click state."""
    distinct = {}
    for user, rid, seq in rows:
        if rid is not None:
            distinct.setdefault((user, seq), rid)
    on, added, states = {}, {}, {}
    for (user, seq), rid in sorted(distinct.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        key = (user, rid)
        on[key] = not on.get(key, False)
        added[key] = seq
        states[(user, seq)] = on[key]
    marks = {k: added[k] for k, v in on.items() if v}
    return marks, states


def toggles_df(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    # Rows equal in (user_id, seq) must be copies, so the first record id wins per click.
    first = {}
    for user, rid, seq in rows:
        first.setdefault((user, seq), rid)
    full = [(u, first[(u, s)], s, t0) for u, _, s in rows]
    return spark.createDataFrame(full, STAR_TOGGLES), [(u, r, s) for u, r, s, _ in full]


@SETTINGS
@given(clicks)
def test_toggle_fold_matches_replay(spark, rows):
    df, rows = toggles_df(spark, rows)
    marks, states = replay(rows)
    got = {(r.user_id, r.record_id): r.added_seq for r in bookmarks.apply_toggles(df).collect()}
    assert got == marks
    got_states = {(r.user_id, r.seq): r.bookmarked for r in bookmarks.toggle_states(df).collect()}
    assert got_states == states
    decoded = shelves.read_bookmarks(
        bookmarks.bookmark_payloads(df).withColumn("saved_at", F.lit(dt.datetime(2026, 1, 2)))
    ).collect()
    order = {}
    for r in sorted(decoded, key=lambda r: r.position):
        order.setdefault(r.user_id, []).append(r.record_id)
    expected = {}
    for (user, rid), seq in sorted(marks.items(), key=lambda kv: (kv[0][0], kv[1])):
        expected.setdefault(user, []).append(rid)
    assert order == expected


records_strategy = st.lists(
    st.lists(st.sampled_from(["hot", "x", "y", "z", "", "Hot"]), max_size=4),
    min_size=1,
    max_size=25,
)


def make_records(spark, tag_lists):
    rows = [
        (f"r{i}", f"title {i}", None, "body", "LEVEL-1", tags, None, f"c{i % 3}", "C", i % 3, i)
        for i, tags in enumerate(tag_lists)
    ]
    return spark.createDataFrame(rows, RECORDS), rows


@SETTINGS
@given(records_strategy, st.integers(1, 5))
def test_related_all_matches_brute_force(spark, tag_lists, k):
    df, rows = make_records(spark, tag_lists)
    order = sorted(rows, key=lambda r: (r[9], r[10]))
    expected = set()
    for a in rows:
        if not a[5]:
            continue
        partners = [b[0] for b in order if b[0] != a[0] and set(a[5]) & set(b[5] or [])]
        expected |= {(a[0], b, i + 1) for i, b in enumerate(partners[:k])}
    got = {(r.id, r.related_id, r.rank) for r in related.related_all(df, k).collect()}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10_000)), unique=True, max_size=80), st.integers(1, 9))
def test_global_rank_matches_sort(spark, keys, parts):
    df = spark.createDataFrame(keys, "a int, b int")
    got = {(r.a, r.b): r.rank for r in with_global_rank(df, ["a", "b"], num_partitions=parts).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


texts = st.text(alphabet=st.sampled_from(list("abAB %_\x00é")), max_size=12)
