"""Streaming jobs end in the same tables as the batch jobs, across batch splits and restarts."""

import datetime as dt
import json
import os
import random

import pytest

from lorekeep.operators import bookmarks
from lorekeep.schema import STAR_TOGGLES
from lorekeep.streaming import bookmarks as stream_bookmarks


def made_up_clicks(seed=7, n=400):
    """Invented clicks: repeats, late rows, redelivered copies and null ids."""
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    next_seq = {}
    for _ in range(n):
        user = rng.choice([1, 1, 1, 2, 3])
        seq = next_seq.get(user, 0) + rng.randint(1, 3)
        next_seq[user] = seq
        rid = rng.choice(["a", "b", "c", "A", " a", None] if rng.random() < 0.05 else ["a", "b", "c", "d"])
        rows.append((user, rid, seq, t0 + dt.timedelta(seconds=seq)))
    copies = [rows[i] for i in rng.sample(range(len(rows)), 20)]
    rows.extend(copies)
    rng.shuffle(rows)
    return rows


def write_files(spark, rows, folder, start, parts):
    chunk = max(1, len(rows) // parts)
    for p in range(parts):
        part = rows[p * chunk:(p + 1) * chunk] if p < parts - 1 else rows[p * chunk:]
        path = os.path.join(folder, f"part-{start + p:04d}.parquet")
        spark.createDataFrame(part, STAR_TOGGLES).coalesce(1).write.parquet(path)


def run_in_two_legs(spark, scratch, rows, start, read):
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    half = len(rows) // 2
    write_files(spark, rows[:half], src, 0, 3)
    stream = stream_bookmarks.read_toggle_stream(spark, src, files_per_batch=1)
    start(stream, out, ckpt).awaitTermination()
    write_files(spark, rows[half:], src, 3, 4)
    stream = stream_bookmarks.read_toggle_stream(spark, src, files_per_batch=2)
    start(stream, out, ckpt).awaitTermination()
    return read(spark, out)


def as_set(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_stream_bookmark_state_equals_batch(spark, scratch):
    rows = made_up_clicks()
    got = run_in_two_legs(
        spark, scratch, rows, stream_bookmarks.start_bookmark_state, stream_bookmarks.read_bookmark_state
    )
    expected = bookmarks.apply_toggles(spark.createDataFrame(rows, STAR_TOGGLES))
    assert as_set(got) == as_set(expected)


def test_stream_bookmark_counts_equals_batch(spark, scratch):
    rows = made_up_clicks(seed=11)
    got = run_in_two_legs(
        spark, scratch, rows, stream_bookmarks.start_bookmark_counts, stream_bookmarks.read_bookmark_counts
    )
    expected = bookmarks.bookmark_counts(spark.createDataFrame(rows, STAR_TOGGLES))
    assert as_set(got) == as_set(expected)


def test_stream_toggle_states_corrects_late_clicks(spark, scratch):
    rows = made_up_clicks(seed=3)
    got = run_in_two_legs(
        spark, scratch, rows, stream_bookmarks.start_toggle_states, stream_bookmarks.read_toggle_states
    )
    expected = bookmarks.toggle_states(spark.createDataFrame(rows, STAR_TOGGLES))
    assert as_set(got) == as_set(expected)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    rows = made_up_clicks(seed=5, n=120)
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    write_files(spark, rows, src, 0, 2)
    for _ in range(2):
        stream = stream_bookmarks.read_toggle_stream(spark, src, files_per_batch=1)
        stream_bookmarks.start_bookmark_counts(stream, out, ckpt).awaitTermination()
    expected = bookmarks.bookmark_counts(spark.createDataFrame(rows, STAR_TOGGLES))
    assert as_set(stream_bookmarks.read_bookmark_counts(spark, out)) == as_set(expected)


def catalog_doc(cat, ids):
    return json.dumps({"categories": [{"id": cat, "name": cat.title(), "records": [
        {"id": i, "title": f"T {i}", "level": "LEVEL-3", "tags": ["x"], "date": "SE 2201"} for i in ids
    ]}]})


@pytest.mark.parametrize(
    "start,read,batch",
    [
        (stream_bookmarks.start_bookmark_state, stream_bookmarks.read_bookmark_state, bookmarks.apply_toggles),
        (stream_bookmarks.start_toggle_states, stream_bookmarks.read_toggle_states, bookmarks.toggle_states),
    ],
)
def test_compacted_stream_equals_batch(spark, scratch, start, read, batch):
    rows = made_up_clicks(seed=21, n=300)
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    write_files(spark, rows, src, 0, 5)
    stream = stream_bookmarks.read_toggle_stream(spark, src, files_per_batch=1)
    start(stream, out, ckpt, compact_every=2).awaitTermination()
    assert os.path.isdir(out + "_snapshots")
    expected = batch(spark.createDataFrame(rows, STAR_TOGGLES))
    assert as_set(read(spark, out)) == as_set(expected)


def test_compacted_stream_survives_restart(spark, scratch):
    rows = made_up_clicks(seed=33, n=300)
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    half = len(rows) // 2
    write_files(spark, rows[:half], src, 0, 3)
    stream = stream_bookmarks.read_toggle_stream(spark, src, files_per_batch=1)
    stream_bookmarks.start_bookmark_counts(stream, out, ckpt, compact_every=2).awaitTermination()
    write_files(spark, rows[half:], src, 3, 3)
    stream = stream_bookmarks.read_toggle_stream(spark, src, files_per_batch=1)
    stream_bookmarks.start_bookmark_counts(stream, out, ckpt, compact_every=2).awaitTermination()
    expected = bookmarks.bookmark_counts(spark.createDataFrame(rows, STAR_TOGGLES))
    assert as_set(stream_bookmarks.read_bookmark_counts(spark, out)) == as_set(expected)
