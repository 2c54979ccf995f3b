"""The catalog jobs on a small hand-made catalog with every lenient branch."""

import datetime as dt
import math

import pytest

from edge_catalog import CATALOG_ORDER_IDS, categories_rows, records_rows
from lorekeep.operators import bookmarks, browse, layout, related, summary, timeline
from lorekeep.schema import CATEGORIES, RECORDS, STAR_TOGGLES
from lorekeep.sources import shelves

USER = 1
# Made-up clicks of user 1, seq 1 to 7; "ghost" names no record.
CLICKS = ["w2", "s1", "w2", "ghost", "w2", "p1", "p1"]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(records_rows(), RECORDS)


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame(categories_rows(), CATEGORIES)


@pytest.fixture(scope="module")
def toggles(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(USER, rid, i + 1, t0 + dt.timedelta(minutes=i)) for i, rid in enumerate(CLICKS)]
    return spark.createDataFrame(rows, STAR_TOGGLES)


def in_catalog_order(df, col):
    got = {r["id"]: r[col] for r in df.collect()}
    return [got[i] for i in CATALOG_ORDER_IDS]


def ranked_ids(df, id_col="id", rank_col="rank"):
    return [r[id_col] for r in sorted(df.collect(), key=lambda r: r[rank_col])]


def test_dashboard(records, categories, toggles):
    row = bookmarks.dashboard(records, categories, toggles, USER).first()
    assert (row.records, row.categories, row.classified, row.bookmarks) == (11, 4, 7, 3)
    unknown = bookmarks.dashboard(records, categories, toggles, 999).first()
    assert unknown.bookmarks == 0


def test_level_histogram_and_bars(records):
    bars = summary.level_bars(records).orderBy("level_num").collect()
    assert [b.n for b in bars] == [1, 1, 0, 3, 3]
    assert [round(b.pct, 4) for b in bars] == [33.3333, 33.3333, 0.0, 100.0, 100.0]


def test_category_counts(records, categories):
    got = {r.category_id: r.n for r in summary.category_counts(records, categories).collect()}
    assert got == {"worlds": 3, "people": 4, "empty": 0, "sites": 4}


def test_browse(records):
    assert ranked_ids(browse.browse(records, "sites", 4)) == ["s1", "s3"]
    assert ranked_ids(browse.browse(records, None, 5)) == ["w2", "p1", "s4"]
    assert browse.browse(records).count() == 0


def test_top_classified(records):
    assert ranked_ids(summary.top_classified(records)) == ["p3", "w2", "p1", "s4", "w3", "s1"]


def test_timeline(records):
    order = ranked_ids(timeline.timeline(records))
    assert order == ["s3", "p3", "w3", "s2", "w1", "p1", "s1", "w2", "p2", "p4", "s4"]
    pos = {r.id: r for r in timeline.timeline_positions(records).collect()}
    assert (pos["s1"].section, pos["s1"].position, pos["s1"].side) == ("dated", 6, "left")
    assert (pos["w2"].section, pos["w2"].position, pos["w2"].side) == ("undated", 0, "left")
    dated = {r.id for r in timeline.dated_records(records).collect()}
    undated = {r.id for r in timeline.undated_records(records).collect()}
    assert dated | undated == set(CATALOG_ORDER_IDS) and not dated & undated


def test_related(records):
    assert ranked_ids(related.related_records(records, "w1"), "related_id") == ["w2", "p1", "p4", "s1"]
    assert ranked_ids(related.related_records(records, "s2"), "related_id") == ["w1", "w2", "p1", "p4"]
    for rid in ["w3", "p2", "p3", "s3", "s4", "nope"]:
        assert related.related_records(records, rid).count() == 0
    rel = related.related_all(records).collect()
    by_id = {}
    for r in sorted(rel, key=lambda r: r.rank):
        by_id.setdefault(r.id, []).append(r.related_id)
    assert by_id["w1"] == ["w2", "p1", "p4", "s1"]
    assert by_id["s2"] == ["w1", "w2", "p1", "p4"]
    assert not {"w3", "p2", "p3", "s3", "s4"} & set(by_id)


def test_ring_layout(spark, records):
    rings = spark.createDataFrame(
        [("planet", "worlds", 1, 180.0, -math.pi / 2, 300.0, 250.0),
         ("location", "sites", 2, 100.0, -math.pi / 4, 300.0, 250.0),
         ("void", "nowhere", 3, 50.0, 0.0, 300.0, 250.0)],
        "node_type string, category_id string, ring_order int, radius double, phase double, "
        "center_x double, center_y double",
    )
    placed = {(r.node_type, r.i): (round(r.x, 4), round(r.y, 4)) for r in layout.ring_layout(records, rings).collect()}
    assert [placed[("planet", i)] for i in range(3)] == [(300.0, 70.0), (455.8846, 340.0), (144.1154, 340.0)]
    assert [placed[("location", i)] for i in range(4)] == [
        (370.7107, 179.2893), (370.7107, 320.7107), (229.2893, 320.7107), (229.2893, 179.2893)
    ]
    nodes = layout.map_nodes(records, rings).orderBy("node_pos").collect()
    assert [n.id for n in nodes] == ["w1", "w2", "w3", "s1", "s2", "s3", "s4"]


def test_toggles(spark, records, toggles):
    states = [r.bookmarked for r in bookmarks.toggle_states(toggles).orderBy("seq").collect()]
    assert states == [True, True, False, True, True, True, False]
    payload = bookmarks.bookmark_payloads(toggles).first().payload
    assert payload == '["s1","ghost","w2"]'
    assert ranked_ids(bookmarks.bookmarked_records(toggles, records)) == ["w2", "s1"]
    assert bookmarks.bookmark_counts(toggles).first().n == 3
    unknown = bookmarks.unknown_bookmarks(toggles, records).collect()
    assert [(u.record_id, u.added_seq) for u in unknown] == [("ghost", 4)]


def test_unusable_payloads(spark):
    rows = [(1, None), (2, ""), (3, "oops"), (4, "{}"), (5, "null"), (6, '["a",1,null,"b","a"]'),
            (7, '["a"] x'), (8, '["a"]]'), (9, ' [ "c" ]\n'), (10, '"a", "b"')]
    snaps = spark.createDataFrame(
        [(u, p, dt.datetime(2026, 1, 1)) for u, p in rows], "user_id bigint, payload string, saved_at timestamp"
    )
    got = shelves.read_bookmarks(snaps).collect()
    assert sorted((r.user_id, r.record_id, r.position) for r in got) == [(6, "a", 1), (6, "b", 2), (9, "c", 1)]
    bad = {r.user_id for r in shelves.invalid_bookmark_payloads(snaps).collect()}
    assert bad == {1, 2, 3, 4, 5, 7, 8, 10}


def test_empty_catalog(spark):
    empty = spark.createDataFrame([], RECORDS)
    bars = summary.level_bars(empty).orderBy("level_num").collect()
    assert [(b.n, b.pct) for b in bars] == [(0, 0.0)] * 5
    assert summary.random_record(empty, 7).count() == 0


def test_random_record_is_stable(records):
    first = summary.random_record(records, 42).first().id
    again = summary.random_record(records.repartition(5), 42).first().id
    assert first == again
    picks = {summary.random_record(records, s).first().id for s in range(40)}
    assert len(picks) > 5
