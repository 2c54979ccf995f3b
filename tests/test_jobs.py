"""Jobs that write tables: checks before writing, quarantine, bookmark lists, the page-load bundle."""

import datetime as dt
import json
import math
import os

import pytest

from edge_catalog import EDGE_CATALOG, catalog_files_rows, records_rows
from lorekeep.operators import bookmarks
from lorekeep.plans import jobs
from lorekeep.schema import CATALOG_FILES, RECORDS, STAR_TOGGLES
from lorekeep.sources import shelves


def records_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else records_rows(), RECORDS)


@pytest.mark.parametrize(
    "change,message",
    [
        (lambda rows: rows + [rows[0][:9] + (9, 9)], "repeat an id"),
        (lambda rows: [(None,) + rows[0][1:]] + rows[1:], "null id"),
        (lambda rows: rows + [("new",) + rows[0][1:]], "repeat a catalog position"),
    ],
)
def test_enrich_refuses_bad_tables_and_writes_nothing(spark, scratch, change, message):
    out = os.path.join(scratch, "enriched")
    with pytest.raises(jobs.CatalogCheckError, match=message):
        jobs.enrich_records_to(records_df(spark, change(records_rows())), out)
    assert not os.path.exists(out)


def test_enrich_keeps_extra_columns(spark, scratch):
    base = records_df(spark)
    df = base.withColumn("source", base["id"])
    got = jobs.enrich_records_to(df, os.path.join(scratch, "enriched"))
    assert got.columns[-3:] == ["source", "level_num", "year"]
    assert {r.id: r.level_num for r in got.collect()}["p3"] == 7


def test_ingest_quarantines_bad_files_and_repeated_ids(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    # Invented deliveries: a truncated file, a non-array categories, a redelivery,
    # and a second file repeating record id "w1".
    repeat = {"categories": [{"id": "extra", "name": "Extra", "records": [{"id": "w1"}, {"id": None}]},
                             {"id": "bare", "name": "Bare"}]}
    rows = catalog_files_rows() + catalog_files_rows() + [
        (2, "b.json", t0, '{"categories": [{"id": "x"'),
        (3, "c.json", t0, '{"categories": {"id": "x"}}'),
        (4, "d.json", t0, json.dumps(repeat)),
        (5, "e.json", t0, '{"categories": [{"id": "cut", "records": [{"id": "z9"}]}]'),
        (6, "f.json", t0, '{"categories": []} trailing'),
    ]
    out = os.path.join(scratch, "ingest")
    got = jobs.ingest_catalog_files_to(spark.createDataFrame(rows, CATALOG_FILES), out)
    ids = sorted(r.id for r in got.collect())
    expected = sorted(r["id"] for c in EDGE_CATALOG["categories"] for r in c["records"] if r["id"] != "w1")
    assert ids == expected
    bad = sorted(r.file_id for r in spark.read.parquet(os.path.join(out, "quarantine", "files")).collect())
    assert bad == [2, 3, 5, 6]
    rejected = spark.read.parquet(os.path.join(out, "quarantine", "records")).collect()
    assert sorted((r.id or "") for r in rejected) == ["", "w1", "w1"]
    cats = spark.read.parquet(os.path.join(out, "categories")).collect()
    assert sorted((c.file_id, c.category_id, c.n_records) for c in cats) == [
        (1, "empty", 0), (1, "people", 4), (1, "sites", 4), (1, "worlds", 3), (4, "bare", 0), (4, "extra", 2)
    ]


def test_refresh_merges_stored_lists_with_clicks(spark):
    t0 = dt.datetime(2026, 1, 1)
    snaps = spark.createDataFrame(
        [(1, '["x","y","z"]', t0), (2, "oops", t0), (3, '["q"]', t0)], "user_id bigint, payload string, saved_at timestamp"
    )
    # Made-up clicks: user 1 removes y and adds w then x again; user 4 only clicks.
    clicks = [(1, "y", 5), (1, "w", 6), (1, "x", 7), (1, "x", 8), (1, "x", 8), (4, "v", 1), (2, None, 3)]
    toggles = spark.createDataFrame([(u, r, s, t0) for u, r, s in clicks], STAR_TOGGLES)
    got = {r.user_id: r.payload for r in bookmarks.refresh_shelves(snaps, toggles).collect()}
    assert got == {1: '["z","w","x"]', 2: "[]", 3: '["q"]', 4: '["v"]'}


def test_shelf_payloads_round_trip(spark):
    t0 = dt.datetime(2026, 1, 1)
    # Made-up ids with quotes, backslashes, control and non-ASCII characters.
    ids = ['plain', 'quo"te', 'back\\slash', 'tab\there', 'héllo-항구', 'emoji-\U0001F600']
    toggles = spark.createDataFrame([(7, rid, i + 1, t0) for i, rid in enumerate(ids)], STAR_TOGGLES)
    payload = bookmarks.bookmark_payloads(toggles).first().payload
    assert json.loads(payload) == ids
    assert " " not in payload.replace("\\t", "") and "항구" in payload
    snaps = spark.createDataFrame([(7, payload, t0)], "user_id bigint, payload string, saved_at timestamp")
    back = sorted(shelves.read_bookmarks(snaps).collect(), key=lambda r: r.position)
    assert [r.record_id for r in back] == ids
