"""What readers do with the catalog: searches that serve them, suggestions, pages from stored lists."""

import datetime as dt
import random
from collections import defaultdict

from edge_catalog import records_rows

from lorekeep.operators.bookmarks import apply_toggles
from lorekeep.operators.pages import shelf_pages
from lorekeep.operators.search_success import search_success
from lorekeep.plans.jobs import recommend_records_to
from lorekeep.schema import RECORDS, SEARCH_LOG, SHELF_SNAPSHOTS, STAR_TOGGLES


def test_search_success_matches_a_replay(spark):
    """Made-up searches and clicks over several days, with equal times, blanks and repeated clicks."""
    r = random.Random(1)
    records = records_rows()
    start = dt.datetime(2026, 1, 1, 23, 0)
    def when():
        return start + dt.timedelta(minutes=20 * r.randrange(300))
    queries = ["echo", " HUB ", None, " 　", "a", "trade", "zzz", "e"]
    searches = [(i, r.randrange(3), when(), r.choice(queries)) for i in range(120)]
    clicks = [(r.randrange(4), r.choice([*[x[0] for x in records], "gone", None]), i, when()) for i in range(900)]
    text = {x[0]: [*(f for f in x[1:4] if f), *(x[5] or [])] for x in records}
    want, flips = defaultdict(set), defaultdict(int)
    for user, record, _, ts in clicks:
        flips[user, record] += 1
        if record is None or flips[user, record] % 2 == 0:
            continue
        shown = [(s[2], s[0], s[3].strip().lower()) for s in searches if s[1] == user and s[2] <= ts and (s[3] or "").strip()]
        if shown and any(max(shown)[2] in field.lower() for field in text.get(record, [])):
            want[max(shown)[1]].add(record)
    toggles = spark.createDataFrame([*clicks, *clicks[:50]], STAR_TOGGLES).repartition(4)
    found = search_success(spark.createDataFrame(searches, SEARCH_LOG), toggles, spark.createDataFrame(records, RECORDS))
    assert {row.search_id: row.bookmarked for row in found.collect()} == {s[0]: len(want[s[0]]) for s in searches}
    assert sum(map(len, want.values())) > 20


def test_pages_from_stored_lists(spark):
    rows = [(1, '["s1","w2","gone","w2",3]'), (2, "oops"), (3, None), (4, "[]"), (5, '["w1"]')]
    snapshots = spark.createDataFrame([(u, p, dt.datetime(2026, 1, 1)) for u, p in rows], SHELF_SNAPSHOTS)
    pages = {r.user_id: r for r in shelf_pages(snapshots, spark.createDataFrame(records_rows(), RECORDS)).collect()}
    assert {u: (p.bookmarks, [c.id for c in p.cards]) for u, p in pages.items()} == {
        1: (3, ["w2", "s1"]), 2: (0, []), 3: (0, []), 4: (0, []), 5: (1, ["w1"])
    }
    card = pages[1].cards[0]
    assert (card.title_html, card.level, card.category_name, card.hashtags) == ("Basalt", "LEVEL-5", "Worlds", ["#hub", "#ruin"])


def test_suggestions_are_new_and_complete(spark, scratch):
    # Made-up clicks: user 1 has all records but two, users 2 and 3 share their taste, user 4 took a bookmark back.
    clicks = [(1, f"r{i}", i) for i in range(30)] + [(2, f"r{i}", i) for i in range(25, 32)] + [(3, f"r{i}", i) for i in range(5)]
    clicks += [(4, "r1", 1), (4, "r1", 2), (5, "gone", 1)]
    toggles = spark.createDataFrame([(*c, None) for c in clicks], STAR_TOGGLES)
    records = spark.createDataFrame([(f"r{i}",) for i in range(40)], "id string")
    rows = recommend_records_to(toggles, records, f"{scratch}/model").collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.user_id, row["rank"])):
        found[row.user_id].append(row)
    held = {user: {c[1] for c in clicks if c[0] == user} for user in (1, 2, 3)}
    assert {user: len(rows) for user, rows in found.items()} == {1: 2, 2: 10, 3: 10}
    for user, rows in found.items():
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1)) and not held[user] & {row.record_id for row in rows}
        assert len({row.record_id for row in rows}) == len(rows) and all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert recommend_records_to(toggles.where("false"), records, f"{scratch}/none").count() == 0
