"""Per-day activity from the toggle and search logs, on small hand-made logs.

Users, clicks and searches are made up for the test.
"""

import datetime as dt
from lorekeep.operators import bookmarks
from lorekeep.schema import  STAR_TOGGLES

DAY1 = dt.date(2026, 3, 1)
DAY2 = dt.date(2026, 3, 2)


def at(day, minute):
    return dt.datetime.combine(day, dt.time(10)) + dt.timedelta(minutes=minute)


# (user_id, record_id, seq, ts): a redelivered copy, a click without a record,
# and a click whose clock puts it a day before clicks with smaller seq.
CLICKS = [
    (1, "a", 1, at(DAY1, 0)),
    (1, "b", 2, at(DAY1, 1)),
    (1, "b", 2, at(DAY1, 1)),
    (1, "a", 3, at(DAY1, 2)),
    (1, None, 4, at(DAY1, 3)),
    (1, "a", 5, at(DAY2, 0)),
    (1, "c", 6, at(DAY1, 4)),
    (1, "b", 7, at(DAY2, 1)),
    (2, "ghost", 10, at(DAY2, 5)),
]


def test_user_activity(spark):
    toggles = spark.createDataFrame(CLICKS, STAR_TOGGLES)
    got = {
        (r.user_id, r.day): (r.clicks, r.records, r.added, r.removed, r.bookmarks)
        for r in bookmarks.user_activity(toggles).collect()
    }
    assert got == {
        (1, DAY1): (4, 3, 3, 1, 2),
        (1, DAY2): (2, 2, 1, 1, 2),
        (2, DAY2): (1, 1, 1, 0, 1),
    }


def test_user_activity_ends_at_bookmark_counts(spark):
    toggles = spark.createDataFrame(CLICKS, STAR_TOGGLES)
    last = {}
    for r in bookmarks.user_activity(toggles).collect():
        if r.user_id not in last or r.day > last[r.user_id][0]:
            last[r.user_id] = (r.day, r.bookmarks)
    counts = {r.user_id: r.n for r in bookmarks.bookmark_counts(toggles).collect()}
    assert {u: n for u, (_, n) in last.items()} == counts
