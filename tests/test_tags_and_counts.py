"""Tag spellings, and catalog counts kept current from a stream; all records are made up for the test."""

import json

from lorekeep.operators.tags import harmonise_tags
from lorekeep.schema import CATALOG_FILES
from lorekeep.streaming import jobs as stream_jobs


def test_tags_get_their_most_frequent_spelling(spark):
    rows = [
        ("a", [" Moon", "moon", None, "Sun"], 1),
        ("b", ["MOON ", "\t", "sun"], 2),
        ("c", ["Moon", "MOON", "Dark  Sea", "dark sea"], 3),
        ("d", None, 4),
        ("e", [], 5),
        ("f", [" "], 6),
    ]
    once = harmonise_tags(spark.createDataFrame(rows, "id string, tags array<string>, spelling int"))
    expected = {
        "a": ["MOON", "Sun"], "b": ["MOON", "Sun"], "c": ["MOON", "Dark  Sea", "dark sea"],
        "d": None, "e": [], "f": [],
    }
    assert once.columns == ["id", "tags", "spelling"]
    assert {r.id: r.tags for r in once.collect()} == expected
    assert {r.id: r.tags for r in harmonise_tags(once).collect()} == expected


def test_counts_fall_when_an_id_repeats_later(spark, tmp_path):
    table, state = tmp_path / "catalog_files.parquet", str(tmp_path / "state")

    def deliver(file_id, *categories):
        content = json.dumps({"categories": [{"id": c, "name": c, "records": records} for c, records in categories]})
        spark.createDataFrame([(file_id, "p", None, content)], CATALOG_FILES).write.mode("append").parquet(str(table))

    def counts():
        found = stream_jobs.stream_catalog_counts(spark, str(tmp_path), state=state)
        return {r.category_id: tuple(r)[1:] for r in found.collect()}

    first = [("x", [{"id": "1", "level": "LEVEL-5"}, {"id": "2", "level": "LEVEL-1"}, {"level": "LEVEL-2"}]), ("empty", None)]
    deliver(1, *first)
    assert counts() == {"x": (2, 1, 1, 0, 0, 0, 1), "empty": (0,) * 7}
    deliver(1, *first)  # a redelivered copy adds nothing
    deliver(2, ("y", [{"id": "1", "level": "LEVEL-4"}, {"id": "3"}]), (None, [{"id": "4", "level": "LEVEL-4"}]))
    assert counts() == {
        "x": (1, 0, 1, 0, 0, 0, 0), "empty": (0,) * 7, "y": (1, 0, 0, 0, 0, 0, 0), None: (1, 1, 0, 0, 0, 1, 0),
    }
