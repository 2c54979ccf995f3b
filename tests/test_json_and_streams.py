"""Whole JSON values only, streams over folder tables that go on where they stopped, declared column types."""

from pyspark.sql import functions as F
from pyspark.sql import types as T
from lorekeep.operators.layout import map_nodes
from lorekeep.plans.jobs import enrich_records_to
from lorekeep.schema import RECORDS, STAR_TOGGLES
from lorekeep.sources.shelves import invalid_bookmark_payloads, read_bookmarks
from lorekeep.streaming import jobs as stream_jobs


def test_bookmark_payloads(spark):
    payloads = ['["a",1,"b","a",{"k":1}]', '["a",{"k":1,"k":2},7]', "[]", '{"a":1}', '["a"', '["a"] x', None]
    rows = spark.createDataFrame(list(enumerate(payloads)), "user_id bigint, payload string").withColumn("saved_at", F.lit(0))
    found = sorted((r.user_id, r.record_id) for r in read_bookmarks(rows).collect())
    assert found == [(0, "a"), (0, "b"), (1, "a")]
    assert sorted(r.user_id for r in invalid_bookmark_payloads(rows).collect()) == [3, 4, 5, 6]


def test_stream_job_resumes_over_a_folder_table(spark, tmp_path):
    table, state = tmp_path / "star_toggles.parquet", str(tmp_path / "state")

    def click(*rows):
        clicks = spark.createDataFrame(rows, "user_id bigint, record_id string, seq bigint")
        clicks = clicks.withColumn("ts", F.timestamp_seconds("seq")).select(STAR_TOGGLES.fieldNames())
        clicks.coalesce(1).write.mode("append").parquet(str(table))

    click((1, "a", 1), (1, "b", 2))
    first = stream_jobs.stream_bookmark_counts(spark, str(tmp_path), state=state)
    assert [(r[0], r[1]) for r in first.collect()] == [(1, 2)]
    click((1, "a", 3), (2, "c", 1))
    again = stream_jobs.stream_bookmark_state(spark, str(tmp_path), state=str(tmp_path / "other"))
    assert sorted((r.user_id, r.record_id) for r in again.collect()) == [(1, "b"), (2, "c")]
    resumed = stream_jobs.stream_bookmark_counts(spark, str(tmp_path), state=state)
    assert sorted((r[0], r[1]) for r in resumed.collect()) == [(1, 1), (2, 1)]


def _record(category, pos, id_):
    values = {"id": id_, "category_id": category, "category_name": category, "category_pos": 1, "record_pos": pos}
    return tuple(values.get(name) for name in RECORDS.fieldNames())


def test_category_ids_stay_text(spark, tmp_path):
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in RECORDS])
    records = spark.createDataFrame([_record("001", 1, "a"), _record("002", 2, "b")], schema)
    stored = enrich_records_to(records, str(tmp_path / "out"))
    assert sorted(r.category_id for r in stored.collect()) == ["001", "002"]


def test_rings_of_one_place_follow_catalog_order(spark):
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in RECORDS])
    records = spark.createDataFrame([_record("x", 1, "a"), _record("y", 2, "b"), _record("x", 3, "c")], schema)
    rings = spark.createDataFrame([("p", "y", 1), ("q", "x", 1)], "node_type string, category_id string, ring_order int")
    assert [r.id for r in map_nodes(records, rings).orderBy("node_pos").collect()] == ["a", "b", "c"]
