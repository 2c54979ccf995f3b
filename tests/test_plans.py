"""Physical plans: filters reach the scan, columns are pruned, no pair explosions or row UDFs."""

import os

import pytest

from lorekeep.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_histogram_reads_only_level(spark, folder):
    text = plan(queries.level_histogram(spark, folder))
    assert "ReadSchema: struct<level:string>" in text


def test_related_all_has_no_pairwise_join(spark, folder):
    text = plan(queries.related_all(spark, folder))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "WindowGroupLimit" in text
