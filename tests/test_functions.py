"""Column rules: level labels, years, escaping, hashtags and query normalisation."""

import pytest
from pyspark.sql import functions as F

from lorekeep.functions import escape_html, hashtag_text, hashtags, level_key, level_num, normalize_query

LEVELS = [
    ("LEVEL-4b", 4), ("3", 3), ("LEVEL- 2", 2), (" LEVEL-2", 2), ("LEVEL-2.9", 2), ("LEVEL-05", 5),
    ("LEVEL--1", -1), ("LEVEL-+3", 3), ("level-5", 0), ("Level-3", 0), ("LEVEL-LEVEL-2", 0),
    ("CLEARANCE LEVEL-4", 0), ("LEVEL-X", 0), ("", 0), (None, 0), ("LEVEL- 3", 3),
    ("LEVEL-　3", 3), ("LEVEL-99999999999999999999", 0), ("LEVEL-３", 0), ("LEVEL-7", 7),
]

YEARS = [
    ("12345", 1234), ("0042", 42), ("-2100", 2100), ("c. 2317-2321", 2317), ("SE 2317 / SE 2299", 2317),
    ("BC 300", None), ("0000", 0), ("unknown", None), ("", None), (None, None), ("２３４５", None),
]


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr.alias("out")).orderBy("i").collect()]


def test_level_num(spark):
    assert one_col(spark, [v for v, _ in LEVELS], level_num(F.col("v"))) == [n for _, n in LEVELS]


def test_level_key(spark):
    values = ["LEVEL-4b", "3", "level-5", "LEVEL-LEVEL-2", "", None, " LEVEL-2 "]
    assert one_col(spark, values, level_key(F.col("v"))) == [
        "level-4b", "level-3", "level-level-5", "level-LEVEL-2", "", "", "level- 2 "
    ]


def test_escape_round_trip(spark):
    raw = ['a<b & "c" > d', " x ", "&amp;", None, "plain \t\n emoji \U0001F600"]
    got = one_col(spark, raw, escape_html(F.col("v")))
    assert got == ['a&lt;b &amp; "c" &gt; d', "&nbsp;x&nbsp;", "&amp;amp;", "", "plain \t\n emoji \U0001F600"]
    back = [g.replace("&nbsp;", " ").replace("&gt;", ">").replace("&lt;", "<").replace("&amp;", "&") for g in got]
    assert back == [r if r is not None else "" for r in raw]


def test_hashtags(spark):
    df = spark.createDataFrame(
        [(1, ["a", " b", "", "a"]), (2, []), (3, None)], "i int, tags array<string>"
    )
    rows = df.select("i", hashtags("tags").alias("h"), hashtag_text("tags").alias("t")).orderBy("i").collect()
    assert [(r.h, r.t) for r in rows] == [
        (["#a", "# b", "#", "#a"], "#a # b # #a"), ([], ""), ([], "")
    ]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("  Echo\t", "echo"),
        (" AEDRIONTÉL　", "aedriontél"),
        ("İstanbul", "i̇stanbul"),
        ("ΟΔΟΣ", "οδος"),
        ("  ", ""),
        ("a_b%", "a_b%"),
    ],
)
def test_normalize_query(spark, raw, expected):
    assert one_col(spark, [raw], normalize_query(F.col("v"))) == [expected]
