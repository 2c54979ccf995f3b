"""Benchmark passages in documents, against plain Python on small made-up tables."""

import random
import re

import pytest

from lorekeep.llm.contamination import find_contamination, remove_documents, remove_spans


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, length=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for s in range(max(1, len(words) - length + 1)) if words else ():
            windows.setdefault(tuple(words[s : s + length]), set()).add(item)
    rows = []
    for doc_id, text in docs:
        words, hit, names = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for s in range(len(words) - n + 1):
                if tuple(words[s : s + n]) in windows:
                    hit |= set(range(s, s + n))
                    names |= windows[tuple(words[s : s + n])]
        rows.append((doc_id, len(words), sorted(hit), sorted(str(x) for x in names if x is not None)))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def made_up():
    """Made-up items and documents that quote them in part, whole, across edges and in other letter case."""
    r = random.Random(4)
    def text(n, sep=" "):
        return sep.join(r.choice("abcdefgh") * r.randint(1, 3) for _ in range(n))
    items = [(i, text(r.randint(10, 40))) for i in range(12)]
    items += [(20, items[0][1]), (21, "short Item here"), (22, None), (23, "!? \x00"), (None, text(15)), (21, text(12)), (21, text(12)), (24, "é 😀 한글")]
    docs = [(1, None), (2, ""), (3, "?!"), (4, "SHORT-item, HERE"), (5, "short item"), (6, "here"), (7, "x É é 😀... 한글 y é 😀 한글"), (8, "short item here short item here")]
    for i in range(10, 60):
        quoted = (items[i % 18][1] or "").split(" ")
        part = quoted[r.randint(0, 3) : len(quoted) - r.randint(0, 3)]
        docs.append((i, f"{text(20)}; {r.choice([' ', ', ', chr(10)]).join(part).upper()}. {text(r.randint(0, 20))}"))
    docs += [(60, text(30_000)), (60, docs[12][1]), (60, docs[12][1]), (None, docs[13][1])]
    return docs, items


@pytest.mark.parametrize("held", [1_000_000, 40])
def test_hits_match_brute_force(spark, made_up, held):
    docs, items = made_up
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id bigint, text string, items string, spans int")
    items_table = spark.createDataFrame([(*row, "x") for row in items], "item_id bigint, text string, window string")
    found = find_contamination(table, items_table, held_windows=held).collect()
    got = [(r.doc_id, r.n_words, [k for s in r.spans for k in range(s.start, s.end)], r["items"]) for r in found]
    assert sorted(got, key=repr) == expected(docs, items)


def test_spans_or_documents_are_removed(spark):
    docs = [(1, "Keep this. Take  that away! And (this) too"), (2, "nothing"), (3, None), (4, "take THAT away")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = find_contamination(table, spark.createDataFrame([(1, "take that away")], "item_id bigint, text string"))
    assert {r.doc_id: r.text for r in remove_spans(found).collect()} == {1: "Keep this. And (this) too", 2: "nothing", 3: None, 4: ""}
    assert {r.doc_id for r in remove_documents(found).collect()} == {2, 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert [(r.n_words, r.spans, r["items"]) for r in find_contamination(docs, items).collect()] == [(2, [], [])]
    assert find_contamination(docs.where("false"), items).count() == 0
