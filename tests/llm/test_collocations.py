"""Collocations and their quotient filters against plain Python on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from lorekeep.llm.collocations import collocations, cut_score
from lorekeep.llm.quotient_filter import counted, from_filter, merged, part_edges, permuted, to_filter, unpermuted


def expected(rows, least, most=2000):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for m in range(1, 6):
                counts[lang or "und"].update(tuple(words[s : s + m]) for s in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[s : s + m] for p, a in candidates.items() for m in range(2, len(p)) for s in range(len(p) - m + 1) if f[p[s : s + m]] <= a}
        best = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


def test_phrases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("lorekeep.llm.collocations.PART_WORDS", 3000)
    r = random.Random(3)
    words = ["alpha", "Beta", "é", "한글", "d", "e", "f", "g", "h", "x\x1f"] + [f"rare{i}" for i in range(40)]
    rows = [(None, "en"), ("", None), (" \t.\n", "en"), ("alone", "xx"), ("d " * 3000, None)]
    for i in range(600):
        text = "".join(r.choice(words[: r.choice([4, 10, 50])]) + r.choice([" ", " ", "  ", "\t", ", ", ".", "\x0b"]) for _ in range(r.randint(1, 60)))
        rows.append((text + r.choice(["", "New York City Hall of f", "new york"]), r.choice(["en", "en", "de", None, "und"])))
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, word string").repartition(6)
    found = collocations(table, least_count=12).collect()
    assert sorted(map(tuple, found)) == expected(rows, 12) and len(found) > 100
    assert sorted(map(tuple, collocations(table, most=7, least_count=12).collect())) == expected(rows, 12, 7)
    assert collocations(table.where("false")).count() == 0


def test_scores_beyond_64_bits(spark):
    values = [(3 * 10**12 + 7, 2 * 10**14 + 1, 3 * 10**12 + 8, 5 * 10**12 + 9), (100, 10**13, 100, 100), (100, 200, 150, 199)]
    table = spark.createDataFrame(values, "a bigint, n bigint, l bigint, r bigint")
    found = [row[0] for row in table.select(cut_score(*map(F.col, "anlr"))).collect()]
    assert found == [1000 * a * n // (l * r) for a, n, l, r in values]


def test_filters_are_exact_and_merge():
    r = np.random.default_rng(1)
    for length in range(2, 6):
        for part_bits in (0, 3):
            shards = [r.integers(1, [5, 2**32 - 1][k % 2], (n, length)).astype(np.uint32) for k, n in enumerate((4000, 900, 1, 0))]
            want = Counter(tuple(row) for shard in shards for row in shard.tolist())
            got = Counter()
            for part in range(1 << part_bits):
                filters = []
                for shard in shards:
                    found, _ = counted(permuted(list(shard.T)))
                    edges = part_edges(found, part_bits)
                    own = slice(edges[part], edges[part + 1])
                    one = type(found)(tuple(lane[own] for lane in found.lanes), found.counts[own])
                    filters.append(from_filter(to_filter(one, part_bits, length), len(one.counts), part, part_bits, length))
                whole, place = merged(filters)
                assert len(place) == sum(len(f.counts) for f in filters)
                got.update({tuple(k): n for k, n in zip(unpermuted(whole.lanes, length).tolist(), whole.counts.tolist(), strict=True)})
            assert got == want
