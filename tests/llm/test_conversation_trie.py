"""The conversation trie and tree contraction against plain Python on made-up conversations and trees."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from lorekeep.llm.conversation_trie import conversation_trie, ordered_turns, share_heads
from lorekeep.llm.tree_totals import subtree_totals


def expected_trie(rows):
    """Rebuild each conversation and count every beginning."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 4
        whole = own.get(c - c % 20, [])[:h] + own[c][h:]
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])].append(c)
        ends[tuple(whole)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        cost = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += cost
    return sorted(
        (m[0], len(node), members[node[:-1]][0] if node else -1, len(m), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: shared openings, repeated turns, null fields, short and very long conversations."""
    r = random.Random(6)
    rows = []
    for c in [*range(0, 45), *range(61, 75), 120, 121, 240]:
        for turn in range(r.randint(1, 6)):
            text = r.choice(["hello there", "yes", "", None, "a\tb\x0bc", f"only {c}"])
            rows += [(c, r.choice([turn, turn, None]), r.choice(["user", "assistant", None]), text)] * r.choice([1, 1, 1, 2])
    rows += [(130, i, "user", "again and again") for i in range(70)] + [(131, i, "user", "again and again") for i in range(55)]
    return rows


@pytest.mark.parametrize("block", [16, 1024])
def test_trie_matches_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr("lorekeep.llm.conversation_trie.BLOCK_TURNS", block)
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id bigint, turn bigint, role string, text string, depth string")
    found = conversation_trie(share_heads(ordered_turns(table)), table.repartition(7)).collect()
    assert sorted(tuple(-1 if x is None else x for x in row) for row in found) == expected_trie(rows)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie(ordered_turns(table), table).count() == 0


def test_totals_of_a_chain_a_star_and_random_trees(spark):
    r = random.Random(9)
    parent = {i: i - 1 if i else None for i in range(300)}
    parent |= {i: 1000 if i > 1000 else None for i in range(1000, 1400)}
    parent |= {i: r.randrange(max(2000, i - 8), i) if i > 2000 else None for i in range(2000, 2400)}
    own = {i: r.randrange(100) for i in parent}
    totals = defaultdict(int)
    for i, value in own.items():
        at = i
        while at is not None:
            totals[at] += value
            at = parent[at]
    tree = spark.createDataFrame([(i, p, own[i], 1) for i, p in parent.items()], "node bigint, parent bigint, own bigint, n int")
    found = subtree_totals(tree, ["own", "n"]).collect()
    assert {row.node: row.own for row in found} == dict(totals) and len(found) == len(parent)
    assert {row.node: row.n for row in found}[2000] == 400
