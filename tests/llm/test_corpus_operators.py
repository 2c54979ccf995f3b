"""Corpus operators against plain Python on small made-up tables with odd rows."""

import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import good_quality, one_of_each
from lorekeep.llm.components import connected_components
from lorekeep.llm.licences import scan_licences
from lorekeep.llm.near_duplicates import near_duplicates
from lorekeep.llm.packing import first_fit_decreasing, pack_documents
from lorekeep.llm.private_data import find_private_data, redact, trusted_patterns
from lorekeep.llm.quality import fit_quality, with_quality
from lorekeep.llm.repeated_passages import remove_repeated_passages
from lorekeep.llm.source_mix import mix_sources, repeat_copies
from lorekeep.llm.token_grammar import compress, decode_slice, read_token_shards, write_token_shards
from lorekeep.llm.tokens import Encoder, encoder, vocabulary

# Columns that clash with names the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, size string, row string, id string, signature string"


def made_up_text(random_, n):
    return " ".join("".join(random_.choice("abcdeimnorst") for _ in range(random_.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, a shared passage, empty, null and very long ones."""
    r = random.Random(5)
    base, passage = made_up_text(r, 120).split(), made_up_text(r, 30)
    rows = {0: " ".join(base), 1: " ".join(base).upper(), 2: None, 3: "", 4: " \n\t ", 5: "one", 6: "one", 7: "é 😀 한글"}
    for i in range(8, 70):
        near = list(base)
        near[r.randrange(120)] = "changed"
        rows[i] = " ".join(near)
    for i in range(70, 80):
        rows[i] = f"{made_up_text(r, 40)}\n{passage}  {made_up_text(r, 20)}"
    rows[80] = made_up_text(r, 30_000)
    rows[81] = "same " * 500
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "x", "y", "z", "s") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text):
    ids = encoder(vocabulary()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4")


def test_an_encoder_forgets_words_and_stays_right(texts):
    coder, most = Encoder(vocabulary(), kept_words=200), 0
    for text in texts.values():
        ids, sizes = coder.encode(pa.array([text], pa.string()))
        assert ids.tolist() == ids_of(text).tolist() and sizes.tolist() == [len(ids)]
        most = max(most, len(coder.known) - len(set((text or "").split())))
    assert most <= 201


def test_token_shards_round_trip(spark, docs, empty, texts, tmp_path):
    write_token_shards(docs, vocabulary(), str(tmp_path / "shards"), shard_tokens=5000)
    start = 0
    for row in read_token_shards(spark, str(tmp_path / "shards")).orderBy("doc_id").collect():
        want = ids_of(texts[row.doc_id])
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(want), want.tobytes())
        start += len(want)
    shard = max(spark.read.parquet(str(tmp_path / "shards")).collect(), key=lambda s: s.n_tokens).asDict()
    whole = decode_slice(shard, 0, shard["n_tokens"])
    assert (decode_slice(shard, 77, 1234) == whole[77:1234]).all() and len(shard["rules"])
    write_token_shards(empty, vocabulary(), str(tmp_path / "none"))
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0


def test_grammar_of_ties_and_repeats():
    for ids in ([], [7], [7] * 1000, [1, 2] * 999, [3, 3, 3, 4] * 500):
        first, rules, symbols = compress(np.array(ids, np.uint32))
        def expand(s):
            return [s] if s < first else [x for part in rules[s - first] for x in expand(int(part))]
        assert [x for s in symbols for x in expand(int(s))] == ids


def test_packing_keeps_every_id_once(docs, empty, texts):
    pieces = pack_documents(docs, vocabulary(), capacity=256, group_docs=30).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, bytes(p.ids)))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in texts.items():
        assert b"".join(ids for _, ids in sorted(by_doc[doc_id])) == ids_of(text).tobytes()
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(by_sequence) <= sum(len(ids_of(t)) for t in texts.values()) / 256 + 6
    assert pack_documents(empty, vocabulary()).count() == 0


def test_first_fit_decreasing_takes_the_first_with_room():
    assert first_fit_decreasing(np.array([3, 6, 4, 6, 1]), 10).tolist() == [1, 0, 0, 1, 1]


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_brute_force(docs, empty, texts):
    sets = {i: shingles(t, 5) for i, t in texts.items()}
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((component[i], component[j]))
                component = {k: a if c == b else c for k, c in component.items()}
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_within_a_crowd_of_one_template(spark, monkeypatch):
    """Documents of one template are no near duplicates, but pairs among them that share more are."""
    for name, value in {"SMALL_NODE": 2, "ROOTS": 5, "BRANCHES": 1, "BLOCK": 100}.items():
        monkeypatch.setattr(f"lorekeep.llm.near_duplicates.{name}", value, raising=False)
    r = random.Random(8)
    template, rows = made_up_text(r, 200), []
    for i in range(0, 800, 2):
        both = made_up_text(r, 22)
        rows += [(k, f"{template} {both} {made_up_text(r, 3)}") for k in (i, i + 1)]
    sets, component = [shingles(text, 5) for _, text in rows], list(range(800))
    for i in range(800):
        for j in range(i):
            n = len(sets[i] & sets[j])
            if component[i] != component[j] and 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((component[i], component[j]))
                component = [a if c == b else c for c in component]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(component))


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    r = random.Random(3)
    a, b, c, d = (made_up_text(r, 30) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (5, c), (5, d), (4, d), (7, None), (7, None)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, key string")
    kept = one_of_each(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(row.text or "" for row in kept.collect()) == sorted([a, b, c, d, "", ""])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 800), (5, 5)], "a bigint, b bigint")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 800: 800, 900: 800}


def test_repeated_passages_match_brute_force(docs, empty, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][s : s + 13]), i)
    for row in remove_repeated_passages(docs).collect():
        own = words[row.doc_id]
        starts = [s for s in range(len(own) - 12) if first[tuple(own[s : s + 13])] < row.doc_id]
        gone = {k for s in starts for k in range(s, s + 13)}
        assert row.text == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
    assert remove_repeated_passages(empty).count() == 0


def test_source_mix_meets_its_targets(docs, empty, texts):
    mixed = mix_sources(docs)
    taken, targets = defaultdict(int), {}
    for r in mixed.select("doc.source", "size", "target", "source_size", "taken").collect():
        taken[r.source] += r.taken
        targets[r.source] = (r.target, r.source_size)
        assert r.taken <= 3 * r.size
    total = sum(size for _, size in targets.values())
    assert abs(sum(target for target, _ in targets.values()) - total) < 1
    for source, (target, size) in targets.items():
        assert target <= 3 * size and abs(taken[source] - target) <= 1
    again = repeat_copies(mixed)
    assert again.columns == docs.columns
    assert again.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == sum(taken.values())
    assert mix_sources(empty).count() == 0


def test_context_finds_identifiers_of_unknown_form(spark, empty):
    # Made-up contact lines; the member numbers have no fixed form.
    rows = [(i, f"Intro {i}. Reach me at user{i}@mail.example.com now") for i in range(12)]
    rows += [(50, "Please reach me at handle-77x today"), (51, "It weighs about 12345 grams"), (52, None), (53, "")]
    found = find_private_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.select("doc.doc_id", "spans").collect()}
    assert spans[3] == [("email", "user3@mail.example.com")]
    assert spans[50] == [("context", "handle-77x")] and spans[51] == spans[52] == spans[53] == []
    clean = {r.doc_id: r.text for r in redact(found).collect()}
    assert clean[50] == "Please reach me at [CONTEXT] today" and clean[3] == "Intro 3. Reach me at [EMAIL] now"
    assert clean[52] is None and find_private_data(empty).count() == 0


def test_patterns_do_not_raise_their_own_trust(spark):
    # Made-up values: half of those after "costs about" and "or about" are seeds, nine in ten after "mail to".
    rows = [(p, f"{p}-{i}", True) for p in ("costs about", "or about") for i in range(5)]
    rows += [(p, f"price-{i}", False) for p in ("costs about", "or about") for i in range(5)]
    rows += [("mail to", f"seed-{i}", True) for i in range(9)] + [("mail to", "member-1", False)]
    rows += [("ask for", f"seed-{i}", True) for i in range(3)] + [("ask for", "member-1", False)]
    found = trusted_patterns(spark.createDataFrame(rows, "pattern string, value string, seed boolean")).collect()
    assert sorted(row.pattern for row in found) == ["ask for", "mail to"]


def test_quality_learns_noise(spark, empty):
    r = random.Random(2)
    rows = []
    for i in range(300):
        words = made_up_text(r, r.randint(20, 200)).split()
        rows.append((i, " ".join(words if i % 3 else [w + "###" for w in words]), min(1, i % 3)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    network = fit_quality(table.drop("quality"), table.where("doc_id < 200").select("doc_id", "quality"))
    held_out = with_quality(table.where("doc_id >= 200"), network).collect()
    assert sum((row.score >= 0.7) == (row.quality == 1) for row in held_out) >= 0.97 * len(held_out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a")], "doc_id bigint, text string")
    assert all(0 <= row.score <= 1 for row in with_quality(odd, network).collect())
    assert with_quality(empty, network).count() == 0
    unlabelled = fit_quality(odd, table.where("false").select("doc_id", "quality"))
    assert {row.score > 0.99 for row in with_quality(odd, unlabelled).collect()} == {True}


def test_licences_of_files_and_folders(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [
        ("LICENSE", mit), ("a.txt", "plain text"), ("lib/deep/b.txt", "more text"), ("lib/c.txt", f"Words first.\n{apache}"),
        ("other/COPYING", apache), ("other/x/y/d.txt", None), (None, None), ("license-free/e.txt", "no licence at all"),
    ]
    found = {r.path: (r.licence, r.found_in) for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a.txt"] == found["lib/deep/b.txt"] == found["license-free/e.txt"] == ("MIT", "LICENSE")
    assert found["lib/c.txt"] == ("Apache-2.0", "lib/c.txt") and found["other/x/y/d.txt"] == ("Apache-2.0", "other/COPYING")
    assert found[None] == (None, None)


def test_checksums_are_of_little_endian_ids(docs, texts):
    pieces = pack_documents(docs.where("doc_id = 0"), vocabulary()).select(F.crc32("ids").alias("crc")).collect()
    assert [p.crc for p in pieces] == [zlib.crc32(ids_of(texts[0]).tobytes())]


def test_fixed_forms_match_plain_expressions(spark):
    """Made-up texts of digits and marks that come close to addresses, cards and phone numbers."""
    r = random.Random(12)
    texts = ["".join(r.choice(["1", "4", "0", "25", "7", " ", "-", ".", "+", "(", ")", "@", "a", "Z", "é😀", "x.", "4111111111111111"]) for _ in range(r.randint(0, 90))) for _ in range(1500)]

    def luhn(digits):
        return sum(int(d) if k % 2 == 0 else (int(d) * 2 - 9 if int(d) > 4 else int(d) * 2) for k, d in enumerate(reversed(digits))) % 10 == 0

    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    ]
    found = find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    n = 0
    for row in found.select("doc.doc_id", "base").collect():
        want = [
            (kind, m.start(), m.end()) for kind, form, fits in forms for m in re.finditer(form, texts[row.doc_id])
            if fits(m.group(), re.sub("[^0-9]", "", m.group()))
        ]
        assert [(s.kind, s.start, s.end) for s in row.base] == want
        n += len(want)
    assert n > 500


def test_a_text_of_numbers_takes_linear_time(spark):
    text = "call me at " + " ".join(str(10_000 + i) for i in range(20_000)) + " or +49 170 1234567 or key-" + "7" * 90
    start = time.time()
    found = find_private_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string"))
    assert redact(found).first().text.endswith("or [PHONE] or key-" + "7" * 90)
    assert time.time() - start < 60


def test_a_source_without_words_is_mixed_too(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "one two three", "b"), (4, "four", None)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {row.doc.doc_id: (row.source_size, row.target, row.taken) for row in mixed if row.doc.source == "a"} == {1: (0, 0, 0), 2: (0, 0, 0)}
    assert sum(row.taken for row in mixed) == 4


def test_quality_stage_keeps_a_column_of_its_own_name(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "some words here", "mine")], "doc_id bigint, text string, quality_score string")
    assert good_quality(spark, docs, str(tmp_path)).columns == docs.columns
