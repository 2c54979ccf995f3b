"""Phrases whose words stand together far more often than chance, counted exactly per language.

Texts become shards of word ids. Phrases are counted level by level, from two words up: each
shard writes its counters as quotient filters, one per part of the key space, and the filters
of a part are merged. A longer phrase can only be frequent if its beginning and its end are,
so with what comes back, one bit per counter, a shard drops all text but that of frequent phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.quotient_filter import Counters, counted, from_filter, merged, part_edges, permuted, to_filter, unpermuted
from lorekeep.llm.staging import stored
from lorekeep.llm.words import split_words, spread, text_slices

MOST_WORDS = 5
LEAST_COUNT = 100
# Text bytes of a shard, and words of the corpus per part of the key space.
SHARD_BYTES = 8 << 20
PART_WORDS = 2_000_000
# Places of frequent words that a task holds before it hands them back by shard.
HELD_PLACES = 4_000_000

_IS_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_IS_SEPARATOR = _IS_BREAK | np.isin(np.arange(256), [9, 32])
_NUMBERED = "shard bigint, known binary, id bigint, lang string, word string, n bigint"
_TOKENS = "shard bigint, place int, lang string, word string, n bigint, tokens binary"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's dictionary of words, one row each, and its texts as places in it (0 ends a piece)."""
    task, made = TaskContext.get().partitionId(), 0
    for batch in batches:
        for rows in text_slices(batch, limit=SHARD_BYTES):
            words = split_words(pc.ascii_lower(rows.column("text")), _IS_SEPARATOR)
            sizes = words.ends - words.starts
            letters = pa.py_buffer(words.data[~_IS_SEPARATOR[words.data]])
            offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            word = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, offsets, letters]).dictionary_encode()
            lang = rows.column("lang").dictionary_encode()
            row_lang = np.repeat(lang.indices.to_numpy().astype(np.int64), np.diff(words.first))
            both = pa.array(row_lang * max(1, len(word.dictionary)) + word.indices.to_numpy()).dictionary_encode()
            place, known = both.indices.to_numpy() + 1, both.dictionary.to_numpy()
            # A piece ends at a mark between two words and at a text's end.
            marks = np.cumsum(_IS_BREAK[words.data], dtype=np.int32)
            ends = marks[words.starts[1:]] != marks[words.ends[:-1] - 1] if len(sizes) else np.zeros(0, bool)
            ends = np.flatnonzero(ends) + 1
            ends = np.union1d(ends, words.first[(words.first > 0) & (words.first < len(place))])
            tokens = np.insert(place.astype("<u4"), ends, 0)
            shard, made = (task << 32) + made, made + 1
            n = len(known)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n + 1, shard)),
                    pa.array(np.arange(1, n + 2).astype(np.int32)),
                    pa.concat_arrays([lang.dictionary.take(pa.array(known // max(1, len(word.dictionary)))), pa.nulls(1, pa.string())]),
                    pa.concat_arrays([word.dictionary.take(pa.array(known % max(1, len(word.dictionary)))).cast(pa.string()), pa.nulls(1, pa.string())]),
                    pa.array([*np.bincount(place, minlength=n + 1)[1:].tolist(), None], pa.int64()),
                    pa.array([None] * n + [tokens.tobytes()], pa.binary()),
                ],
                ["shard", "place", "lang", "word", "n", "tokens"],
            )


def _number_words(least_count: int, tasks: int):
    """Add up the counts of each word of a language over all shards, and number the frequent ones.

    Rows come in order of language and word. Gives back where shards have frequent words (pairs
    of place and number, packed by shard), the frequent words, and each language's number of words.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, numbered, totals, waiting = TaskContext.get().partitionId(), 0, Counter(), None
        places, held = [], 0
        for batch in chain(batches, [None]):
            if batch is None:
                rows, waiting = waiting, None
            else:
                rows = pa.Table.from_batches([batch])
                rows = rows if waiting is None else pa.concat_tables([waiting, rows]).combine_chunks()
            if rows is None or not rows.num_rows:
                continue
            changes = [pc.not_equal(rows.column(c)[1:], rows.column(c)[:-1]).to_numpy() for c in ("lang", "word")]
            opens = np.concatenate([[0], np.flatnonzero(changes[0] | changes[1]) + 1])
            if batch is not None:
                # The last word may go on in the next batch.
                rows, waiting, opens = rows[: opens[-1]], rows[opens[-1] :], opens[:-1]
                if not len(opens):
                    continue
            counts = np.add.reduceat(rows.column("n").to_numpy(), opens)
            words = rows.select(["lang", "word"]).take(pa.array(opens))
            for total in words.append_column("n", pa.array(counts)).group_by("lang").aggregate([("n", "sum")]).to_pylist():
                totals[total["lang"]] += total["n_sum"]
            frequent = counts >= least_count
            # Every task has numbers of its own, from 1.
            ids = np.where(frequent, (numbered + np.cumsum(frequent) - 1) * tasks + task + 1, 0)
            numbered += int(frequent.sum())
            row_ids = np.repeat(ids, np.diff(opens, append=rows.num_rows))
            kept = row_ids > 0
            places.append(np.stack([rows.column(c).to_numpy()[kept] for c in ("shard", "place")] + [row_ids[kept]], axis=1))
            held += len(places[-1])
            if held > HELD_PLACES:
                yield from _by_shard(places)
                places, held = [], 0
            words = words.append_column("id", pa.array(ids)).append_column("n", pa.array(counts)).filter(pa.array(frequent))
            yield from _numbered(words)
        yield from _by_shard(places)
        yield from _numbered(pa.table({"lang": pa.array(totals.keys(), pa.string()), "n": pa.array(totals.values(), pa.int64())}))

    return number


def _by_shard(places: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pack rows of shard, place and number into one row a shard."""
    if places:
        rows = np.concatenate(places)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        shards, opens = np.unique(rows[:, 0], return_index=True)
        packed = [part.astype("<u4").tobytes() for part in np.split(rows[:, 1:], opens[1:])] if len(rows) else []
        yield from _numbered(pa.table({"shard": pa.array(shards), "known": pa.array(packed, pa.binary())}))


def _numbered(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows of a table with all columns of ``_NUMBERED``; those it lacks are null."""
    types = {"shard": pa.int64(), "known": pa.binary(), "id": pa.int64(), "lang": pa.string(), "word": pa.string(), "n": pa.int64()}
    columns = {c: table.column(c) if c in table.column_names else pa.nulls(table.num_rows, t) for c, t in types.items()}
    yield from pa.table(columns).combine_chunks().to_batches()


def _pieces(ids: np.ndarray, alive: np.ndarray, length: int) -> np.ndarray:
    """The texts that frequent phrases of ``length`` words cover, one after another with a 0 behind each.

    ``alive`` tells where such phrases start. All longer phrases within a piece may be frequent.
    """
    opens = np.flatnonzero(alive & ~np.concatenate([[False], alive[:-1]]))
    closes = np.flatnonzero(alive & ~np.concatenate([alive[1:], [False]]))
    # A phrase by itself can't be part of a longer one.
    longer = closes > opens
    opens, sizes = opens[longer], (closes - opens)[longer] + length
    pieces = np.zeros(int((sizes + 1).sum()), np.uint32)
    ends = np.cumsum(sizes + 1)
    pieces[spread(ends - sizes - 1, sizes)] = ids[spread(opens, sizes)]
    return pieces


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace places in a shard's dictionary by word ids, and keep the runs of frequent words."""
    for batch in batches:
        for shard, tokens, known in zip(*(batch.column(c) for c in ("shard", "tokens", "known")), strict=True):
            tokens = np.frombuffer(tokens.as_py(), "<u4")
            ids = np.zeros(int(tokens.max(initial=0)) + 1, np.uint32)
            for pairs in known.as_py():
                place, number = np.frombuffer(pairs, "<u4").reshape(-1, 2).T
                ids[place] = number
            ids = ids[tokens]
            columns = [pa.array([shard.as_py()]), pa.array([_pieces(ids, ids > 0, 1).astype("<u4").tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "ids"])


def _phrases(ids: np.ndarray, length: int) -> tuple[np.ndarray, tuple[Counters, np.ndarray]]:
    """Where phrases of ``length`` words start, and their counters."""
    within = np.ones(max(0, len(ids) - length + 1), bool)
    for k in range(length):
        within &= ids[k : k + len(within)] > 0
    at = np.flatnonzero(within)
    return at, counted(permuted([ids[at + k] for k in range(length)]))


def _filters(length: int, part_bits: int):
    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ids in zip(batch.column("shard").to_pylist(), batch.column("ids"), strict=True):
                found = _phrases(np.frombuffer(ids.as_py(), "<u4"), length)[1][0]
                edges = part_edges(found, part_bits).tolist()
                parts = [p for p in range(1 << part_bits) if edges[p] < edges[p + 1]]
                own = [slice(edges[p], edges[p + 1]) for p in parts]
                data = [to_filter(Counters(tuple(lane[o] for lane in found.lanes), found.counts[o]), part_bits, length) for o in own]
                columns = [pa.array(parts, pa.int32()), pa.array([shard] * len(parts), pa.int64())]
                columns += [pa.array([o.stop - o.start for o in own], pa.int64()), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shard", "n", "filter"])

    return filters


def _frequent_only(length: int, part_bits: int):
    """Keep of each shard what its frequent phrases of ``length`` words cover."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ids, bits in zip(batch.column("shard").to_pylist(), batch.column("ids"), batch.column("bits").to_pylist(), strict=True):
                ids = np.frombuffer(ids.as_py(), "<u4")
                at, (found, place) = _phrases(ids, length)
                edges = part_edges(found, part_bits)
                frequent = np.zeros(len(found.counts), bool)
                for row in bits:
                    own = slice(edges[row["part"]], edges[row["part"] + 1])
                    frequent[own] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=own.stop - own.start)
                alive = np.zeros(len(ids), bool)
                alive[at] = frequent[place]
                columns = [pa.array([shard]), pa.array([_pieces(ids, alive, length).astype("<u4").tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "ids"])

    return keep


def _merge(length: int, part_bits: int, least_count: int):
    def merge(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        sizes = rows.column("n").to_pylist()
        found, place = merged(
            [from_filter(f.as_py(), n, part, part_bits, length) for f, n in zip(rows.column("filter"), sizes, strict=True)]
        )
        frequent = found.counts >= least_count
        ids = unpermuted(tuple(lane[frequent] for lane in found.lanes), length).astype(np.int64)
        bits = [np.packbits(b).tobytes() for b in np.split(frequent[place], np.cumsum(sizes)[:-1])]
        n = len(ids)
        return pa.table({
            "shard": pa.concat_arrays([rows.column("shard").combine_chunks(), pa.nulls(n, pa.int64())]),
            "part": pa.array([part] * (len(bits) + n), pa.int32()),
            "bits": pa.array([*bits, *[None] * n], pa.binary()),
            "ids": pa.array([*[None] * len(bits), *ids.tolist()], pa.list_(pa.int64())),
            "n": pa.array([*[None] * len(bits), *found.counts[frequent].tolist()], pa.int64()),
        })

    return merge


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count the phrases of ``docs(text, lang)`` that occur at least ``least_count`` times in a language.

    Returns the phrases ``(ids, n)`` of 1 to ``most_words`` words, the words ``(id, lang, word)``
    and the languages' numbers of words ``(lang, total)``.
    """
    texts = docs.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    )
    shards = stored(texts.mapInArrow(_shards, _TOKENS), "phrase-shards")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Shards are small for the work they make, so they are spread over as many tasks as the session asks for.
    ordered = shards.where("word is not null").drop("tokens").repartition(tasks, "lang", "word").sortWithinPartitions("lang", "word")
    # The session may deal rows to more tasks than asked for, so their numbers are kept well apart.
    numbered = stored(ordered.mapInArrow(_number_words(least_count, 4 * tasks), _NUMBERED), "numbered-words")
    words = numbered.where("word is not null").select("id", "lang", "word", "n")
    totals = numbered.where("id is null and shard is null").groupBy("lang").agg(F.sum("n").alias("total"))
    known = numbered.where("shard is not null").groupBy("shard").agg(F.collect_list("known").alias("known"))
    tokens = shards.where("tokens is not null").select("shard", "tokens").repartition(tasks, "shard").join(known, "shard")
    coded = stored(tokens.select("shard", "tokens", "known").mapInArrow(_with_ids, "shard bigint, ids binary"), "phrase-ids")

    part_bits = max(0, int((totals.agg(F.sum("total")).first()[0] or 0) // PART_WORDS).bit_length())
    phrases = [words.select(F.array("id").alias("ids"), "n")]
    for length in range(2, most_words + 1):
        filters = coded.mapInArrow(_filters(length, part_bits), "part int, shard bigint, n bigint, filter binary")
        found = filters.repartition(tasks, "part").groupBy("part").applyInArrow(
            _merge(length, part_bits, least_count), "shard bigint, part int, bits binary, ids array<bigint>, n bigint"
        )
        found = stored(found, "phrase-level")
        phrases.append(found.where("ids is not null").select("ids", "n"))
        if length < most_words:
            bits = found.where("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("part", "bits")).alias("bits"))
            coded = coded.join(bits, "shard").select("shard", "ids", "bits")
            coded = stored(coded.mapInArrow(_frequent_only(length, part_bits), "shard bigint, ids binary"), "phrase-ids")
    return reduce(DataFrame.union, phrases), words.drop("n"), totals


def cut_score(a: Column, n: Column, l: Column, r: Column) -> Column:
    """``floor(1000 a n / (l r))`` in exact arithmetic."""
    a, n, l, r = (x.cast("decimal(19,0)") for x in (a * 1000, n, l, r))
    return F.call_function("div", a * n, l * r)


def collocations(
    docs: DataFrame, most: int = 2000, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT, share: int = 100
) -> DataFrame:
    """The ``most`` strongest phrases of each language of ``docs(text, lang)``.

    Words are compared in lower case (A to Z only) and phrases end at ``.,;:!?`` and line
    ends. A phrase of ``a`` occurrences is as strong as its weakest cut into two parts of ``l`` and
    ``r`` occurrences: ``score = floor(1000 a n / (l r))`` with ``n`` words in the language. Phrases
    of which ``share`` percent or more lie inside one longer phrase are left out. Returns
    ``lang, rank, phrase, a, l, r, n, score``. A null language is ``und``, a null text is empty; repeated
    rows count each time; other columns are ignored; an empty table has no phrases.
    """
    counts, words, totals = frequent_phrases(docs, most_words, least_count)
    counts = stored(counts, "phrase-counts")
    phrases = counts.where(F.size("ids") > 1)
    longer = phrases.where(F.size("ids") > 2).select(
        F.explode(F.array(*(F.slice("ids", start, F.size("ids") - 1) for start in (1, 2)))).alias("ids"), F.col("n").alias("longer")
    )
    longer = longer.groupBy("ids").agg(F.max("longer").alias("longer"))
    phrases = phrases.join(longer, "ids", "left").where(F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True)))

    spelled = phrases.select("ids", F.col("n").alias("a"), F.posexplode("ids").alias("place", "id")).join(words, "id")
    spelled = spelled.groupBy("ids").agg(
        F.first("a").alias("a"), F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("phrase")
    )
    spelled = spelled.join(totals, "lang").select("ids", "lang", F.array_join("phrase", " ").alias("phrase"), "a", F.col("total").alias("n"))
    cuts = spelled.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
    cuts = cuts.withColumns({"left": F.slice("ids", F.lit(1), F.col("k")), "right": F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("ids").alias(side), F.col("n").alias(name)), side)
    score = cut_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
