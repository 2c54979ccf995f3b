"""Which licence every file of a tree of text files is under.

Passages that look like licence notices are compared with templates by the cosine of their
TF-IDF vectors, with document frequencies from all files. A recognised licence file speaks
for its directory, and files without a notice of their own take the licence of the nearest
directory above them that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.licence_templates import TEMPLATES
from lorekeep.llm.staging import stored
from lorekeep.llm.words import split_words, text_slices, word_hashes

LEAST_COSINE = 0.7
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.-][^/]*)?$"
# Every template has one of these words, so that only files with one are read word by word.
SIGNS = r"(?i)licen[cs]|cc0|permission|permitted|copyright|public domain"
TERM = re.compile(r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*")


def terms(text: str) -> list[str]:
    """Lower-case words and version numbers."""
    return TERM.findall(text.lower())


def _count_words(words: list[str]):
    """In how many texts each of the words occurs as a word of its own, per task."""
    hashes = word_hashes(split_words(pa.array([" ".join(words)])), lower=True)
    order = np.argsort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, files = np.zeros(len(words), np.int64), 0
        for batch in batches:
            files += batch.num_rows
            for rows in text_slices(batch):
                found = split_words(rows.column("text"))
                own = word_hashes(found, lower=True)
                place = np.minimum(np.searchsorted(hashes[order], own), len(words) - 1)
                known = np.flatnonzero(hashes[order][place] == own)
                row = np.searchsorted(found.first, known, side="right") - 1
                pairs = np.unique(row * len(words) + order[place[known]])
                n += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array([*words, ""]), pa.array([*n.tolist(), files])], ["word", "n"])

    return count


class Matcher:
    """Compares passages with the templates under given document frequencies."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[str, int], files: int):
        self.names = [name for name, _ in templates]
        self.rarest = math.log(1 + files)
        self.idf = {
            word: math.log((1 + files) / (1 + frequency.get(word, 0))) + 0.1
            for _, text in templates
            for word in terms(text)
        }
        self.vectors = [self._vector(terms(text)) for _, text in templates]

    def _vector(self, words: list[str]) -> dict[str, float]:
        weights = {word: n * self.idf.get(word, self.rarest) for word, n in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {word: w / length for word, w in weights.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The nearest template of any line or passage: lines in a row half made of template words."""
        passages, open_passage = [], []
        for line in text.splitlines():
            words = terms(line)
            if words and 2 * sum(word in self.idf for word in words) >= len(words):
                open_passage += words
                passages.append(words)
            elif words:
                passages.append(open_passage)
                open_passage = []
        best = (0.0, "")
        for passage in [*passages, open_passage]:
            vector = self._vector(passage)
            for name, template in zip(self.names, self.vectors, strict=True):
                cosine = sum(weight * vector.get(word, 0.0) for word, weight in template.items())
                best = max(best, (cosine, name))
        return (best[1], min(1.0, best[0])) if best[0] >= LEAST_COSINE else (None, best[0])


def own_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The licence each file declares itself: ``(path, licence, score)``, null where none does."""
    vocabulary = sorted({word for _, text in templates for word in terms(text)})
    counted = files.select("text").mapInArrow(_count_words(vocabulary), "word string, n bigint")
    # One row per template word.
    frequency = {row.word: row.n for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    matcher = Matcher(templates, frequency, frequency.get("", 0))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.best(text) if text else (None, 0.0) for text in batch.column("text").to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("path"), *columns], ["path", "licence", "score"])

    signed = F.when(F.regexp_like("text", F.lit(SIGNS)), F.col("text")).alias("text")
    return files.select("path", signed).mapInArrow(match, "path string, licence string, score double")


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The licence of every file of ``files(path, text)``; directories are parted by ``/``.

    Returns ``path, licence, score`` (the cosine of the notice that decided) and ``found_in``
    (the path of the file that holds it: the file itself or a licence file above it). Files
    under no licence, of null text and path included, have nulls there. Of several licence
    files in a directory the best match speaks for it; rows that repeat a path are judged
    each; other columns are ignored; an empty table gives no rows.
    """
    own = stored(own_licences(files.select("path", "text"), templates), "own-licences")
    # A leading slash gives every file a directory, the topmost being the empty one.
    path = F.concat(F.lit("/"), F.col("path"))
    placed = own.withColumns({"folder": F.regexp_extract(path, "^(.*)/[^/]*$", 1), "name": F.regexp_extract(path, "([^/]*)$", 1)})
    speaking = placed.where(F.col("licence").isNotNull() & F.regexp_like("name", F.lit(LICENCE_FILE)))
    best = F.max(F.struct("score", "licence", "path")).alias("above")
    speaking = speaking.groupBy("folder").agg(best)

    # Directories inherit once each, however many files they hold.
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = placed.where("licence is null and folder is not null").select("folder").distinct()
    above = folders.select("folder", F.posexplode(ancestors).alias("depth", "ancestor"))
    above = above.join(speaking.withColumnRenamed("folder", "ancestor"), "ancestor")
    inherited = stored(above.groupBy("folder").agg(F.max_by("above", "depth").alias("above")), "folder-licences")
    return placed.join(inherited, "folder", "left").select(
        "path",
        F.coalesce("licence", "above.licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("score")).otherwise(F.col("above.score")).alias("score"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("found_in"),
    )
