"""Personal data in texts: fixed patterns, and identifiers found by the company they keep.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They seed a
bootstrap: the words in front of them are patterns, patterns and the identifiers that follow
them form a graph, and scores run over its edges a few times. Identifiers of unknown form
that follow trusted patterns are found as well, under the kind ``context``. Everything is
written in Spark SQL functions; positions are in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.staging import broadcast_if_small, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
LABEL = "[A-Za-z0-9-]++"
# Each form is tried once per run of its characters, so that long runs cost linear time. A
# card is a whole chain of 13 to 19 digits, which is what a greedy chain of any length leaves
# after its length is checked.
FORMS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{LABEL}(?:\.{LABEL})++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this sign or any digit holds no match, which is cheaper to see.
NEEDED = {"email": "@", "phone": "+"}
IDENTIFIER = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]*[0-9])[^\x20\x09-\x0D]{5,}+(?![^\x20\x09-\x0D])"
SPAN = "struct<kind:string,start:int,end:int,value:string>"

PATTERN_WORDS = 2
CONTEXT_CHARS = 64
ROUNDS = 3
LEAST_SEEDS = 3
LEAST_SCORE = 0.8


# Positions in a text are summed within runs of so many matches.
RUN = 256


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often it is used there."""
    return F.transform(F.array(value), then)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """The check digit rule: from the right, every second digit counts double, less 9 above 9."""

    def counted(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != "")
    return F.aggregate(F.transform(digits, counted), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches of a pattern as spans, in order.

    A match starts after the texts between the matches so far and these matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    # From one match's start to the next one's.
    steps = F.zip_with(between, F.concat(F.array(F.lit(0)), F.transform(found, F.length)), lambda a, b: a + b)

    def total(sizes: Column) -> Column:
        return F.aggregate(sizes, F.lit(0), lambda a, b: a + b)

    def with_runs(s: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(s["steps"]) / RUN)), lambda k: total(F.slice(s["steps"], (k * RUN + 1).cast("int"), RUN)))
        return F.struct(s["found"].alias("found"), s["steps"].alias("steps"), runs.alias("runs"))

    def spans(s: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            run = F.floor(i / RUN).cast("int")
            start = total(F.slice(s["runs"], F.lit(1), run)) + total(F.slice(s["steps"], run * RUN + 1, i % RUN + 1))
            return F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")
            )

        return F.transform(s["found"], span)

    return _let(_let(F.struct(found.alias("found"), steps.alias("steps")), with_runs), spans)


def base_spans(text: Column) -> Column:
    """Spans of the fixed forms, by kind in the order of ``KINDS`` and then by start."""
    none = F.array().cast(f"array<{SPAN}>")

    def of_kind(kind: str) -> Column:
        needed = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else F.regexp_like(text, F.lit("[0-9]"))
        valid = F.filter(matches(text, FORMS[kind], kind), lambda span: _valid(kind, span["value"]))
        return F.when(needed, valid).otherwise(none)

    by_kind = map(of_kind, KINDS)
    return F.coalesce(F.concat(*by_kind), none)


def _pattern(text: Column, start: Column) -> Column:
    """The words in front of a span, in lower case; null if there are fewer."""
    before = F.substring(text, F.greatest(F.lit(1), start - CONTEXT_CHARS + 1), F.least(start, F.lit(CONTEXT_CHARS)))
    words = F.filter(F.split(F.lower(before), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return F.when(
        F.size(words) >= PATTERN_WORDS, F.array_join(F.slice(words, -PATTERN_WORDS, PATTERN_WORDS), " ")
    )


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score the graph of ``mentions(pattern, value, seed)`` and return the trusted ``pattern`` rows.

    A pattern scores the mean of its distinct values: 1 for a seed, and for any other value the
    best score of the patterns trusted so far that it follows. A pattern not yet trusted lends
    nothing, so only seeds and other, trusted patterns raise its score. Patterns need
    ``LEAST_SEEDS`` distinct seeds, so that chance neighbours don't spread.
    """
    edges = stored(mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-edges")
    seeds = F.count_if("seed")
    eligible = edges.groupBy("pattern").agg(seeds.alias("n")).where(F.col("n") >= LEAST_SEEDS).select("pattern")
    edges = stored(edges.join(eligible, "pattern"), "pattern-graph")
    trusted = eligible.select("pattern", F.lit(0.0).alias("trust")).where("false")
    for _ in range(rounds):
        lent = edges.where("not seed").join(trusted, "pattern").groupBy("value").agg(F.max("trust").alias("lent"))
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("lent", F.lit(0.0)))
        waiting = edges.join(trusted, "pattern", "left_anti").join(lent, "value", "left")
        new = waiting.groupBy("pattern").agg(F.avg(score).alias("trust")).where(F.col("trust") >= LEAST_SCORE)
        new = stored(new, "trusted-patterns")
        if new.isEmpty():
            break
        trusted = trusted.union(new)
    return trusted.select("pattern")


def find_private_data(docs: DataFrame) -> DataFrame:
    """Find personal data in ``docs(doc_id, text, ...)``.

    Returns ``doc`` (all columns of the row as a struct), ``base`` (spans of fixed form) and
    ``spans`` (these and the ones found by context, in order of kind and start). A null or
    empty text has no spans; repeated rows get equal spans; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), text.alias("text"), base_spans(text).alias("base")
    )
    # Identifier-like words outside the fixed forms, with the words in front of them.
    def apart(span: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    others = F.when(
        F.regexp_like("text", F.lit("[0-9]")), F.filter(matches(F.col("text"), IDENTIFIER, "context"), apart)
    ).otherwise(F.array().cast(f"array<{SPAN}>"))
    with_pattern = F.transform(
        F.concat("base", others), lambda span: span.withField("pattern", _pattern(F.col("text"), span["start"]))
    )
    found = stored(
        rows.select(F.xxhash64("doc.doc_id", "text").alias("row"), F.explode(with_pattern).alias("m")).select(
            "row", "m.*", (F.col("m.kind") != "context").alias("seed")
        ).where("pattern is not null"),
        "mentions",
    )
    trusted = trusted_patterns(found.select("pattern", "value", "seed"))
    new = found.where("not seed").join(trusted, "pattern").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", "end", "value"))).alias("new")
    )
    new = broadcast_if_small(stored(new, "context-spans"))
    spans = F.concat("base", F.coalesce("new", F.array().cast(f"array<{SPAN}>")))
    return rows.withColumn("row", F.xxhash64("doc.doc_id", "text")).join(new, "row", "left").select(
        "doc", "base", spans.alias("spans")
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(found: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets, such as ``[EMAIL]``."""
    text = F.col("doc.text")

    def pieces(spans: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            # An overlapping span ends where the next one starts.
            following = F.coalesce(F.get(spans, i + 1)["start"], F.length(text))
            end = F.least(span["end"], following)
            return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"), F.substring(text, end + 1, following - end))

        return F.concat(F.substring(text, F.lit(1), spans[0]["start"]), F.array_join(F.transform(spans, piece), ""))

    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    clean = F.when(F.size("spans") > 0, _let(in_order, pieces)).otherwise(text)
    return found.select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")
