"""Text helpers: HTML text escaping, hashtags and literal search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorekeep.functions.whitespace import WHITESPACE_CLASS

# Icon shown for a category that has none set (U+25C8).
DEFAULT_ICON = "◈"

# HTML text-node escapes, applied in this order ('&' first).
HTML_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\u00a0", "&nbsp;"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_html(c: Column | str) -> Column:
    """Escape a string for an HTML text node; null becomes ''. Quotes are kept."""
    out = F.coalesce(_col(c), F.lit(""))
    for raw, escaped in HTML_TEXT_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def hashtags(tags: Column | str = "tags") -> Column:
    """Each tag prefixed with '#', order and repeats kept; [] for null tags."""
    tags = F.coalesce(_col(tags), F.array().cast("array<string>"))
    return F.transform(tags, lambda t: F.concat(F.lit("#"), F.coalesce(t, F.lit(""))))


def hashtag_text(tags: Column | str = "tags") -> Column:
    """The hashtags joined with single spaces; '' when there are none."""
    return F.array_join(hashtags(tags), " ")


def trim_unicode(c: Column | str) -> Column:
    """Trim Unicode white space (not only ASCII spaces) from both ends."""
    pattern = "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"
    return F.regexp_replace(_col(c), pattern, "")


def normalize_query(query: Column | str) -> Column:
    """Search text as matched: trimmed of Unicode white space and lower-cased."""
    return F.lower(trim_unicode(query))


def text_match(
    q: Column,
    title: Column | str = "title",
    summary: Column | str = "summary",
    tags: Column | str = "tags",
    body: Column | str = "body",
) -> Column:
    """True when ``q`` is a literal substring of one lower-cased field or tag.

    ``q`` must already be normalised.  Fields are tested one by one and never
    joined; null fields do not match; the long body is tested last.
    """

    def hit(c: Column) -> Column:
        return F.coalesce(F.lower(c).contains(q), F.lit(False))

    tag_hit = F.coalesce(F.exists(_col(tags), lambda t: F.lower(t).contains(q)), F.lit(False))
    return hit(_col(title)) | hit(_col(summary)) | tag_hit | hit(_col(body))


# DuckDB forms of the helpers above, used by the expected-rows SQL of the jobs.
ESCAPE_SQL = (
    "replace(replace(replace(replace(coalesce({c}, ''), '&', '&amp;'), '<', '&lt;'), "
    "'>', '&gt;'), chr(160), '&nbsp;')"
)
HASHTAGS_SQL = "list_transform(coalesce({c}, []::VARCHAR[]), lambda t: '#' || coalesce(t, ''))"
# DuckDB's lower() maps one character to one character; Spark applies the full
# mapping, where dotted capital I becomes i plus a combining dot and a capital
# sigma ending a word becomes a final sigma.  The SQL spells out those two cases.
FULL_LOWER_SQL = (
    "lower(regexp_replace(replace({c}, '\u0130', 'i\u0307'), "
    "'(\\p{L})\u03a3(\\P{L}|$)', '\\1\u03c2\\2', 'g'))"
)
TRIM_SQL = "regexp_replace({c}, '^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$', '', 'g')"
NORMALIZE_SQL = FULL_LOWER_SQL.replace("{c}", TRIM_SQL)
MATCH_SQL = (
    "(coalesce(contains(" + FULL_LOWER_SQL.replace("{c}", "title") + ", {q}), false)"
    " OR coalesce(contains(" + FULL_LOWER_SQL.replace("{c}", "summary") + ", {q}), false)"
    " OR coalesce(list_bool_or(list_transform(tags, lambda t: contains("
    + FULL_LOWER_SQL.replace("{c}", "t") + ", {q}))), false)"
    " OR coalesce(contains(" + FULL_LOWER_SQL.replace("{c}", "body") + ", {q}), false))"
)
