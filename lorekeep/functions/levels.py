"""Clearance level labels such as ``LEVEL-4``.

``level_num`` turns a label into an integer the way a lenient integer parser
reads it: drop the first case-sensitive ``LEVEL-`` wherever it stands, skip
leading white space, then read an optional sign and ASCII digits.  Anything
unreadable, null, or beyond ``bigint`` becomes 0.  ``level_key`` is the
normalised label used for styling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorekeep.functions.whitespace import WHITESPACE_CLASS

# Everything up to and including the first "LEVEL-"; the anchor makes it match once.
_FIRST_LABEL = r"(?s)^(.*?)LEVEL-"
_LEADING_INT = r"^" + WHITESPACE_CLASS + r"*([+-]?[0-9]+)"


def _strip_first_label(level: Column) -> Column:
    return F.regexp_replace(level, _FIRST_LABEL, "$1")


def level_num(level: Column | str = "level") -> Column:
    """Parsed clearance level as bigint; 0 when missing or unreadable."""
    level = F.col(level) if isinstance(level, str) else level
    digits = F.regexp_extract(_strip_first_label(level), _LEADING_INT, 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def level_key(level: Column | str = "level") -> Column:
    """``'level-'`` plus the label without its first ``LEVEL-``; ``''`` for null or empty."""
    level = F.col(level) if isinstance(level, str) else level
    return F.when(level.isNull() | (level == ""), F.lit("")).otherwise(
        F.concat(F.lit("level-"), _strip_first_label(level))
    )


# DuckDB forms of the two columns, used by the expected-rows SQL of the jobs.
# DuckDB's regexp_replace without the 'g' option replaces the first match only.
LEVEL_NUM_SQL = (
    "coalesce(try_cast(regexp_extract(regexp_replace({c}, 'LEVEL-', ''), "
    "'^" + WHITESPACE_CLASS + "*([+-]?[0-9]+)', 1) AS BIGINT), 0)"
)
LEVEL_KEY_SQL = (
    "CASE WHEN {c} IS NULL OR {c} = '' THEN '' "
    "ELSE 'level-' || regexp_replace({c}, 'LEVEL-', '') END"
)
