"""Column expressions shared by the jobs: label parsing, years, text and search."""

from lorekeep.functions.levels import level_key, level_num
from lorekeep.functions.text import (
    DEFAULT_ICON,
    escape_html,
    hashtag_text,
    hashtags,
    normalize_query,
    text_match,
    trim_unicode,
)

__all__ = [
    "DEFAULT_ICON",
    "escape_html",
    "hashtag_text",
    "hashtags",
    "level_key",
    "level_num",
    "normalize_query",
    "text_match",
    "trim_unicode",
]
