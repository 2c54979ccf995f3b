"""The white-space class used when trimming queries and reading level numbers.

Unicode White_Space characters plus the byte-order mark, written as a Java
regular-expression character class.
"""

WHITESPACE_CLASS = r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

# The same class for DuckDB's regular expressions (used by the expected-rows SQL).
WHITESPACE_CLASS_SQL = WHITESPACE_CLASS


def fill(template: str, **values: str) -> str:
    """Substitute ``{name}`` placeholders in a SQL template (other braces stay)."""
    for key, value in values.items():
        template = template.replace("{" + key + "}", value)
    return template
