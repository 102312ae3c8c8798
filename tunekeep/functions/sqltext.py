"""SQL text rendering for exported change scripts.

Every literal is escaped (backslash first, then quotes and control
characters) so content pasted from a sheet can never break out of its string.
NULL renders as the keyword NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped inside a single-quoted SQL string, with their escapes.
_ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"),
            ("\t", "\\t"), ("\x00", "\\0"))


def escape(text: Column) -> Column:
    out = text
    for raw, escaped in _ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def literal(value: Column) -> Column:
    """A SQL literal for a string column: 'escaped' or NULL."""
    return F.coalesce(F.concat(F.lit("'"), escape(value), F.lit("'")), F.lit("NULL"))


def number(value: Column) -> Column:
    """A SQL literal for a numeric column."""
    return F.coalesce(value.cast("string"), F.lit("NULL"))


def timestamp(value: Column) -> Column:
    return F.coalesce(F.concat(F.lit("'"), F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                               F.lit("'")), F.lit("NULL"))


def render(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders of a statement template with rendered literals."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        parts.extend([F.lit(head), values[name]])
    parts.append(F.lit(rest))
    return F.concat(*parts)
