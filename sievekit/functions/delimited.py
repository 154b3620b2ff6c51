"""Column expressions that split delimited text lines into fields, all JVM-side.

A line is split on the separator outside quotes. A quoted field loses its outer
quotes and has each doubled quote turned into one; an unquoted empty field is null
and a quoted empty field is the empty text, so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_quote(ch: str) -> str:
    return ch if ch.isalnum() else "\\" + ch


def field_pattern(sep: str = ";", quote: str = '"') -> str:
    """Regex whose successive matches are the raw fields of a line.

    A field starts at the line start or right after a separator. It is either a
    complete quoted field that ends at a separator or the line end, or any run of
    non-separator characters.
    """
    s, q = _java_quote(sep), _java_quote(quote)
    # Possessive runs keep the regex engine's recursion depth at the number of
    # quote pairs and runs, not characters, so long quoted fields cannot overflow
    # the stack; giving back part of a run could never make the match succeed.
    return f"(?<=^|{s})({q}(?:[^{q}]++|{q}{q})*+{q}(?={s}|$)|[^{s}]*)"


def raw_fields(line: Column, sep: str = ";", quote: str = '"') -> Column:
    """The raw field texts of ``line``, quotes still in place."""
    return F.regexp_extract_all(line, F.lit(field_pattern(sep, quote)), 1)


def unquote(field: Column, quote: str = '"') -> Column:
    """Field value: quoted text without its quotes, null for an unquoted empty field."""
    q = _java_quote(quote)
    quoted = field.rlike(f"^{q}(?:[^{q}]++|{q}{q})*+{q}$")
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(quoted, F.regexp_replace(inner, q + q, quote))
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )


def split_fields(line: Column, sep: str = ";", quote: str = '"') -> Column:
    """Array of field values of ``line`` (null entries for unquoted empty fields)."""
    return F.transform(raw_fields(line, sep, quote), lambda f: unquote(f, quote))


def field_count(line: Column, sep: str = ";", quote: str = '"') -> Column:
    """Number of fields: separators outside quotes plus one."""
    return F.size(raw_fields(line, sep, quote))


def code_points(text: Column) -> Column:
    """The Unicode code points of ``text`` as an array of one-symbol strings."""
    return F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)
