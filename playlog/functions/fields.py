"""Splitting raw log lines into fields and reading the integer ids.

A log line is ``created_at|source_id|track_id``, possibly followed by more
fields. A '|' inside double quotes does not split, and a field wholly enclosed
in double quotes loses them. Everything here is a built-in column expression,
so it runs inside whole-stage code generation with no Python on the hot path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_FIRST_FIELD = "created_at"
"""First field of a header line, after unquoting."""

_FIELD = r'\|((?:[^"|]++|"[^"]*+"?+)*+)'
"""A '|' and the field after it. Nothing is tried twice, so any number of quotes is fine."""
_INTEGER = r"^-?[0-9]+\z"


def split_value(value: Column) -> Column:
    """All fields of a line as ``array<string>``, quotes not yet removed.

    Quotes are paired from the start of the line, so an odd one hides only the
    '|' after it. Lines without a double quote take the plain split; only
    quoted lines pay for the quote-aware pattern. An empty line is one empty
    field and a trailing '|' adds an empty field.
    """
    plain = F.split(value, r"\|", -1)
    quoted = F.regexp_extract_all(F.concat(F.lit("|"), value), F.lit(_FIELD), 1)
    return F.when(F.instr(value, '"') > 0, quoted).otherwise(plain)


def unquote(field: Column) -> Column:
    """Drop one pair of enclosing double quotes from a field."""
    # Few fields have quotes, and the pattern costs more than the rest of a line.
    return F.when(field.startswith('"'), F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")).otherwise(field)


def field(parts: Column, index: int) -> Column:
    """The unquoted field at 0-based ``index``, or null when the line is shorter."""
    return unquote(F.get(parts, index))


def is_header(first_field: Column) -> Column:
    """True when the unquoted first field is exactly ``created_at``."""
    return F.coalesce(first_field == F.lit(HEADER_FIRST_FIELD), F.lit(False))


def parse_id(text: Column) -> Column:
    """A whole decimal integer after trimming spaces, as bigint, else null.

    An optional leading minus is allowed; anything else (``7.0``, ``abc``,
    ``1e3``, empty) and values outside the 64-bit range give null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("bigint"))
