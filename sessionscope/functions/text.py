"""String column helpers: truncation with a marker, Unicode strip, first line, slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRUNCATION_MARKER = " ...[truncated]"

# Characters Python's str.strip() and str.isspace() treat as white space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

# Line boundaries Python's str.splitlines() splits on.
LINE_BREAK_CLASS = "[\\n\\r\\x0b\\x0c\\x1c-\\x1e\\x85\\u2028\\u2029]"


def truncate_marked(text: Column, n: int) -> Column:
    """A text longer than ``n`` code points becomes its first ``n`` plus the marker."""
    return F.when(F.char_length(text) > n,
                  F.concat(F.substring(text, 1, n), F.lit(TRUNCATION_MARKER))).otherwise(text)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def rstrip_ws(text: Column) -> Column:
    """Remove trailing Unicode white space."""
    return F.regexp_replace(text, f"{WHITE_SPACE_CLASS}+$", "")


def lstrip_ws(text: Column) -> Column:
    """Remove leading Unicode white space."""
    return F.regexp_replace(text, f"^{WHITE_SPACE_CLASS}+", "")


def first_line(text: Column) -> Column:
    """Text up to the first line boundary."""
    return F.regexp_extract(text, f"^((?:(?!{LINE_BREAK_CLASS}).)*)", 1)


def short_id(session_id: Column) -> Column:
    """First 8 characters of a session id, ``?`` when it is missing."""
    return F.substring(F.coalesce(session_id, F.lit("?")), 1, 8)


def slugify(name: Column) -> Column:
    """Lower-case; space, ``_`` and ``/`` become ``-``; only letters, digits and ``-`` stay;
    edge ``-`` stripped; an empty result becomes ``cluster``."""
    lowered = F.translate(F.lower(name), " _/", "---")
    kept = F.regexp_replace(lowered, "[^\\p{L}\\p{N}-]", "")
    trimmed = F.regexp_replace(kept, "^-+|-+$", "")
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit("cluster"))
