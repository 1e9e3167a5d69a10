"""Column helpers for JSON held as VARIANT, with the raw text kept beside it.

A VARIANT keeps JSON types (a string ``"true"`` is not the boolean ``true``) but sorts
object keys. Display texts and fingerprints need the keys in stored order, so they are
taken from the raw JSON text with ``get_json_object``, which copies the structure as
written, in compact form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Closes the one-element array that a text is parsed in, so that text after a whole value shows.
_TEXT_END = "end of the parsed text"


def parse_whole_json(text: Column) -> Column:
    """The text as a VARIANT if it is one JSON value and nothing else but white space, else NULL.

    ``try_parse_json`` alone takes a value at the beginning and ignores the rest. An object
    that repeats a key is no value here either.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_TEXT_END}"]')))
    return F.when(F.try_variant_get(wrapped, "$[1]", "string") == _TEXT_END, F.try_variant_get(wrapped, "$[0]", "variant"))


def vget(v: Column, path: str) -> Column:
    """The sub-value at ``path`` as a VARIANT (SQL NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def vkind(v: Column) -> Column:
    """JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BOOLEAN, VOID (JSON null), numbers.

    Objects and arrays are recognised by a cast that only touches the top level, so a
    large value is not walked; scalars go through ``schema_of_variant``.
    """
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.try_variant_get(v, "$", "struct<k:variant>").isNotNull(), F.lit("OBJECT"))
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("ARRAY"))
        .otherwise(F.schema_of_variant(v))
    )


def is_object(v: Column) -> Column:
    """True when the VARIANT is a JSON object."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<k:variant>").isNotNull(), F.lit(False))


def vstr(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL (numbers are not coerced)."""
    sub = vget(v, path)
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def vtrue(v: Column, path: str) -> Column:
    """True only when the value at ``path`` is the JSON boolean ``true``."""
    sub = vget(v, path)
    return F.coalesce(
        (F.schema_of_variant(sub) == "BOOLEAN") & F.try_variant_get(sub, "$", "boolean"),
        F.lit(False),
    )


def vtruthy_flag(v: Column, path: str) -> Column:
    """True for the JSON boolean ``true`` or a non-empty JSON string."""
    sub = vget(v, path)
    kind = F.schema_of_variant(sub)
    return F.coalesce(
        F.when(kind == "BOOLEAN", F.try_variant_get(sub, "$", "boolean"))
        .when(kind == "STRING", F.try_variant_get(sub, "$", "string") != "")
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def vbigint(v: Column, path: str) -> Column:
    """Integer at ``path``, NULL when absent or not a number."""
    return F.try_variant_get(v, path, "bigint")


def raw_json(raw: Column, v: Column, path: str) -> Column:
    """Compact JSON text of the value at ``path``, object keys in stored order.

    ``raw`` is the JSON text the VARIANT ``v`` was parsed from. Objects and arrays are
    copied from the raw text; scalars are serialised from the VARIANT (strings quoted).
    """
    sub = vget(v, path)
    kind = vkind(sub)
    return (
        F.when(sub.isNull(), F.lit(None))
        .when(kind.isin("OBJECT", "ARRAY"), F.get_json_object(raw, path))
        .otherwise(F.to_json(sub))
    )


def display_json(raw: Column, v: Column, path: str) -> Column:
    """Text of a value for display: '' for null or absent, a string as is, else JSON.

    JSON is written the way Python's ``json.dumps(..., ensure_ascii=False)`` writes it:
    keys in stored order, ``", "`` between items and ``": "`` after keys.
    """
    sub = vget(v, path)
    kind = vkind(sub)
    return (
        F.when(sub.isNull() | (kind == "VOID"), F.lit(""))
        .when(kind == "STRING", F.try_variant_get(sub, "$", "string"))
        .when(kind.isin("OBJECT", "ARRAY"), spaced_json(F.get_json_object(raw, path)))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(sub, "$", "boolean"), "true").otherwise("false"))
        .otherwise(F.to_json(sub))
    )


# Inserts one space after every ',' and ':' that lies outside a string literal of a
# compact JSON text. \G chains the matches so the scan never starts inside a string;
# possessive runs keep the matcher from recursing once per character on long texts.
_SEPARATOR_OUTSIDE_STRINGS = r'\G((?:[^",:]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)([,:])'


def spaced_json(compact: Column) -> Column:
    """Turn compact JSON text into Python's default ``json.dumps`` spacing."""
    return F.regexp_replace(compact, _SEPARATOR_OUTSIDE_STRINGS, "$1$2 ")
