"""Redaction inside JSON text: string values at any depth change, everything else stays as written.

A value is taken from its JSON literal, so escapes neither hide a secret nor become part of one. Only
lines that may hold an entity go through Python, in Arrow batches.
"""

from __future__ import annotations

import hashlib
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionscope.functions.redaction import ENTITIES, may_hold

PATTERNS = [(name, re.compile(pattern, re.IGNORECASE | re.ASCII)) for name, pattern in ENTITIES]
#: A string of a JSON text, with the colon behind it if it is a key.
STRING = re.compile(r'"(?:[^"\\]|\\.)*+"(\s*:)?', re.DOTALL)


def redact_text(text: str, found: list[tuple[str, str]]) -> str:
    """The text with every entity replaced, outer ones first; ``found`` gets each entity and matched text."""
    for name, pattern in PATTERNS:
        def replaced(match: re.Match, name: str = name) -> str:
            found.append((name, match.group()))
            return f"<{name}>"
        text = pattern.sub(replaced, text)
    return text


def is_array_text(text: str) -> bool:
    if not text.lstrip(" \t\r\n").startswith("["):
        return False
    try:
        json.loads(text)
    except (ValueError, RecursionError):
        return False
    return True


def redact_json(text: str, found: list[tuple[str, str]]) -> str:
    """A JSON text with its string values redacted, also those in strings that hold the JSON text of an array."""
    def replaced(match: re.Match) -> str:
        if match.group(1) is not None:
            return match.group()
        value, before = json.loads(match.group(), strict=False), len(found)
        new = redact_json(value, found) if is_array_text(value) else redact_text(value, found)
        return match.group() if len(found) == before else json.dumps(new, ensure_ascii=False)
    return STRING.sub(replaced, text)


def may_hold_escaped(line: Column) -> Column:
    """Whether a JSON text can hold an entity: it has an entity's literal part, or escaped ASCII characters."""
    return may_hold(line) | line.contains("\\u00")


@F.pandas_udf(T.StringType())
def _redacted(lines: pd.Series) -> pd.Series:
    return lines.map(lambda line: redact_json(line, []), na_action="ignore")


def redact_line(line: Column) -> Column:
    """A JSON text with all its string values redacted."""
    return F.when(may_hold_escaped(line), _redacted(F.when(may_hold_escaped(line), line))).otherwise(line)


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("entity", T.StringType()), T.StructField("fingerprint", T.StringType())])))
def _leaks(lines: pd.Series, is_json: pd.Series) -> pd.Series:
    def of(line: str | None, parsed: bool) -> list[dict]:
        found: list[tuple[str, str]] = []
        if line is not None:
            (redact_json if parsed else redact_text)(line, found)
        return [{"entity": name, "fingerprint": hashlib.sha256(text.encode()).hexdigest()} for name, text in sorted(set(found))]
    return pd.Series([of(line, parsed) for line, parsed in zip(lines, is_json)])


def leaks_of(line: Column, is_json: Column) -> Column:
    """Entities of a line with the SHA-256 of each distinct matched text; lines that aren't JSON count as plain text."""
    return _leaks(F.when(may_hold_escaped(line), line), is_json)
