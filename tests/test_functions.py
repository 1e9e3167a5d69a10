"""Column helpers and driver-side parameter checks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sessionscope.functions.identity import sha16, sha16_text
from sessionscope.functions.jsontext import extract_json
from sessionscope.functions.text import slugify, truncate_marked
from sessionscope.functions.variants import parse_whole_json, spaced_json
from sessionscope.sources.transcripts import duration_seconds, owner_from_slug


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_durations():
    assert duration_seconds("7d") == 7 * 86400
    assert duration_seconds(" 12H ") == 12 * 3600
    assert duration_seconds("2w") == 14 * 86400
    assert duration_seconds("30m") == 1800
    assert duration_seconds("5") == 5 * 86400
    with pytest.raises(ValueError):
        duration_seconds("nonsense")


def test_owner_scope_fails_closed():
    assert owner_from_slug("\tTram-Depot/timetable/x ") == "tram-depot"
    with pytest.raises(ValueError):
        owner_from_slug(None)
    with pytest.raises(ValueError):
        owner_from_slug("two words/timetable")


def test_identity_hash(spark):
    # A made-up address on the reserved example domain.
    assert sha16_text(" tram.depot@lines.example") == "c174bf7e872c5df6"
    assert one(spark, sha16(F.col("v")), " tram.depot@lines.example") == "c174bf7e872c5df6"


def test_slugify(spark):
    assert one(spark, slugify(F.col("v")), "Timetable_2 / night buses: gone?") == "timetable-2---night-buses-gone"
    assert one(spark, slugify(F.col("v")), "  Ошибка_сборки!! ") == "ошибка-сборки"
    assert one(spark, slugify(F.col("v")), "!!!") == "cluster"


def test_truncate_marked(spark):
    assert one(spark, truncate_marked(F.col("v"), 3), "abcdef") == "abc ...[truncated]"
    assert one(spark, truncate_marked(F.col("v"), 6), "abcdef") == "abcdef"


def test_spaced_json_matches_python(spark):
    value = {"z": 1, "a": [1, {"b": "x, y: z", "q": "say \"hi\""}], "é": None}
    compact = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    assert one(spark, spaced_json(F.col("v")), compact) == json.dumps(value, ensure_ascii=False)
    long_value = {"content": "x" * 20000, "n": [1, 2]}
    compact = json.dumps(long_value, separators=(",", ":"))
    assert one(spark, spaced_json(F.col("v")), compact) == json.dumps(long_value)


# Answers made up for the test.
@pytest.mark.parametrize("raw, expected", [
    ('{"summary":"ok"}', '{"summary":"ok"}'),
    ('{"summary":"ok"} and some prose', '{"summary":"ok"}'),
    ('3 notes first: {"summary":"x"}', '{"summary":"x"}'),
    ('{unlike} json\n```JSON\n{"tool": {"runs": 2}}\n```', '{"tool": {"runs": 2}}'),
    ('```\nno object\n``` but {"late": true}', '{"late": true}'),
    ('so: {"brace": "}{", "quote": "\\"}"} done', '{"brace": "}{", "quote": "\\"}"}'),
    ('open {"text": "never closed }', None),
    ('plain words', None),
    ('see {"long": "' + "w" * 50000 + '"} end', '{"long": "' + "w" * 50000 + '"}'),
])
def test_lenient_json(spark, raw, expected):
    got = extract_json(spark.createDataFrame([(1, raw)], "response_id long, raw_text string")).first()
    assert (got.json, got.status) == (expected, "ok" if expected is not None else "no_json")


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' [1, 2]\n', True), ('"quoted" words first', False), ('[1] see the note', False),
    ('{"a":1}{"b":', False), ("1] [2", False), ("1, 2", False), ("", False), ('{"a":1,"a":2}', False),
])
def test_only_a_whole_text_is_json(spark, text, whole):
    frame = spark.createDataFrame([(text,)], "t string").select(parse_whole_json(F.col("t")).isNotNull())
    assert frame.first()[0] is whole


def test_lenient_json_empty(spark):
    frame = spark.createDataFrame([(1, "   ")], "response_id long, raw_text string")
    assert extract_json(frame).first().status == "empty"
