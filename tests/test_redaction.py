"""Secret and e-mail redaction. Every key and address below is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionscope.functions.redaction import ENTITIES, entity_counts, redact

# Invented credentials shaped like real ones; none of them is valid anywhere.
AWS_KEY = "AKIA" + "Q7" * 8
SAMPLES = {
    "ANTHROPIC_KEY": "sk-ant-" + "m4-Kd_9" * 6,
    "GH_PAT": "ghp_" + "t3Rw" * 9,
    "AWS_KEY": AWS_KEY,
    "GCS_HMAC": "GOOG1E" + "Z5" * 28,
    "JWT": "eyJ" + "0b3A" * 5 + ".eyJ" + "c2Vx" * 6 + "." + "u-8_" * 5,
    "EMAIL_ADDRESS": "night.shift@depot.example",
}


def run(spark, text):
    frame = spark.createDataFrame([(text,)], "t string")
    counts = entity_counts(F.col("t"))
    row = frame.select(redact(F.col("t")).alias("r"), *[c.alias(n) for n, c in counts.items()]).first()
    return row.r, {n: row[n] for n, _ in ENTITIES}


@pytest.mark.parametrize("entity", list(SAMPLES))
def test_each_entity_is_replaced(spark, entity):
    out, counts = run(spark, f"before {SAMPLES[entity]} after")
    assert out == f"before <{entity}> after"
    assert counts[entity] == 1


def test_identifiers_untouched(spark):
    plain = "retry_after(ghp_, 3) in akia/readme at 5pm"
    out, counts = run(spark, plain)
    assert out == plain and sum(counts.values()) == 0


def test_contained_match_yields_to_outer(spark):
    out, counts = run(spark, f"mail {AWS_KEY}@depot.example now")
    assert out == "mail <EMAIL_ADDRESS> now"
    assert counts["EMAIL_ADDRESS"] == 1 and counts["AWS_KEY"] == 1


def test_case_insensitive_and_counts(spark):
    text = f"a@b.io c@d.io {AWS_KEY.lower()} sk-ant-" + "x" * 30
    out, counts = run(spark, text)
    assert out == "<EMAIL_ADDRESS> <EMAIL_ADDRESS> <AWS_KEY> <ANTHROPIC_KEY>"
    assert counts["EMAIL_ADDRESS"] == 2 and counts["AWS_KEY"] == 1 and counts["ANTHROPIC_KEY"] == 1


def test_null_and_empty_stay(spark):
    frame = spark.createDataFrame([(None,), ("",)], "t string")
    assert [r.r for r in frame.select(redact(F.col("t")).alias("r")).collect()] == [None, ""]
