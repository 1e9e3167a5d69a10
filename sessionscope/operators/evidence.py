"""Checks whether the quotes that findings rest on stand in the transcripts.

Each distinct quote is searched in every string of every message with an Aho-Corasick automaton, so a
line is read once for a whole block of quotes. Blocks are bounded by their characters; an executor holds
the automaton of one block, whatever the number of findings.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscope.functions.deep_redaction import is_array_text
from sessionscope.session import materialise, run_folder
from sessionscope.tables import read_or_empty

#: Unicode white space, for both Java's and Python's regular expressions.
WHITE_SPACE = r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"
#: Characters of the quotes that are searched together; their automaton takes about 50 times as many bytes.
BLOCK_CHARACTERS = 2_000_000
HITS = "quote string, session_id string, line_id long"


def spaced_once(text: Column) -> Column:
    """The text with one blank for each run of white space, and none at its edges."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE, " "))


def strings_in(value: object) -> Iterator[str]:
    """Every string value at any depth; the JSON text of an array stands for the strings in it."""
    waiting = [value]
    while waiting:
        value = waiting.pop()
        if isinstance(value, dict):
            waiting.extend(value.values())
        elif isinstance(value, list):
            waiting.extend(value)
        elif isinstance(value, str):
            if is_array_text(value):
                waiting.append(json.loads(value))
            else:
                yield value


def lines_with(quotes: list[str], events: DataFrame) -> DataFrame:
    """(quote, session_id, line_id) for every event line whose message content holds one of the quotes."""
    sent = events.sparkSession.sparkContext.broadcast(quotes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, spaces = ahocorasick.Automaton(), re.compile(WHITE_SPACE)
        for quote in sent.value:
            automaton.add_word(quote, quote)
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for line, session, number in zip(*(batch[name].to_pylist() for name in ("line", "session_id", "line_id"))):
                message = json.loads(line, strict=False).get("message")
                content = message.get("content") if isinstance(message, dict) else None
                found = {quote for text in strings_in(content) for _, quote in automaton.iter(spaces.sub(" ", text))}
                rows += [(quote, session, number) for quote in found]
            held = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(held[0], pa.string()), pa.array(held[1], pa.string()), pa.array(held[2], pa.int64())],
                                             ["quote", "session_id", "line_id"])

    return events.select("line", "session_id", "line_id").mapInArrow(search, HITS)


def check_evidence(findings: DataFrame, events: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """(response_id, position, quote_no, pattern_id, sessions, lines, found) for every quote of every finding.

    A quote is found where it is part of a string, case included, with any run of white space
    equal to one blank. An empty quote is never found. Lines outside any session count as lines only.
    """
    quotes = materialise(findings.select("response_id", "position", "pattern_id", F.posexplode("evidence_quotes").alias("quote_no", "quote"))
                         .withColumn("quote", spaced_once(F.col("quote"))))
    distinct = quotes.where("quote != ''").select("quote").distinct()
    blocks = ceil((distinct.agg(F.sum(F.length("quote"))).first()[0] or 0) / block_characters)
    folder = run_folder(events.sparkSession, "evidence")
    for block in range(blocks):
        own = [row.quote for row in distinct.where(F.pmod(F.xxhash64("quote"), F.lit(blocks)) == block).collect()]
        if own:
            lines_with(own, events).write.mode("append").parquet(folder)
    places = read_or_empty(events.sparkSession, folder, HITS).groupBy("quote").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("line_id").alias("lines"))
    return quotes.join(places, "quote", "left").select(
        "response_id", "position", F.col("quote_no").cast("int").alias("quote_no"), "pattern_id",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("sessions", "lines")), F.col("lines").isNotNull().alias("found"))
