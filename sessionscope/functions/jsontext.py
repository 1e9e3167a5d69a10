"""Lenient extraction of a JSON object from free-text model answers, as column expressions.

Most answers are bare JSON. In the others the object stands behind a code fence or in prose;
its text is cut into string literals, braces and what lies between, and the pieces are added
up until the braces are even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscope.functions.text import strip_ws
from sessionscope.functions.variants import parse_whole_json

#: What follows an opening code fence: three backticks, an optional json tag, white space.
AFTER_FENCE = r"(?is)```(?:json)?\s*(.*)"
#: A string literal (to the end of the text if it never closes), an escaped character, a brace, or plain text.
PIECES = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?$)|\\.|[{}]|[^"{}\\]++|\\'


def balanced_object(text: Column) -> Column:
    """From the first opening brace to the one that closes it; NULL if none does."""
    tail = F.regexp_extract(text, r"(?s)\{.*", 0)
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"), F.lit(False).alias("closed"))

    def add(seen: Column, piece: Column) -> Column:
        depth = seen["depth"] + F.when(piece == "{", 1).when(piece == "}", -1).otherwise(0)
        longer = F.struct(depth.alias("depth"), (seen["length"] + F.length(piece)).alias("length"),
                          (depth == 0).alias("closed"))
        return F.when(seen["closed"], seen).otherwise(longer)

    end = F.aggregate(F.regexp_extract_all(tail, F.lit(PIECES), F.lit(0)), start, add)
    return F.when(end["closed"], F.substring(tail, F.lit(1), end["length"]))


def extract_json(df: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Add ``json`` (extracted text or NULL) and ``status`` (ok, empty, no_json).

    A text that is one JSON value stays whole. Otherwise the object after the first code
    fence counts, else the first one anywhere.
    """
    text = strip_ws(F.col(text_col))
    fenced = F.when(text.contains("```"), balanced_object(F.regexp_extract(text, AFTER_FENCE, 1)))
    found = F.when(parse_whole_json(text).isNotNull(), text).otherwise(F.coalesce(fenced, balanced_object(text)))
    status = F.when(text == "", "empty").when(F.col("json").isNotNull(), "ok").otherwise("no_json")
    return df.withColumn("json", found).withColumn("status", status)


def json_object(json_text: Column) -> Column:
    """The extracted text as a VARIANT when it is a JSON object, else NULL."""
    parsed = parse_whole_json(json_text)
    return F.when(F.try_variant_get(parsed, "$", "struct<k:variant>").isNotNull(), parsed)
