"""Content blocks: one row per object element of an event's ``message.content`` array.

Content can be a native array or a string holding the JSON text of one; both give blocks.
Non-object elements give none. ``pos`` is the 0-based index in the array, so an event's
blocks keep their written order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscope.functions.text import LINE_BREAK_CLASS
from sessionscope.functions.variants import (display_json, is_object, raw_json, vget, vkind,
                                             vstr, vtrue, vtruthy_flag)

EVENT_KEYS = ["line_id", "org", "dev", "proj", "file_name", "session_id", "event_type",
              "ts", "is_meta", "stop_reason"]


def _type_of(b: Column) -> Column:
    return F.try_variant_get(b, "$.type", "string")


def first_text_of(blocks_v: Column) -> Column:
    """``text`` of the first ``text`` block whose text is a string."""
    texts = F.filter(blocks_v, lambda b: (_type_of(b) == "text")
                     & (F.schema_of_variant(vget(b, "$.text")) == "STRING"))
    return F.try_variant_get(F.get(texts, 0), "$.text", "string")


def event_prompt(df: DataFrame) -> Column:
    """The prompt an event carries: first text block of an array (native or JSON text),
    else the string content itself, else NULL."""
    return (F.when(F.col("blocks_v").isNotNull(), first_text_of(F.col("blocks_v")))
            .otherwise(F.col("content_str")))


def has_text_block(blocks_v: Column) -> Column:
    return F.exists(blocks_v, lambda b: _type_of(b) == "text")


def has_erroring_result(blocks_v: Column) -> Column:
    """The array holds a ``tool_result`` whose ``is_error`` is truthy (true or non-empty text)."""
    return F.coalesce(
        F.exists(blocks_v, lambda b: (_type_of(b) == "tool_result") & vtruthy_flag(b, "$.is_error")),
        F.lit(False))


def error_payload(bv: Column) -> Column:
    """Payload of a tool result: string ``content``, or the first string ``text`` of a list."""
    content = vget(bv, "$.content")
    kind = vkind(content)
    items = F.try_variant_get(content, "$", "array<variant>")
    with_text = F.filter(items, lambda x: F.schema_of_variant(vget(x, "$.text")) == "STRING")
    return (F.when(kind == "STRING", F.try_variant_get(content, "$", "string"))
            .when(kind == "ARRAY", F.try_variant_get(F.get(with_text, 0), "$.text", "string")))


def error_class_of(payload: Column) -> Column:
    """First line of a payload, at most 80 code points; NULL for an empty or missing one."""
    line = F.split(payload, LINE_BREAK_CLASS, 2).getItem(0)
    return F.when(payload.isNull() | (payload == ""), F.lit(None)).otherwise(F.substring(line, 1, 80))


def explode_blocks(events: DataFrame, keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per content element with the block's fields.

    ``outer=True`` keeps one row (``pos`` NULL) for an event without an array, so event
    and block measures can be computed in one pass. ``is_block`` marks object elements.
    """
    keep = list(keep if keep is not None else EVENT_KEYS)
    pairs = F.transform("blocks_v", lambda x, i: F.struct(x.alias("bv"), F.get(F.col("blocks_raw"), i).alias("braw")))
    gen = F.posexplode_outer(pairs) if outer else F.posexplode(pairs)
    exploded = events.select(*keep, gen.alias("pos", "pair"))
    bv = F.col("pair.bv")
    braw = F.col("pair.braw")
    is_block = is_object(bv)
    block_type = F.when(is_block, _type_of(bv))
    out = exploded.select(
        *keep, "pos",
        is_block.alias("is_block"),
        block_type.alias("block_type"),
        F.when(block_type == "text", vstr(bv, "$.text")).alias("text"),
        F.when(block_type == "thinking", vstr(bv, "$.thinking")).alias("thinking"),
        F.when(block_type == "tool_use", vstr(bv, "$.name")).alias("tool_name"),
        F.when(is_block, raw_json(braw, bv, "$.input")).alias("input_json"),
        F.when(is_block, display_json(braw, bv, "$.input")).alias("input_display"),
        F.when(is_block, vtrue(bv, "$.is_error")).otherwise(F.lit(False)).alias("is_error"),
        F.when(is_block, vtruthy_flag(bv, "$.is_error")).otherwise(F.lit(False)).alias("is_error_truthy"),
        F.when(is_block, vstr(bv, "$.content")).alias("result_text"),
        F.when(is_block, display_json(braw, bv, "$.content")).alias("result_display"),
        F.when(block_type == "tool_result", error_payload(bv)).alias("error_payload"),
    )
    return out


def block_table(events: DataFrame) -> DataFrame:
    """The public block table: line_id, pos, block_type and the main fields of each block."""
    return (explode_blocks(events, keep=["line_id"]).where(F.col("is_block"))
            .select(F.col("line_id"), F.col("pos").cast("int").alias("pos"), "block_type", "text",
                    "thinking", "tool_name", "input_json", "is_error", "result_text"))


def error_classes(events: DataFrame) -> DataFrame:
    """One row per erroring tool result of a user event (``is_error`` JSON true)."""
    blocks = explode_blocks(events, keep=["line_id", "session_id", "event_type"])
    return (blocks.where((F.col("event_type") == "user") & (F.col("block_type") == "tool_result")
                         & F.col("is_error"))
            .select("line_id", F.col("pos").cast("int").alias("pos"), "session_id",
                    error_class_of(F.col("error_payload")).alias("error_class")))


def fingerprint_of(input_json: Column) -> Column:
    """12 hex digits of SHA-256 over the first 300 characters of the input's JSON text."""
    return F.substring(F.sha2(F.substring(F.coalesce(input_json, F.lit("null")), 1, 300), 256), 1, 12)


def action_fingerprints(events: DataFrame) -> DataFrame:
    """One row per ``tool_use`` block of an assistant event: tool name and input fingerprint."""
    blocks = explode_blocks(events, keep=["line_id", "session_id", "event_type"])
    return (blocks.where((F.col("event_type") == "assistant") & (F.col("block_type") == "tool_use"))
            .select("line_id", F.col("pos").cast("int").alias("pos"), "session_id",
                    F.coalesce(F.col("tool_name"), F.lit("")).alias("tool"),
                    fingerprint_of(F.col("input_json")).alias("fingerprint")))
