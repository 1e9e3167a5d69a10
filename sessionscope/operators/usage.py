"""What sessions cost and how their tool calls end: token ledger and tool outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.functions.variants import vbigint, vstr, vtrue
from sessionscope.operators.sessions import order_key

#: Ledger columns and the usage fields they add up.
USAGE_FIELDS = {"input_tokens": "input_tokens", "cache_creation_tokens": "cache_creation_input_tokens",
                "cache_read_tokens": "cache_read_input_tokens", "output_tokens": "output_tokens"}


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def token_ledger(events: DataFrame) -> DataFrame:
    """Tokens per tenant, UTC day and model.

    A message whose line was written again under the same uuid counts once, as first written;
    messages without a uuid all count.
    """
    v = F.col("v")
    messages = events.where("event_type = 'assistant'").select(
        "org", "line_id", vstr(v, "$.uuid").alias("uuid"), F.struct(
            utc_day("ts").alias("day"),
            F.coalesce(vstr(v, "$.message.model"), F.lit("?")).alias("model"),
            *(F.coalesce(vbigint(v, f"$.message.usage.{field}"), F.lit(0)).alias(name)
              for name, field in USAGE_FIELDS.items())).alias("message"))
    alone = F.when(F.col("uuid").isNull(), F.col("line_id")).alias("alone")
    once = messages.groupBy("org", "uuid", alone).agg(F.min_by("message", "line_id").alias("m")).select("org", "m.*")
    ledger = once.groupBy("org", "day", "model").agg(
        F.count("*").alias("messages"), *(F.sum(name).alias(name) for name in USAGE_FIELDS))
    read = F.col("input_tokens") + F.col("cache_creation_tokens") + F.col("cache_read_tokens")
    return ledger.withColumn("cached_share", F.when(read != 0, F.col("cache_read_tokens") / read))


def tool_calls(events: DataFrame) -> DataFrame:
    """Tool calls with their results: (session_id, id, ord, call, result), each a struct of org, time, tool and failure.

    A call is an id within a session; the first use and the first result of it stand for lines
    that were written again.
    """
    block, event_type = F.col("block"), F.col("event_type")
    kind = F.try_variant_get(block, "$.type", "string")
    is_call = (event_type == "assistant") & (kind == "tool_use")
    is_result = (event_type == "user") & (kind == "tool_result")
    blocks = events.where("session_id is not null").select(
        "session_id", "org", "line_id", "ts", "event_type", F.posexplode("blocks_v").alias("pos", "block"))
    parts = blocks.where(is_call | is_result).select(
        "session_id", F.when(is_call, vstr(block, "$.id")).otherwise(vstr(block, "$.tool_use_id")).alias("id"),
        is_call.alias("is_call"), order_key().alias("ord"),
        F.struct("org", F.unix_micros("ts").alias("at"), F.coalesce(vstr(block, "$.name"), F.lit("?")).alias("tool"),
                 vtrue(block, "$.is_error").alias("failed")).alias("part")).where("id is not null")
    call_ord = F.when(F.col("is_call"), F.col("ord"))
    return parts.groupBy("session_id", "id").agg(
        F.min(call_ord).alias("ord"), F.min_by("part", call_ord).alias("call"),
        F.min_by("part", F.when(~F.col("is_call"), F.col("ord"))).alias("result")).where("call is not null")


def tool_outcomes(events: DataFrame) -> DataFrame:
    """Per tenant and tool: calls, answered and failed ones, and the median wait for a result.

    Waits are counted before they meet, so a tool that most calls use brings one row per distinct wait
    to its group.
    """
    waits = tool_calls(events).groupBy(F.col("call.org").alias("org"), F.col("call.tool").alias("tool"),
                          (F.col("result.at") - F.col("call.at")).alias("wait")).agg(
        F.count("*").alias("calls"), F.count("result").alias("answered"), F.count_if(F.col("result.failed")).alias("failed"))
    return waits.groupBy("org", "tool").agg(
        F.sum("calls").alias("calls"), F.sum("answered").alias("answered"), F.sum("failed").alias("failed"),
        (F.percentile("wait", F.lit(0.5), F.col("calls")) / 1_000_000).alias("median_wait_s"))


def failing_paths(events: DataFrame) -> DataFrame:
    """Per tenant, sequences of three consecutive tool calls of a session and how often the third fails.

    ``lift`` compares a path's share of failures with that of all the tenant's paths.
    """
    before = Window.partitionBy("session_id").orderBy("ord")
    calls = tool_calls(events).select("session_id", "ord", F.col("call.org").alias("org"), F.col("call.tool").alias("tool_3"),
                                      F.coalesce("result.failed", F.lit(False)).alias("fails"))
    paths = calls.select("*", F.lag("tool_3", 2).over(before).alias("tool_1"), F.lag("tool_3").over(before).alias("tool_2")).where("tool_1 is not null")
    per_path = paths.groupBy("org", "tool_1", "tool_2", "tool_3").agg(
        F.count("*").alias("paths"), F.count_distinct("session_id").alias("sessions"), F.count_if("fails").alias("failed"))
    totals = per_path.groupBy("org").agg((F.sum("failed") / F.sum("paths")).alias("usual"))
    share = F.col("failed") / F.col("paths")
    return per_path.join(totals, "org").select(
        "org", "tool_1", "tool_2", "tool_3", "paths", "sessions", "failed", share.alias("fail_share"),
        F.when(F.col("usual") > 0, share / F.col("usual")).alias("lift"))
