"""The transcript lake: JSONL lines in, typed events out.

One input row is one line of a transcript file ``org=<org>/dev=<dev>/proj=<proj>/<file>``
with the raw JSON text in ``line``. A line is an *event* when it parses as a JSON object;
anything else (empty, truncated, an array) is *malformed* and goes to a quarantine so that
events plus quarantine hold every line exactly once.

Each line is parsed once into a VARIANT. Typed fields are read from it with explicit type
checks (a numeric ``sessionId`` is not a session, the string ``"true"`` is not a boolean);
texts that must keep key order are taken from the raw JSON.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sessionscope.functions.variants import parse_whole_json, vbigint, vget, vkind, vstr, vtrue
from sessionscope.tables import read_or_empty

LINE_COLUMNS = ["line_id", "org", "dev", "proj", "file_name", "line_no", "file_modified", "line"]

_TIME_WITH_ZONE = r"T.*([Zz]|[+-]\d{2}(:?\d{2})?)$"
_JSON_OBJECT_START = r"^[ \t\r\n]*\{"
_JSON_ARRAY_START = r"^[ \t\r\n]*\["


def _timestamp_of(v: Column) -> Column:
    """ISO-8601 text (``Z`` or an offset) at ``$.timestamp`` as a UTC timestamp, else NULL."""
    text = vstr(v, "$.timestamp")
    return F.when(text.rlike(_TIME_WITH_ZONE), F.try_to_timestamp(text))


def parse_heads(lines: DataFrame) -> DataFrame:
    """Every input line with its parse, without its content: ``is_event`` marks lines that are JSON objects.

    Added columns: ``v`` (VARIANT of the line), ``is_event``, ``session_id``,
    ``event_type``, ``ts``, ``is_meta`` and ``stop_reason``.
    """
    # The parse sits in a one-element generator: filters on its result cannot be pushed
    # below it, so each line is parsed exactly once however many fields read it.
    parsed = lines.select(*lines.columns, F.explode(F.array(parse_whole_json(F.col("line")))).alias("v"))
    v = F.col("v")
    return parsed.select(
        *parsed.columns,
        (v.isNotNull() & F.col("line").rlike(_JSON_OBJECT_START)).alias("is_event"),
        vstr(v, "$.sessionId").alias("session_id"),
        F.try_variant_get(v, "$.type", "string").alias("event_type"),
        _timestamp_of(v).alias("ts"),
        vtrue(v, "$.isMeta").alias("is_meta"),
        F.try_variant_get(v, "$.message.stop_reason", "string").alias("stop_reason"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parse and its content.

    Adds to the columns of ``parse_heads``: ``cwd``, token counts,
    ``content_str`` (string content), ``blocks_v`` and ``blocks_raw`` (the content array
    as VARIANT elements and as raw JSON texts, for native arrays and for strings holding
    the JSON text of an array).
    """
    parsed, v = parse_heads(lines), F.col("v")
    content_v = vget(v, "$.message.content")
    content_kind = vkind(content_v)
    content_str = F.when(content_kind == "STRING", F.try_variant_get(content_v, "$", "string"))
    parsed = parsed.select(
        *parsed.columns,
        vstr(v, "$.cwd").alias("cwd"),
        F.coalesce(vbigint(v, "$.message.usage.input_tokens"), F.lit(0)).alias("usage_input"),
        F.coalesce(vbigint(v, "$.message.usage.cache_creation_input_tokens"), F.lit(0)).alias("usage_cache_creation"),
        F.coalesce(vbigint(v, "$.message.usage.cache_read_input_tokens"), F.lit(0)).alias("usage_cache_read"),
        F.coalesce(vbigint(v, "$.message.usage.output_tokens"), F.lit(0)).alias("output_tokens"),
        (content_kind == "ARRAY").alias("_native_array"),
        content_str.alias("content_str"),
    )
    parsed = parsed.select(*parsed.columns,
                           F.explode(F.array(parse_whole_json(F.col("content_str")))).alias("_text_v"))
    text_array_v = F.col("_text_v")
    is_text_array = (F.col("content_str").rlike(_JSON_ARRAY_START)
                     & F.try_variant_get(text_array_v, "$", "array<variant>").isNotNull())
    blocks_v = (F.when(F.col("_native_array"), F.try_variant_get(content_v, "$", "array<variant>"))
                .when(is_text_array, F.try_variant_get(text_array_v, "$", "array<variant>")))
    blocks_raw = (F.when(F.col("_native_array"),
                         F.from_json(F.get_json_object("line", "$.message.content"), "array<string>"))
                  .when(is_text_array, F.from_json(F.col("content_str"), "array<string>")))
    return (parsed
            .withColumn("input_tokens",
                        F.col("usage_input") + F.col("usage_cache_creation") + F.col("usage_cache_read"))
            .withColumn("blocks_v", blocks_v)
            .withColumn("blocks_raw", blocks_raw)
            .drop("_native_array", "_text_v", "usage_input", "usage_cache_creation", "usage_cache_read"))


def events(lines: DataFrame) -> DataFrame:
    """Lines that parse as a JSON object, with their typed fields."""
    return parse_lines(lines).where(F.col("is_event"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines (not a JSON object), with their id, file and raw text."""
    return (parse_lines(lines).where(~F.col("is_event"))
            .select("line_id", "org", "dev", "proj", "file_name", "line_no", "line"))


def message_json(df: DataFrame) -> Column:
    """``message`` re-serialised as compact JSON text in stored key order (NULL if absent)."""
    sub = vget(F.col("v"), "$.message")
    kind = vkind(sub)
    return (F.when(sub.isNull(), F.lit(None))
            .when(kind.isin("OBJECT", "ARRAY"), F.get_json_object("line", "$.message"))
            .otherwise(F.to_json(sub)))


def bronze_events(lines: DataFrame) -> DataFrame:
    """The typed event table: one row per line that is a JSON object."""
    parsed = events(lines)
    return parsed.select(
        "line_id", "org", "dev", "proj", "session_id", "event_type", "ts", "is_meta",
        "stop_reason", message_json(parsed).alias("message_json"))


EVENT_SCHEMA = ("line_id bigint, org string, dev string, proj string, session_id string, event_type string, "
                "ts timestamp, is_meta boolean, stop_reason string, message_json string")
QUARANTINE_SCHEMA = ("line_id bigint, org string, dev string, proj string, file_name string, "
                     "line_no bigint, line string")


def ingest_bronze(lines: DataFrame, target: str, mode: str = "overwrite") -> dict:
    """Write the typed event table and the quarantine of malformed lines in one pass.

    One write, partitioned by ``kind`` (``event`` or ``malformed``) and ``org``, so each
    line is parsed once and a tenant read touches one directory. Events are read from
    ``<target>/kind=event`` and malformed lines from ``<target>/kind=malformed`` (see
    ``event_table`` and ``quarantine_table``). Returns the counts of both, observed while
    writing, and the two folders.
    """
    parsed = parse_lines(lines)
    event = F.col("is_event")
    only_event = ["session_id", "event_type", "ts", "is_meta", "stop_reason"]
    columns = [F.col(c) for c in ["line_id", "org", "dev", "proj"]]
    columns += [F.when(event, F.col(c)).alias(c) for c in only_event]
    columns.append(F.when(event, message_json(parsed)).alias("message_json"))
    columns += [F.when(~event, F.col(c)).alias(c) for c in ["file_name", "line_no", "line"]]
    columns.append(F.when(event, F.lit("event")).otherwise(F.lit("malformed")).alias("kind"))
    seen = Observation("ingest")
    out = parsed.select(*columns).observe(
        seen, F.count_if(F.col("kind") == "event").alias("events"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"))
    out.write.mode(mode).partitionBy("kind", "org").parquet(target)
    counts = seen.get
    return {"events": int(counts["events"]), "malformed": int(counts["malformed"]),
            "events_path": f"{target}/kind=event", "quarantine_path": f"{target}/kind=malformed"}


def event_table(spark, target: str) -> DataFrame:
    """The typed event table written by ``ingest_bronze`` below ``target``; tenant names stay text."""
    return read_or_empty(spark, f"{target}/kind=event", EVENT_SCHEMA)


def quarantine_table(spark, target: str) -> DataFrame:
    """The malformed lines written by ``ingest_bronze`` below ``target``."""
    return read_or_empty(spark, f"{target}/kind=malformed", QUARANTINE_SCHEMA)


OWNER_PATTERN = r"^[a-z0-9][a-z0-9-]{0,38}$"


def owner_from_slug(slug: str | None) -> str:
    """Owner of a repo slug ``owner/name`` (or ``owner``): stripped and lower-cased.

    Fails closed: a missing or malformed owner raises ``ValueError``.
    """
    if slug is None:
        raise ValueError("no owner given: refusing to read without a tenant scope")
    owner = slug.split("/", 1)[0].strip().lower()
    if not re.fullmatch(OWNER_PATTERN, owner):
        raise ValueError(f"malformed owner {owner!r}: refusing to read")
    return owner


def normalised_owner(org: Column) -> Column:
    """Column form of the owner rule: text before ``/``, stripped, lower-cased."""
    return F.lower(F.trim(F.split_part(org, F.lit("/"), F.lit(1))))


def tenant_lines(lines: DataFrame, repo_slug: str | None) -> DataFrame:
    """Lines of exactly one tenant, the owner of ``repo_slug``; the org must match exactly.

    On a lake laid out as ``org=<org>/`` directories this filter prunes every other
    tenant's directory at planning time.
    """
    owner = owner_from_slug(repo_slug)
    return lines.where(F.col("org") == F.lit(owner))


_DURATION = re.compile(r"^(\d+)\s*([dhmw]?)$")
_UNIT_SECONDS = {"": 86400, "d": 86400, "h": 3600, "m": 60, "w": 7 * 86400}


def duration_seconds(since: str) -> int:
    """Length of a duration text like ``7d``, ``12h``, ``30m`` or ``2w`` in seconds.

    The text is stripped and lower-cased; a bare number means days. Anything else
    raises ``ValueError``.
    """
    m = _DURATION.match(since.strip().lower())
    if not m:
        raise ValueError(f"unparsable duration {since!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)]


def parse_as_of(as_of: str) -> datetime:
    """An ISO-8601 instant; a text without offset is read as UTC."""
    moment = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def cutoff_column(as_of: str, since: str) -> Column:
    """``as_of - since`` as a timestamp literal."""
    return F.lit(parse_as_of(as_of) - timedelta(seconds=duration_seconds(since)))


def in_window(as_of: str, since: str, ts: str = "ts") -> Column:
    """Event time at or after ``as_of - since``; NULL times fall outside."""
    return F.col(ts) >= cutoff_column(as_of, since)
