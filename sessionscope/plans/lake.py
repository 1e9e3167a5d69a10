"""Lake jobs: ingest, scoped scans, per-line and per-block tables, file inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscope.functions.deep_redaction import leaks_of, redact_line
from sessionscope.functions.identity import sha16
from sessionscope.functions.redaction import ENTITIES, entity_counts, redact
from sessionscope.functions.text import strip_ws
from sessionscope.operators import blocks as blk
from sessionscope.plans.common import lake_as_of, transcript_lines
from sessionscope.session import run_folder
from sessionscope.sources.transcripts import (OWNER_PATTERN, event_table, events, in_window, ingest_bronze,
                                              parse_lines, tenant_lines)
from sessionscope.tables import read_or_empty

FILE_KEY = ["org", "dev", "proj", "file_name"]


def lake_ingest_bronze(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed event table and the quarantine in one pass, then read the event
    table back.

    ``target`` defaults to a fresh folder below the session's checkpoint root. The counts
    of events and malformed lines are kept on the returned frame's ``ingest_counts``
    attribute.
    """
    target = target or run_folder(spark, "bronze")
    counts = ingest_bronze(transcript_lines(spark, folder), target)
    table = event_table(spark, target)
    table.ingest_counts = counts
    return table


def tenant_scoped_scan(spark: SparkSession, folder: str, repo_slug: str | None = None) -> DataFrame:
    """Lines of exactly one tenant; a missing or malformed owner fails before reading."""
    lines = transcript_lines(spark, folder)
    if repo_slug is None:
        repo_slug = _readable_default_owner(lines)
    return tenant_lines(lines, repo_slug).select("line_id", "org")


def _readable_default_owner(lines: DataFrame) -> str:
    """The largest tenant whose stored org is already a valid lower-case owner."""
    row = (lines.where(F.col("org").rlike(OWNER_PATTERN)).groupBy("org").count()
           .orderBy(F.col("count").desc(), F.col("org")).first())
    if row is None:
        raise ValueError("no readable tenant in the lake")
    return row["org"]


def owner_scope_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored org with its normalised owner and whether it is valid and readable."""
    lines = transcript_lines(spark, folder)
    per_org = lines.groupBy("org").agg(F.count("*").alias("lines"))
    owner = F.lower(strip_ws(F.col("org")))
    valid = F.coalesce(owner.rlike(OWNER_PATTERN), F.lit(False))
    return per_org.select(
        "org", owner.alias("owner"), valid.alias("valid"),
        (valid & (F.col("org") == owner)).alias("readable"), "lines")


def window_cutoff_scan(spark: SparkSession, folder: str, since: str = "7d",
                       as_of: str | None = None) -> DataFrame:
    """Events at or after ``as_of - since``; the duration text is validated first."""
    lines = transcript_lines(spark, folder)
    as_of = as_of or lake_as_of(lines)
    keep = in_window(as_of, since)
    return events(lines).where(keep).select("line_id", "session_id", "ts")


def content_block_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per content block of every event."""
    return blk.block_table(events(transcript_lines(spark, folder)))


def error_class_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Short error class of every erroring tool result."""
    return blk.error_classes(events(transcript_lines(spark, folder)))


def event_input_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Input tokens (fresh + cache creation + cache read) and output tokens per assistant event."""
    ev = events(transcript_lines(spark, folder))
    return ev.where(F.col("event_type") == "assistant").select(
        "line_id", "session_id", "input_tokens", "output_tokens")


def action_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Tool name and input fingerprint of every tool call."""
    return blk.action_fingerprints(events(transcript_lines(spark, folder)))


def identity_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Stable project id of every distinct working directory seen in events."""
    ev = events(transcript_lines(spark, folder)).where(F.col("cwd").isNotNull())
    return ev.select("cwd").distinct().select("cwd", sha16(F.col("cwd")).alias("proj_hash"))


def redact_block_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every text, thinking and tool-result text of the transcripts with secrets replaced."""
    blocks = blk.explode_blocks(events(transcript_lines(spark, folder)), keep=["line_id"])
    value = F.coalesce("text", "thinking", "result_text")
    rows = blocks.where(F.col("is_block") & value.isNotNull()).select(
        "line_id", F.col("pos").cast("int").alias("pos"), value.alias("value"))
    redacted = redact(F.col("value"))
    return rows.select("line_id", "pos", redacted.alias("redacted"),
                       (redacted != F.col("value")).alias("changed"))


EXPORT_SCHEMA = ("line_id bigint, org string, dev string, proj string, file_name string, line_no bigint, "
                 "line string, changed boolean")


def redacted_lake_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a copy of all events without secrets and e-mail addresses; return the copy.

    ``<target>/kind=event`` holds the copy by tenant and may be shared. Lines that don't parse lie beside
    it in ``kind=malformed`` as they are, since a cut secret may escape the patterns: keep those.
    ``target`` is by default a fresh folder below the checkpoint root.
    """
    target = target or run_folder(spark, "redacted-lake")
    parsed = parse_lines(transcript_lines(spark, folder)).select(*FILE_KEY, "line_id", "line_no", "line", "is_event")
    lines = parsed.withColumn("redacted", F.when(F.col("is_event"), redact_line(F.when(F.col("is_event"), F.col("line")))).otherwise(F.col("line")))
    lines.select("line_id", "dev", "proj", "file_name", "line_no", F.col("redacted").alias("line"), (F.col("redacted") != F.col("line")).alias("changed"),
                 F.when(F.col("is_event"), "event").otherwise("malformed").alias("kind"), "org").write.partitionBy("kind", "org").parquet(target)
    return read_or_empty(spark, f"{target}/kind=event", EXPORT_SCHEMA)


def leaked_secret_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct secret and e-mail address in the transcripts by its fingerprint, with its spread."""
    lines = parse_lines(transcript_lines(spark, folder))
    found = lines.select("line_id", "session_id", "dev", "org", "ts", F.explode(leaks_of(F.col("line"), F.col("is_event"))).alias("leak"))
    return found.groupBy("leak.entity", "leak.fingerprint").agg(
        F.count_distinct("line_id").alias("lines"), F.count_distinct("session_id").alias("sessions"), F.count_distinct("dev").alias("devs"),
        F.count_distinct("org").alias("orgs"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def transcript_secret_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Secret and e-mail matches per tenant and entity over all raw lines."""
    lines = transcript_lines(spark, folder)
    counts = entity_counts(F.col("line"))
    per_line = lines.select("org", *[c.alias(n) for n, c in counts.items()])
    aggs = []
    for name, _ in ENTITIES:
        aggs.append(F.sum(name).alias(f"{name}__matches"))
        aggs.append(F.count_if(F.col(name) > 0).alias(f"{name}__lines"))
    per_org = per_line.groupBy("org").agg(*aggs)
    stacked = per_org.select("org", F.explode(F.array(*[
        F.struct(F.lit(name).alias("entity"), F.col(f"{name}__matches").alias("matches"),
                 F.col(f"{name}__lines").alias("lines")) for name, _ in ENTITIES])).alias("e"))
    return stacked.select("org", "e.entity", "e.matches", "e.lines").where(F.col("matches") > 0)


def late_file_report(spark: SparkSession, folder: str, min_lag_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``min_lag_hours`` after their last event."""
    ev = events(transcript_lines(spark, folder))
    files = ev.groupBy(*FILE_KEY).agg(F.max("ts").alias("last_event"), F.max("file_modified").alias("landed"))
    lag = (F.unix_micros("landed") - F.unix_micros("last_event")) / F.lit(3_600_000_000.0)
    return (files.where(F.col("last_event").isNotNull())
            .select(*FILE_KEY, "last_event", "landed", lag.alias("lag_hours"))
            .where(F.col("lag_hours") > min_lag_hours))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files with repeated line texts or malformed lines.

    Repeats are counted on the SHA-256 digest of each line, so the distinct count ships
    32 bytes per line instead of the line text.
    """
    parsed = parse_lines(transcript_lines(spark, folder))
    per_text = parsed.groupBy(*FILE_KEY, F.sha2(F.col("line"), 256).alias("digest")).agg(
        F.count("*").alias("n"), F.count_if(~F.col("is_event")).alias("bad"))
    per_file = per_text.groupBy(*FILE_KEY).agg(
        F.sum("n").alias("lines"), (F.sum("n") - F.count("*")).alias("repeated"),
        F.sum("bad").alias("malformed"))
    return per_file.where((F.col("repeated") > 0) | (F.col("malformed") > 0))


def shipped_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files, tenants, projects, lines and latest landing per developer.

    Lines are first reduced to files (one row per file), and only then counted per
    developer, so a developer holding a large share of lines adds one row per file.
    """
    lines = transcript_lines(spark, folder)
    files = lines.groupBy(*FILE_KEY).agg(F.count("*").alias("lines"), F.max("file_modified").alias("landed"))
    return files.groupBy("dev").agg(
        F.count("*").alias("files"), F.count_distinct("org").alias("orgs"),
        F.count_distinct("proj").alias("projects"), F.sum("lines").alias("lines"),
        F.max("landed").alias("last_landed"))
