"""Fleet reports over all tenants: daily activity, tool popularity, error classes, outcomes,
and approximate counts that stay cheap at fleet scale.

Every report is a grouped aggregate with map-side partial aggregation, so a tenant that
holds most of the lines adds partial rows per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionscope.operators import blocks as blk
from sessionscope.operators import sessions as ops
from sessionscope.operators import usage
from sessionscope.plans.common import transcript_lines
from sessionscope.sources.transcripts import events


def daily_tenant_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and UTC day: events, sessions, tool calls, errors and output tokens."""
    ev = events(transcript_lines(spark, folder)).where(F.col("ts").isNotNull())
    rows = blk.explode_blocks(ev, keep=["org", "session_id", "ts", "line_id", "event_type", "output_tokens"],
                              outer=True)
    ev_row = F.col("pos").isNull() | (F.col("pos") == 0)
    assistant = F.col("event_type") == "assistant"
    user = F.col("event_type") == "user"
    return rows.groupBy("org", usage.utc_day("ts").alias("day")).agg(
        F.count_if(ev_row).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(assistant & (F.col("block_type") == "tool_use")).alias("tool_calls"),
        F.count_if(user & (F.col("block_type") == "tool_result") & F.col("is_error")).alias("errors"),
        F.coalesce(F.sum(F.when(assistant & ev_row, F.col("output_tokens"))), F.lit(0)).alias("output_tokens"),
    )


def tool_usage_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and tool: calls, distinct sessions and distinct developers."""
    ev = events(transcript_lines(spark, folder))
    blocks = blk.explode_blocks(ev, keep=["org", "dev", "session_id", "event_type"])
    uses = blocks.where((F.col("event_type") == "assistant") & (F.col("block_type") == "tool_use"))
    return uses.groupBy("org", F.coalesce("tool_name", F.lit("?")).alias("tool")).agg(
        F.count("*").alias("calls"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("dev").alias("devs"))


def token_usage_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, UTC day and model: messages and their fresh, cached and output tokens."""
    return usage.token_ledger(events(transcript_lines(spark, folder)))


def tool_call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and tool: how many calls fail or stay unanswered, and how long they take."""
    return usage.tool_outcomes(events(transcript_lines(spark, folder)))


def failing_tool_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, which three tool calls in a row most often end in an error."""
    return usage.failing_paths(events(transcript_lines(spark, folder)))


def error_class_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, error classes by hits with the sessions that hit each, ranked."""
    ev = events(transcript_lines(spark, folder))
    blocks = blk.explode_blocks(ev, keep=["org", "session_id", "event_type"])
    errs = blocks.where((F.col("event_type") == "user") & (F.col("block_type") == "tool_result")
                        & F.col("is_error")).select("org", "session_id",
                                                    blk.error_class_of(F.col("error_payload")).alias("error_class"))
    counts = errs.where(F.col("error_class").isNotNull()).groupBy("org", "error_class").agg(
        F.count("*").alias("hits"), F.count_distinct("session_id").alias("sessions"))
    w = Window.partitionBy("org").orderBy(F.col("hits").desc(), F.col("error_class").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def outcome_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, sessions per outcome label and their share of the tenant's sessions."""
    prof = ops.session_profile(events(transcript_lines(spark, folder)))
    counts = prof.groupBy("org", "outcome").agg(F.count("*").alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy("org"))
    return counts.select("org", "outcome", "sessions", (F.col("sessions") / total).alias("share"))


def approx_daily_sessions(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per tenant and day, HyperLogLog++ estimates of distinct sessions and developers.

    Sketches merge map-side, so the shuffle carries one small register array per tenant
    and day per partition whatever the number of sessions.
    """
    ev = events(transcript_lines(spark, folder)).where(F.col("ts").isNotNull())
    return ev.groupBy("org", usage.utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("session_id", rsd).alias("sessions"),
        F.approx_count_distinct("dev", rsd).alias("devs"))


def approx_session_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per tenant, exact session count and approximate p50, p90, p99 of events per session."""
    ev = events(transcript_lines(spark, folder)).where(F.col("session_id").isNotNull())
    lengths = ev.groupBy("session_id").agg(F.count("*").alias("events"), F.min("org").alias("org"))
    q = F.percentile_approx("events", [0.5, 0.9, 0.99], accuracy)
    per_org = lengths.groupBy("org").agg(F.count("*").alias("sessions"), q.alias("q"))
    return per_org.select("org", "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                          F.col("q")[2].alias("p99"))
