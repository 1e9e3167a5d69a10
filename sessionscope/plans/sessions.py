"""Session jobs: metrics, prompts, tools, loops, outcomes and rankings of the lake's sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionscope.operators import sessions as ops
from sessionscope.operators.answers import parse_summaries
from sessionscope.operators.clustering import clustering_enabled
from sessionscope.operators.followup import work_followup
from sessionscope.operators.turns import turn_openings
from sessionscope.plans.common import lake_as_of, largest_tenant, newest, transcript_lines
from sessionscope.session import materialise, run_folder
from sessionscope.sources.transcripts import events, in_window
from sessionscope.tables import read_table, spread_scan


def session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Tool calls, diversity, errors, error classes, tokens and time span per session."""
    return ops.session_metrics(events(transcript_lines(spark, folder)))


def session_long_tail_split(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, turns and outcome of every session of the lake of very long sessions.

    Both parts are worked out in pieces of a session, so that no task holds a whole one.
    """
    ev = events(spread_scan(read_table(spark, folder, "long_session_lines")))
    turns = turn_openings(ev).groupBy("session_id").agg(F.count_if("starts").alias("turns"))
    return ops.session_profile(ev).join(turns, "session_id").select(
        "session_id", "events", "tool_calls", "errors", "error_classes", "output_tokens", "retry_loops", "turns",
        "outcome", "started_at", "ended_at")


def fleet_run_record(spark: SparkSession, folder: str, as_of: str | None = None, window: str = "7d",
                     limit: int = 50, k: int = 10, audit_path: str | None = None) -> DataFrame:
    """What a run of every tenant would take in, one row per tenant, written to an audit table.

    Each tenant is ranked by its own events alone, also where two tenants share a session id.
    ``as_of`` is by default the time of the latest event.
    """
    lines = transcript_lines(spark, folder)
    ev = events(lines)
    as_of = as_of or newest(ev, "ts")
    own = ev.where(in_window(as_of, window)) if as_of else ev.limit(0)
    profile = ops.tenant_profile(own)
    scored = materialise(profile.select("org", "session_id", "self_ref", "started_at", ops.score_of(profile).alias("score")))
    place = F.row_number().over(Window.partitionBy("org").orderBy(*ops.rank_order()))
    ranked = scored.where("not self_ref").withColumn("rank", place).where(F.col("rank") <= limit)
    summaries, _ = parse_summaries(read_table(spark, folder, "model_responses"))
    known = summaries.select("session_id", F.lit(True).alias("summarised")).distinct()
    rest = F.col("rank") > k
    taken = ranked.join(known, "session_id", "left").groupBy("org").agg(
        F.count("*").alias("analyzed"), F.count_if(~rest).alias("top_k"), F.count_if(rest).alias("rest"),
        F.count_if(rest & F.col("summarised")).alias("summarised"))
    seen = scored.groupBy("org").agg(F.count("*").alias("sessions"), F.count_if("self_ref").alias("self_review"))
    record = (lines.select("org").distinct().join(seen, "org", "left").join(taken, "org", "left").na.fill(0)
              .select("org", "sessions", "self_review", "analyzed", "top_k", "rest", "summarised",
                      clustering_enabled(F.col("summarised")).alias("can_cluster")))
    audit_path = audit_path or run_folder(spark, "fleet-audit")
    record.write.parquet(audit_path)
    return spark.read.parquet(audit_path)


def first_user_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's first real user prompt (meta and tool-result-only events skipped)."""
    return ops.session_texts(events(transcript_lines(spark, folder))).select("session_id", "first_prompt")


def last_assistant_text(spark: SparkSession, folder: str) -> DataFrame:
    """The last text block an assistant wrote in each session ('' when none)."""
    return ops.session_texts(events(transcript_lines(spark, folder))).select("session_id", "last_text")


def self_reference_filter(spark: SparkSession, folder: str,
                          self_pattern: str = ops.SELF_REVIEW_PATTERN) -> DataFrame:
    """Flag sessions whose first prompt runs the analyser's own review command."""
    return ops.session_texts(events(transcript_lines(spark, folder)), self_pattern).select("session_id", "self_ref")


def top_tools(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's three most used tools, ties by first use."""
    return ops.top_tools(events(transcript_lines(spark, folder)))


def tool_histogram_top8(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's eight most used tools with counts."""
    return ops.tool_histogram(events(transcript_lines(spark, folder)))


def interestingness_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every session for how worth analysing it is."""
    prof = ops.session_profile(events(transcript_lines(spark, folder)))
    return prof.select("session_id", ops.score_of(prof).alias("score"))


def retry_loop_count(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and retry loops (windows of 4 actions with one repeated 3 times) per session."""
    prof = ops.session_profile(events(transcript_lines(spark, folder)))
    return prof.select("session_id", "actions", "retry_loops")


def session_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """How each session ended: errored_out, user_terminated, task_completed, task_abandoned."""
    prof = ops.session_profile(events(transcript_lines(spark, folder)))
    return prof.select("session_id", "outcome")


def thinking_digest(spark: SparkSession, folder: str) -> DataFrame:
    """First and last non-empty thinking of each session, 200 characters each."""
    texts = ops.session_texts(events(transcript_lines(spark, folder)))
    return texts.select("session_id", ops.thinking_digest(F.col("first_thinking"), F.col("last_thinking")).alias("digest"))


def unfinished_work_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Every session that didn't complete its task, with the later one in which its developer did."""
    return work_followup(events(transcript_lines(spark, folder)))


def session_event_order(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each event in its session and the gap to the previous one."""
    return ops.event_order(events(transcript_lines(spark, folder))).drop("ts")


def ranked_sessions(lines: DataFrame, org: str, as_of: str, window: str = "7d", limit: int = 50,
                    self_pattern: str = ops.SELF_REVIEW_PATTERN) -> DataFrame:
    """One tenant's recent sessions ranked by interestingness, self-review sessions dropped."""
    scoped = events(lines.where(F.col("org") == F.lit(org))).where(in_window(as_of, window))
    return materialise(ops.rank_sessions(scoped, limit=limit, self_pattern=self_pattern))


def session_ranking_run(spark: SparkSession, folder: str, org: str | None = None,
                        as_of: str | None = None, window: str = "7d", limit: int = 50) -> DataFrame:
    """Rank one tenant's sessions of the last ``window`` before ``as_of`` and keep ``limit``.

    Without an org the largest tenant is taken; without ``as_of`` the lake snapshot time.
    """
    lines = transcript_lines(spark, folder)
    org = org or largest_tenant(lines)
    as_of = as_of or lake_as_of(lines)
    ranked = ranked_sessions(lines, org, as_of, window, limit)
    return ranked.select("rank", "session_id", "score", "tool_calls", "errors", "tool_diversity",
                         "retry_loops", "output_tokens", "started_at")


def tenant_top_sessions(spark: SparkSession, folder: str, as_of: str | None = None,
                        window: str = "7d", n: int = 50) -> DataFrame:
    """Every tenant's top ``n`` sessions of the window, ranked in one job."""
    lines = transcript_lines(spark, folder)
    as_of = as_of or lake_as_of(lines)
    scoped = events(lines).where(in_window(as_of, window))
    return ops.rank_per_tenant(scoped, n=n).select("org", "rank", "session_id", "score")


def compact_session_row(spark: SparkSession, folder: str, org: str | None = None,
                        as_of: str | None = None, window: str = "7d", limit: int = 50,
                        k: int = 10, events_since: str = "30d") -> DataFrame:
    """The compact record of each ranked session after the top ``k``, for the summary prompt."""
    from sessionscope.plans.prompts import rest_compact_rows

    lines = transcript_lines(spark, folder)
    org = org or largest_tenant(lines)
    as_of = as_of or lake_as_of(lines)
    compact = rest_compact_rows(lines, org, as_of, window, limit, k, events_since)
    return compact.select("session_id", "first_prompt", "started_at", "tools", "error_classes",
                          "digest", "last_text", "outcome")


def restrict_events(lines: DataFrame, session_ids: DataFrame, as_of: str, events_since: str = "30d") -> DataFrame:
    """Events of the given sessions within their own look-back window.

    The id set is a ranking result, at most a few hundred rows, so it is broadcast for a
    left-semi join and the events never shuffle.
    """
    ev = events(lines).where(in_window(as_of, events_since))
    return ev.join(F.broadcast(session_ids), "session_id", "left_semi")


def session_restrict(spark: SparkSession, folder: str, org: str | None = None,
                     as_of: str | None = None, window: str = "7d", limit: int = 50,
                     events_since: str = "30d") -> DataFrame:
    """Events of the ranked sessions in a 30-day look-back, numbered in session order."""
    lines = transcript_lines(spark, folder)
    org = org or largest_tenant(lines)
    as_of = as_of or lake_as_of(lines)
    ranked = ranked_sessions(lines, org, as_of, window, limit).select("session_id")
    restricted = restrict_events(lines, ranked, as_of, events_since)
    return ops.event_order(restricted).select("session_id", "line_id", "seq", "ts")
