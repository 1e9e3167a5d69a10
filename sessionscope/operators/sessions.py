"""Per-session measures computed in one pass over a session's events and blocks.

Event order in a session is event time ascending with NULL times first, then ``line_id``;
blocks follow their array position. That order is the struct ``ord`` below, so ``min``,
``min_by`` and window orderings all agree on it.

Plan shape: events and blocks are projected to a narrow row (one per block, one per event
without blocks). By default these rows are range-partitioned on ``(session_id, ord)`` into
chunks (``operators.sequences``): every window (retry-loop frames, error-class ranks, last
events) runs per session and chunk, the aggregate is partial per chunk and final per
session, and the few rows that cross a chunk edge travel through the aggregate. So no task
holds a whole session. With ``sessionscope.sessionChunks`` set to ``off`` the rows are
hash-partitioned once on ``session_id`` instead and the windows and the aggregate reuse
that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.functions.text import truncate_marked
from sessionscope.operators import sequences as seq
from sessionscope.operators.blocks import (error_class_of, event_prompt, explode_blocks,
                                           fingerprint_of, has_erroring_result)

SELF_REVIEW_PATTERN = r"/review-agent-runs\b"


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the interestingness score."""
    errors: float = 3.0
    retry_loops: float = 5.0
    output_per_thousand: float = 0.5
    tool_calls: float = 0.2
    tool_diversity: float = 0.3


def order_key(ts: str = "ts", line_id: str = "line_id", pos: str | None = "pos") -> Column:
    """Session order: NULL times first, then time, then line id, then block position."""
    parts = [F.col(ts).isNotNull(), F.col(ts), F.col(line_id)]
    if pos is not None:
        parts.append(F.coalesce(F.col(pos), F.lit(-1)))
    return F.struct(*parts)


def session_rows(events: DataFrame) -> DataFrame:
    """Narrow rows for session measures: one per block, one per event without blocks.

    ``is_event_row`` marks exactly one row per event, so event measures (tokens, times,
    counts) are taken once however many blocks an event has.
    """
    ev = events.where(F.col("session_id").isNotNull()).select(
        "session_id", "org", "dev", "proj", "line_id", "ts", "event_type", "is_meta", "stop_reason",
        "input_tokens", "output_tokens", "blocks_v", "blocks_raw",
        F.when((F.col("event_type") == "user") & ~F.col("is_meta"), event_prompt(events)).alias("prompt"),
        F.when(F.col("event_type") == "user", has_erroring_result(F.col("blocks_v")))
        .otherwise(F.lit(False)).alias("erroring"),
    )
    keep = ["session_id", "org", "dev", "proj", "line_id", "ts", "event_type", "is_meta", "stop_reason",
            "input_tokens", "output_tokens", "prompt", "erroring"]
    rows = explode_blocks(ev, keep=keep, outer=True)
    assistant = F.col("event_type") == "assistant"
    user = F.col("event_type") == "user"
    is_tool_use = assistant & (F.col("block_type") == "tool_use")
    is_error = user & (F.col("block_type") == "tool_result") & F.col("is_error")
    return rows.select(
        *keep, "pos", "block_type", "tool_name", "text", "thinking",
        (F.col("pos").isNull() | (F.col("pos") == 0)).alias("is_event_row"),
        order_key().alias("ord"),
        F.coalesce(is_tool_use, F.lit(False)).alias("is_tool_use"),
        F.coalesce(is_error, F.lit(False)).alias("is_error_row"),
        F.when(is_error, error_class_of(F.col("error_payload"))).alias("error_class"),
        F.when(is_tool_use, F.struct(F.coalesce(F.col("tool_name"), F.lit("")).alias("tool"),
                                     fingerprint_of(F.col("input_json")).alias("fp"))).alias("action"),
    )


def _loop_flag(partition: list[str]) -> Column:
    """The window of 4 actions starting here has one action at least 3 times."""
    w = Window.partitionBy(*partition, "is_tool_use").orderBy("ord")
    a = F.col("action")
    b, c, d = (F.lead("action", k).over(w) for k in (1, 2, 3))
    return F.coalesce(F.col("is_tool_use") & d.isNotNull() & seq.some_item_thrice(a, b, c, d), F.lit(False))


def session_profile(events: DataFrame, self_pattern: str = SELF_REVIEW_PATTERN,
                    chunks: int | None = None) -> DataFrame:
    """Every per-session measure in one aggregate: counts, tokens, times, first prompt,
    last text, error classes, retry loops, thinking digest parts and outcome.

    ``chunks`` (default: the session setting ``sessionscope.sessionChunks``) splits the
    ordered rows of every session into range chunks so that no session is held by one
    task; ``0`` keeps each session in one task behind a single hash exchange, the
    cheaper plan when every session is small.
    """
    rows = session_rows(events)
    n = seq.chunk_count(events) if chunks is None else (chunks or None)
    if n is None:
        part = ["session_id"]
        local = rows.repartition("session_id")
    else:
        part = ["session_id", "_chunk"]
        local = seq.range_chunks(rows, "session_id", "ord", n)
    has_class = F.col("error_class").isNotNull()
    w_class = Window.partitionBy(*part, has_class).orderBy("ord")
    w_last = Window.partitionBy(*part, "is_event_row").orderBy(F.col("ord").desc())
    w_act = Window.partitionBy(*part, "is_tool_use").orderBy("ord")
    w_act_all = Window.partitionBy(*part, "is_tool_use")
    edge = F.when(F.col("is_tool_use"), seq.edge_item(
        "ord", "action", F.row_number().over(w_act), F.count(F.lit(1)).over(w_act_all))) if n else F.lit(None)
    local = local.select(
        "*",
        _loop_flag(part).alias("is_loop"),
        edge.alias("_edge"),
        F.when(has_class, F.row_number().over(w_class)).alias("class_rank"),
        F.when(F.col("is_event_row"), F.row_number().over(w_last)).alias("rank_from_end"),
    )
    assistant = F.col("event_type") == "assistant"
    ev_row = F.col("is_event_row")
    thinking_ord = F.when(assistant & (F.col("thinking") != ""), F.col("ord"))
    text_ord = F.when(assistant & F.col("text").isNotNull(), F.col("ord"))
    last_event = F.max_by(F.struct("event_type", "is_meta", "stop_reason"), F.when(ev_row, F.col("ord")))
    erroring_user = (F.col("event_type") == "user") & F.col("erroring")
    agg = local.groupBy("session_id").agg(
        F.min("org").alias("org"),
        F.min("dev").alias("dev"),
        F.min("proj").alias("proj"),
        F.count_if(ev_row).alias("events"),
        F.count_if(F.col("is_tool_use")).alias("tool_calls"),
        F.count_distinct(F.when(F.col("is_tool_use"), F.col("tool_name"))).alias("tool_diversity"),
        F.count_if(F.col("is_error_row")).alias("errors"),
        F.array_sort(F.collect_list(F.when(F.col("class_rank") <= 5, F.struct("ord", "error_class"))))
        .alias("_classes"),
        F.coalesce(F.max(F.when(assistant & ev_row, F.col("input_tokens"))), F.lit(0)).alias("peak_input_tokens"),
        F.coalesce(F.sum(F.when(assistant & ev_row, F.col("output_tokens"))), F.lit(0)).alias("output_tokens"),
        F.min(F.when(ev_row, F.col("ts"))).alias("started_at"),
        F.max(F.when(ev_row, F.col("ts"))).alias("ended_at"),
        F.min_by("prompt", F.when(ev_row & F.col("prompt").isNotNull(), F.col("ord"))).alias("first_prompt"),
        F.max_by("text", text_ord).alias("_last_text"),
        F.min_by("thinking", thinking_ord).alias("first_thinking"),
        F.max_by("thinking", thinking_ord).alias("last_thinking"),
        F.count_if(F.col("is_loop")).alias("_inner_loops"),
        F.array_sort(F.collect_list(F.when(ev_row & (F.col("rank_from_end") <= 3), F.struct(
            "ord", F.coalesce(erroring_user, F.lit(False)).alias("erroring"))))).alias("_tail"),
        last_event.alias("_last"),
        *([F.collect_list("_edge").alias("_edges"), F.max("_chunk").alias("_last_chunk")] if n else []),
    )
    if n is None:
        agg = agg.withColumn("retry_loops", F.col("_inner_loops"))
    else:
        agg = (agg.withColumn("_edge_list", seq.sorted_edges(F.col("_edges")))
               .withColumn("retry_loops", F.col("_inner_loops")
                           + seq.edge_windows(F.col("_edge_list"), F.col("_last_chunk"))))
    last_three = F.slice(F.reverse(F.col("_tail")), 1, 3)
    erroring_tail = F.size(F.filter(last_three, lambda x: x["erroring"]))
    return agg.select(
        "session_id", "org", "dev", "proj", "events", "tool_calls", "tool_diversity", "errors",
        F.transform(F.slice("_classes", 1, 5), lambda x: x["error_class"]).alias("error_classes"),
        "peak_input_tokens", "output_tokens",
        (F.col("peak_input_tokens") + F.col("output_tokens")).alias("total_tokens"),
        "started_at", "ended_at", "first_prompt",
        F.coalesce(F.col("_last_text"), F.lit("")).alias("last_text"),
        "first_thinking", "last_thinking",
        F.col("tool_calls").alias("actions"),
        F.col("retry_loops").cast("long").alias("retry_loops"),
        outcome_of(F.col("events"), erroring_tail, F.col("_last")).alias("outcome"),
        self_reference(F.col("first_prompt"), self_pattern).alias("self_ref"),
    )


def session_texts(events: DataFrame, self_pattern: str = SELF_REVIEW_PATTERN) -> DataFrame:
    """First prompt, last text, first and last thinking and self-review flag per session, as in
    ``session_profile``, by one partial aggregate and one exchange."""
    rows = session_rows(events)
    assistant = F.col("event_type") == "assistant"
    thought = F.when(assistant & (F.col("thinking") != ""), F.col("ord"))
    texts = rows.groupBy("session_id").agg(
        F.min_by("prompt", F.when(F.col("is_event_row") & F.col("prompt").isNotNull(), F.col("ord"))).alias("first_prompt"),
        F.coalesce(F.max_by("text", F.when(assistant & F.col("text").isNotNull(), F.col("ord"))), F.lit("")).alias("last_text"),
        F.min_by("thinking", thought).alias("first_thinking"), F.max_by("thinking", thought).alias("last_thinking"))
    return texts.withColumn("self_ref", self_reference(F.col("first_prompt"), self_pattern))


def session_totals(events: DataFrame) -> DataFrame:
    """Dev, project, start, tokens and errors per session: the plain aggregates of
    ``session_profile`` (same definitions) without its ordered measures, so no window and
    no chunking; a partial aggregate before one exchange."""
    rows = session_rows(events)
    assistant = F.col("event_type") == "assistant"
    ev_row = F.col("is_event_row")
    agg = rows.groupBy("session_id").agg(
        F.min("org").alias("org"), F.min("dev").alias("dev"), F.min("proj").alias("proj"),
        F.min(F.when(ev_row, F.col("ts"))).alias("started_at"),
        F.coalesce(F.max(F.when(assistant & ev_row, F.col("input_tokens"))), F.lit(0)).alias("peak_input_tokens"),
        F.coalesce(F.sum(F.when(assistant & ev_row, F.col("output_tokens"))), F.lit(0)).alias("output_tokens"),
        F.count_if(F.col("is_error_row")).alias("errors"),
    )
    return agg.select("session_id", "org", "dev", "proj", "started_at", "peak_input_tokens", "output_tokens",
                      (F.col("peak_input_tokens") + F.col("output_tokens")).alias("total_tokens"), "errors")


def outcome_of(events: Column, erroring_tail: Column, last: Column) -> Column:
    """Outcome label from the last three events and the very last one."""
    return (F.when(events == 0, F.lit("task_abandoned"))
            .when(erroring_tail >= 2, F.lit("errored_out"))
            .when((last["event_type"] == "user") & ~last["is_meta"], F.lit("user_terminated"))
            .when((last["event_type"] == "assistant") & (last["stop_reason"] == "end_turn"),
                  F.lit("task_completed"))
            .otherwise(F.lit("task_abandoned")))


def self_reference(first_prompt: Column, pattern: str = SELF_REVIEW_PATTERN) -> Column:
    """The first prompt invokes the analyser's own review command (NULL or empty: false)."""
    return F.coalesce(first_prompt.rlike(pattern), F.lit(False))


def score_of(df: DataFrame, weights: ScoreWeights = ScoreWeights(), include_retry_loops: bool = True) -> Column:
    """Interestingness: weighted errors, retry loops, output tokens, tool calls, diversity."""
    loops = F.col("retry_loops") if include_retry_loops else F.lit(0)
    return (F.lit(weights.errors) * F.col("errors")
            + F.lit(weights.retry_loops) * loops
            + F.lit(weights.output_per_thousand) * (F.col("output_tokens") / F.lit(1000.0))
            + F.lit(weights.tool_calls) * F.col("tool_calls")
            + F.lit(weights.tool_diversity) * F.col("tool_diversity")).cast("double")


def session_metrics(events: DataFrame) -> DataFrame:
    """Activity metrics per session."""
    return session_profile(events).select(
        "session_id", "events", "tool_calls", "tool_diversity", "errors", "error_classes",
        "peak_input_tokens", "output_tokens", "total_tokens", "started_at", "ended_at")


def rank_order() -> list[Column]:
    """Score descending, then earliest start, then session id."""
    return [F.col("score").desc(), F.col("started_at").asc(), F.col("session_id").asc()]


def rank_sessions(events: DataFrame, limit: int = 50, self_pattern: str = SELF_REVIEW_PATTERN,
                  weights: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Score sessions, drop self-review ones, keep the first ``limit`` with rank 1..n.

    The sort and cut is a ``TakeOrderedAndProject``: each partition keeps its own top
    ``limit``, so only ``limit`` rows per partition travel to the final merge.
    """
    prof = session_profile(events, self_pattern).where(~F.col("self_ref"))
    scored = prof.withColumn("score", score_of(prof, weights))
    top = scored.orderBy(*rank_order()).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))


def by_tenant(events: DataFrame) -> DataFrame:
    """Events of sessions, whose ids begin with their tenant, since two tenants may share an id."""
    return events.where("session_id is not null").withColumn("session_id", F.concat_ws("/", "org", "session_id"))


def own_session_id() -> Column:
    """The session id as written, of one from ``by_tenant``."""
    return F.expr("substring(session_id, char_length(org) + 2)")


def tenant_profile(events: DataFrame, self_pattern: str = SELF_REVIEW_PATTERN) -> DataFrame:
    """The profile of every session of every tenant, by that tenant's events alone."""
    return session_profile(by_tenant(events), self_pattern).withColumn("session_id", own_session_id())


def rank_per_tenant(events: DataFrame, n: int = 50, self_pattern: str = SELF_REVIEW_PATTERN,
                    weights: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Top ``n`` sessions of every tenant at once.

    ``row_number() <= n`` over a tenant window is planned with a partial group limit
    before the exchange, so a tenant holding most sessions ships at most ``n`` rows per
    input partition instead of all of them.
    """
    prof = tenant_profile(events, self_pattern).where(~F.col("self_ref"))
    scored = prof.withColumn("score", score_of(prof, weights))
    w = Window.partitionBy("org").orderBy(*rank_order())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def thinking_digest(first: Column, last: Column) -> Column:
    """First and last non-empty thinking, 200 characters each, or ``<none>``."""
    return F.when(first.isNull(), F.lit("<none>")).otherwise(
        F.concat(F.substring(first, 1, 200), F.lit(" ... "), F.substring(last, 1, 200)))


def tool_ranking(events: DataFrame, n: int, missing_name: str | None) -> DataFrame:
    """Per session, the ``n`` most used tools with counts, ties by earliest first use.

    ``missing_name`` names tool uses without a string name; ``None`` leaves them out.
    Counting is a partial aggregate on (session, tool); only the ranked rows of each
    session are collected, so a session's list is at most ``n`` long.
    """
    rows = session_rows(events).where(F.col("is_tool_use"))
    name = F.col("tool_name") if missing_name is None else F.coalesce(F.col("tool_name"), F.lit(missing_name))
    rows = rows.select("session_id", name.alias("name"), "ord").where(F.col("name").isNotNull())
    counts = rows.groupBy("session_id", "name").agg(F.count("*").alias("count"), F.min("ord").alias("first_use"))
    w = Window.partitionBy("session_id").orderBy(F.col("count").desc(), F.col("first_use").asc())
    ranked = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= n)
    return ranked.groupBy("session_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "name", "count"))),
                    lambda x: F.struct(x["name"].alias("name"), x["count"].alias("count"))).alias("tools"))


def top_tools(events: DataFrame, n: int = 3) -> DataFrame:
    """The three most used named tools per session."""
    return tool_ranking(events, n, None).select(
        "session_id", F.transform("tools", lambda x: x["name"]).alias("top_tools"))


def tool_histogram(events: DataFrame, n: int = 8) -> DataFrame:
    """The eight most used tools per session with counts; a nameless tool counts as ``?``."""
    return tool_ranking(events, n, "?")


def event_order(events: DataFrame) -> DataFrame:
    """Position of each event in its session and seconds since the previous event."""
    ev = events.where(F.col("session_id").isNotNull()).select(
        "line_id", "session_id", "ts", order_key(pos=None).alias("ord"))
    n = seq.chunk_count(events)
    if n is None:
        w = Window.partitionBy("session_id").orderBy("ord")
        ordered = ev.select("*", F.row_number().over(w).alias("seq"), F.lag("ts").over(w).alias("prev_ts"))
    else:
        chunked = seq.range_chunks(ev, "session_id", "ord", n, shared=True)
        numbered = seq.running_sum(chunked, "session_id", "ord", F.lit(1), "seq")
        w = Window.partitionBy("session_id", "_chunk").orderBy("ord")
        # The event before a chunk's first one is the last event of the key's previous chunk.
        spanning = seq.spanning_keys(chunked, "session_id").select("session_id")
        chunk_last = (chunked.join(F.broadcast(spanning), "session_id", "left_semi")
                      .groupBy("session_id", "_chunk").agg(F.max_by("ts", "ord").alias("_last_ts")))
        carried = chunk_last.select(
            "session_id", (F.lead("_chunk").over(Window.partitionBy("session_id").orderBy("_chunk"))).alias("_chunk"),
            "_last_ts").where(F.col("_chunk").isNotNull())
        ordered = (numbered.select("*", F.lag("ts").over(w).alias("_lag"), F.row_number().over(w).alias("_i"))
                   .join(F.broadcast(carried), ["session_id", "_chunk"], "left")
                   .withColumn("prev_ts", F.when(F.col("_i") == 1, F.col("_last_ts")).otherwise(F.col("_lag"))))
    return ordered.select(
        "line_id", "session_id",
        F.col("seq").cast("int").alias("seq"),
        ((F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))) / F.lit(1_000_000.0)).alias("prev_gap_s"),
        "ts",
    )


def compact_rows(profile: DataFrame, histogram: DataFrame) -> DataFrame:
    """The compact record of a session for the summary prompt."""
    return profile.join(histogram, "session_id", "left").select(
        "session_id",
        F.coalesce(F.nullif(F.substring("first_prompt", 1, 800), F.lit("")), F.lit("<empty>")).alias("first_prompt"),
        "started_at",
        F.coalesce(F.col("tools"), F.array().cast("array<struct<name:string,count:bigint>>")).alias("tools"),
        F.when(F.size("error_classes") == 0, F.array(F.lit("<none>"))).otherwise(F.col("error_classes")).alias("error_classes"),
        thinking_digest(F.col("first_thinking"), F.col("last_thinking")).alias("digest"),
        F.coalesce(F.nullif(F.substring("last_text", 1, 600), F.lit("")), F.lit("<none>")).alias("last_text"),
        "outcome",
    )


__all__ = ["ScoreWeights", "session_rows", "session_profile", "session_totals", "session_metrics", "rank_sessions",
           "rank_per_tenant", "top_tools", "tool_histogram", "event_order", "score_of",
           "self_reference", "thinking_digest", "compact_rows", "truncate_marked", "order_key"]
