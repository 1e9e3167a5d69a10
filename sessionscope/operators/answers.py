"""Ingest of the language model's answers: findings, session summaries and cluster names.

Answers arrive as a table (``response_id, kind, key, raw_text, received_at, attempt``).
Each kind is parsed into a typed frame; every answer that cannot be used becomes a
reject row with its key and a reason, so failures are counted, not lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.functions.jsontext import extract_json, json_object
from sessionscope.functions.text import slugify, truncate_marked
from sessionscope.functions.variants import is_object, vget, vkind

SEVERITIES = ["low", "medium", "high"]
INTENTS = ["refactor", "bugfix", "feature", "exploration", "docs", "infra", "other"]
TRAJECTORIES = ["smooth", "hesitant", "chaotic", "stuck"]
REQUIRED_FINDING_FIELDS = ["pattern_id", "title", "severity", "frequency_in_sample", "symptom", "proposed_fix"]


def _present(v: Column, field: str) -> Column:
    sub = vget(v, f"$.{field}")
    return sub.isNotNull() & (F.schema_of_variant(sub) != "VOID")


def _string(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "string")


def clamp_list(v: Column, field: str, n: int = 3) -> Column:
    """A non-list becomes empty; else the first ``n`` elements, then NULLs dropped, as strings."""
    items = F.try_variant_get(v, f"$.{field}", "array<string>")
    return F.coalesce(F.filter(F.slice(items, 1, n), lambda x: x.isNotNull()), F.array().cast("array<string>"))


def coerce_to(value: Column, allowed: list[str], default: str) -> Column:
    """Keep a value of the allowed set (exact match), else the default."""
    return F.when(value.isin(*allowed), value).otherwise(F.lit(default))


def _valid_finding(f: Column) -> Column:
    checks = [_present(f, name) for name in REQUIRED_FINDING_FIELDS]
    ok = is_object(f)
    for check in checks:
        ok = ok & check
    return ok & F.coalesce(_string(f, "severity").isin(*SEVERITIES), F.lit(False))


def parse_findings(responses: DataFrame, mode: str = "whole_answer",
                   keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed findings and rejected answers.

    ``whole_answer`` voids an answer when any of its findings is invalid;
    ``per_finding`` keeps the valid findings of such an answer. Findings carry the
    columns ``keep`` of their answer.
    """
    rows = extract_json(responses.where(F.col("kind") == "findings"))
    obj = json_object(F.col("json"))
    items = F.try_variant_get(obj, "$.findings", "array<variant>")
    rows = rows.select("*", items.alias("_items"), obj.isNotNull().alias("_is_object"))
    all_valid = F.forall("_items", _valid_finding)
    reason = (F.when(F.col("status") != "ok", F.col("status"))
              .when(~F.col("_is_object"), F.lit("not_object"))
              .when(F.col("_items").isNull(), F.lit("no_findings_array"))
              .when(~all_valid, F.lit("invalid_finding")))
    rows = rows.withColumn("reason", reason)
    rejects = rows.where(F.col("reason").isNotNull()).select("response_id", "kind", "key", "attempt", "reason")
    usable = rows.where(F.col("reason").isNull()) if mode == "whole_answer" else \
        rows.where(F.col("_items").isNotNull())
    exploded = usable.select(F.col("key").alias("run_key"), *keep, F.posexplode("_items").alias("position", "f"))
    f = F.col("f")
    findings = exploded.where(_valid_finding(f)).select(
        "run_key", *keep, F.col("position").cast("int").alias("position"),
        _string(f, "pattern_id").alias("pattern_id"),
        _string(f, "title").alias("title"),
        _string(f, "severity").alias("severity"),
        F.try_variant_get(f, "$.frequency_in_sample", "bigint").alias("frequency_in_sample"),
        _string(f, "symptom").alias("symptom"),
        _string(f, "proposed_fix").alias("proposed_fix"),
        F.coalesce(_string(f, "mast_taxonomy"), F.lit("OTHER")).alias("mast_taxonomy"),
        clamp_list(f, "session_examples").alias("session_examples"),
        clamp_list(f, "evidence_quotes").alias("evidence_quotes"),
    )
    return findings, rejects


def parse_summaries(responses: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed per-session summaries (session id from the row key), with their answer's columns ``keep``, and rejected answers."""
    rows = extract_json(responses.where(F.col("kind") == "summary"))
    rows = rows.withColumn("_obj", json_object(F.col("json")))
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("_obj").isNull(), F.lit("not_object"))
    rows = rows.withColumn("reason", reason)
    rejects = rows.where(F.col("reason").isNotNull()).select("response_id", "kind", "key", "attempt", "reason")
    s = F.col("_obj")
    summaries = rows.where(F.col("reason").isNull()).select(
        F.col("key").alias("session_id"),
        F.col("attempt").cast("int").alias("attempt"),
        F.coalesce(_string(s, "summary"), F.lit("")).alias("summary"),
        coerce_to(_string(s, "user_intent_category"), INTENTS, "other").alias("user_intent_category"),
        coerce_to(_string(s, "trajectory_quality"), TRAJECTORIES, "smooth").alias("trajectory_quality"),
        clamp_list(s, "tools_chained").alias("tools_chained"),
        clamp_list(s, "errors_encountered").alias("errors_encountered"),
        F.coalesce(_string(s, "failure_mode_hint"), F.lit("NONE")).alias("failure_mode_hint"),
        F.coalesce(_string(s, "actionable_pattern_seed"), F.lit("")).alias("actionable_pattern_seed"), *keep,
    )
    return summaries, rejects


def latest_names(names: DataFrame) -> DataFrame:
    """One naming answer per run and cluster: one that parsed if there is any, of those the last attempt."""
    order = F.struct("parsed", "attempt", "response_id")
    return names.groupBy("run_key", "cluster_index").agg(F.max_by(F.struct("name", "description"), order).alias("n")).select(
        "run_key", "cluster_index", "n.*")


def parse_cluster_names(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Name and description per cluster-naming answer, with defaults and length cuts, and its columns ``keep``.

    When no answer of a run parsed, the naming stage failed for that run and every
    cluster is named ``cluster-<i>`` with an empty description.
    """
    rows = extract_json(responses.where(F.col("kind") == "cluster_name"))
    obj = json_object(F.col("json"))
    rows = rows.select(
        *keep, F.regexp_extract("key", r"^(.*)/[^/]*$", 1).alias("run_key"),
        F.regexp_extract("key", r"/c(\d+)$", 1).cast("int").alias("cluster_index"),
        obj.isNotNull().alias("parsed"),
        F.substring(_string(obj, "name"), 1, 60).alias("_name"),
        F.substring(_string(obj, "description"), 1, 600).alias("_description"),
    )
    run_parsed = F.max(F.col("parsed").cast("int")).over(Window.partitionBy("run_key")) > 0
    return rows.select(
        "run_key", "cluster_index",
        F.when(run_parsed, F.coalesce(F.col("_name"), F.lit("Unnamed cluster")))
        .otherwise(F.concat(F.lit("cluster-"), F.col("cluster_index").cast("string"))).alias("name"),
        F.when(run_parsed, F.coalesce(F.col("_description"), F.lit(""))).otherwise(F.lit("")).alias("description"),
        "parsed", *keep,
    )


def cluster_slugs(names: DataFrame) -> DataFrame:
    """Pattern id slug of every cluster name."""
    return names.select("run_key", "cluster_index", "name", slugify(F.col("name")).alias("slug"))


def match_prompts(prompts: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prompts with how they were answered, and the answers that belong to no prompt.

    An answer belongs to the newest prompt of its kind and key that was written before it. The
    prompt is ``answered`` if one of its answers parses, ``failed`` if none does and ``missing``
    without any.
    """
    _, warnings = parse_status(responses)
    usable = responses.join(warnings.select("response_id", F.lit(True).alias("unusable")), "response_id", "left")
    timeline = prompts.select("kind", "key", F.col("written_at").alias("at"), "prompt_id", F.lit(None).cast("long").alias("response_id"),
                              F.lit(False).alias("passes")).unionByName(
        usable.select("kind", "key", F.col("received_at").alias("at"), F.lit(None).cast("long").alias("prompt_id"), "response_id",
                      F.col("unusable").isNull().alias("passes")))
    before = (Window.partitionBy("kind", "key").orderBy("at", F.col("response_id").isNotNull(), "prompt_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = timeline.withColumn("prompt_id", F.last("prompt_id", ignorenulls=True).over(before)).where("response_id is not null")
    per_prompt = matched.groupBy("prompt_id").agg(
        F.count("*").alias("answers"), F.min(F.when(F.col("passes"), F.col("at"))).alias("answered_at"))
    status = (F.when(F.col("answered_at").isNotNull(), "answered").when(F.col("answers") > 0, "failed").otherwise("missing"))
    answered = prompts.join(per_prompt, "prompt_id", "left").select(
        "prompt_id", "run_id", "kind", "key", F.coalesce("answers", F.lit(0)).alias("answers"), status.alias("status"), "answered_at")
    return answered, matched.where("prompt_id is null").select("response_id", "kind", "key", F.col("at").alias("received_at"))


def embedding_text(summaries: DataFrame) -> DataFrame:
    """The text a summary is embedded from: summary, intent, trajectory and seed."""
    seed = F.coalesce(F.nullif(F.col("actionable_pattern_seed"), F.lit("")), F.lit("NONE"))
    return summaries.select(
        "session_id", "attempt",
        F.concat(F.col("summary"), F.lit(" | intent:"), F.col("user_intent_category"),
                 F.lit(" | trajectory:"), F.col("trajectory_quality"), F.lit(" | seed:"), seed).alias("text"))


def parse_status(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per kind: total, completed and failed answers, and one warning row per failure."""
    _, finding_rejects = parse_findings(responses)
    _, summary_rejects = parse_summaries(responses)
    names = extract_json(responses.where(F.col("kind") == "cluster_name"))
    name_rejects = (names.withColumn("_obj", json_object(F.col("json")))
                    .where(F.col("_obj").isNull())
                    .select("response_id", "kind", "key", "attempt",
                            F.when(F.col("status") != "ok", F.col("status")).otherwise(F.lit("not_object")).alias("reason")))
    known = ["findings", "summary", "cluster_name"]
    other = (responses.where(~F.col("kind").isin(*known))
             .select("response_id", "kind", "key", "attempt", F.lit("unknown_kind").alias("reason")))
    warnings = finding_rejects.unionByName(summary_rejects).unionByName(name_rejects).unionByName(other)
    totals = responses.groupBy("kind").agg(F.count("*").alias("total"))
    failed = warnings.groupBy("kind").agg(F.count("*").alias("failed"))
    status = totals.join(failed, "kind", "left").select(
        "kind", "total", (F.col("total") - F.coalesce("failed", F.lit(0))).alias("completed"),
        F.coalesce("failed", F.lit(0)).alias("failed"))
    return status, warnings


__all__ = ["parse_findings", "parse_summaries", "parse_cluster_names", "cluster_slugs",
           "embedding_text", "parse_status", "clamp_list", "coerce_to", "truncate_marked", "vkind"]
