"""Issue jobs: the dedup corpus, candidates, dedup, redaction, the outbox and run records."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscope.functions.redaction import ENTITIES
from sessionscope.functions.text import slugify
from sessionscope.operators import answers as ans
from sessionscope.operators import candidates as cand
from sessionscope.operators import clustering as cl
from sessionscope.operators import dedup as dd
from sessionscope.operators import issues as iss
from sessionscope.operators import outbox as ob
from sessionscope.operators.nearest import nearest_by_wording
from sessionscope.plans.common import newest
from sessionscope.session import run_folder
from sessionscope.sources.transcripts import events
from sessionscope.tables import read_table


def _snapshot_as_of(issues: DataFrame) -> str:
    moment = newest(issues, "snapshot_at")
    if moment is None:
        raise ValueError("the issue snapshot is empty")
    return moment


def issue_corpus_union(spark: SparkSession, folder: str, as_of: str | None = None, closed_days: int = 30) -> DataFrame:
    """Open labelled issues plus issues closed in the last ``closed_days`` before ``as_of``
    (default: the snapshot time)."""
    issues = read_table(spark, folder, "issue_snapshot")
    as_of = as_of or _snapshot_as_of(issues)
    return iss.corpus(issues, as_of, closed_days).select("number", "title", "state", "closedAt")


def issue_section_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom and fix sections of every filed issue."""
    return iss.sections(read_table(spark, folder, "issue_snapshot"))


def issue_comparison_text(spark: SparkSession, folder: str) -> DataFrame:
    """``title. symptom`` of every filed issue."""
    return iss.comparison_text(read_table(spark, folder, "issue_snapshot"))


def _findings(spark: SparkSession, folder: str) -> DataFrame:
    findings, _ = ans.parse_findings(read_table(spark, folder, "model_responses"))
    return findings


def cosine_max_report(spark: SparkSession, folder: str, threshold: float = dd.SIMILARITY_THRESHOLD) -> DataFrame:
    """Every pattern vector's nearest filed issue and similarity, flagged as duplicate or not."""
    patterns = read_table(spark, folder, "pattern_vectors")
    issues = read_table(spark, folder, "issue_vectors")
    best = dd.best_issue(patterns, "pattern_id", issues)
    return best.select("pattern_id", "max_similarity", "nearest_issue",
                       F.coalesce(F.col("max_similarity") >= threshold, F.lit(False)).alias("duplicate"))


def _semantic_dedup_parts(spark: SparkSession, folder: str, threshold: float = dd.SIMILARITY_THRESHOLD):
    ids = _findings(spark, folder).select("pattern_id").distinct()
    return dd.semantic_dedup(ids, "pattern_id", read_table(spark, folder, "pattern_vectors"),
                             read_table(spark, folder, "issue_vectors"), threshold)


def semantic_issue_dedup(spark: SparkSession, folder: str, count_path: str | None = None) -> DataFrame:
    """Finding patterns not within cosine 0.65 of any filed issue, with their nearest issue.

    How many were dropped is written to ``count_path``, by default a fresh folder below the
    checkpoint root.
    """
    kept, dropped = _semantic_dedup_parts(spark, folder)
    dropped.agg(F.count("*").alias("dropped")).write.parquet(count_path or run_folder(spark, "dropped-patterns"))
    return kept.select("pattern_id", "max_similarity", "nearest_issue")


def text_issue_dedup(spark: SparkSession, folder: str, threshold: float = dd.SIMILARITY_THRESHOLD) -> DataFrame:
    """Every finding and named cluster with its nearest filed issue by wording, for runs without vectors."""
    from sessionscope.plans.answers import candidate_comparison_text

    candidates = candidate_comparison_text(spark, folder)
    found = nearest_by_wording(candidates, ["run_key", "source", "position"], issue_comparison_text(spark, folder))
    return candidates.select("run_key", "source", "position", "pattern_id").join(found, ["run_key", "source", "position"]).withColumn(
        "duplicate", F.col("max_similarity") >= threshold)


def approx_semantic_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summary-issue pairs at cosine 0.65 or more, found through SimHash bands."""
    points = cl.summary_points(read_table(spark, folder, "summary_vectors"))
    issues = read_table(spark, folder, "issue_vectors").select("number", "embedding")
    return dd.approx_pairs(points, "session_id", issues, "number")


def lexical_issue_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Findings whose title or pattern id is not already in a filed issue title."""
    findings = _findings(spark, folder)
    titles = read_table(spark, folder, "issue_snapshot").select("title")
    kept = dd.lexical_dedup(findings, ["run_key", "position"], titles)
    return kept.select("run_key", "position", "pattern_id", "title")


def _redacted(findings: DataFrame):
    return cand.redact_findings(findings)


def candidate_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Findings with secrets and e-mail addresses replaced in their texts."""
    redacted, _ = _redacted(_findings(spark, folder))
    return redacted.select("run_key", "position", "title", "symptom", "proposed_fix", "evidence_quotes")


def candidate_redaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-entity raw match counts over the findings' original texts."""
    _, counts = _redacted(_findings(spark, folder))
    return counts


def newest_run(answers: DataFrame) -> str:
    """The run that the newest findings answer belongs to; '' if there is none."""
    row = answers.where("kind = 'findings'").agg(F.max_by("key", F.struct("received_at", "response_id"))).first()
    return row[0] or ""


def answers_of_run(answers: DataFrame, run_key: str) -> DataFrame:
    """Findings and cluster names of one run, and all session summaries, which runs share."""
    run = F.when(F.col("kind") == "cluster_name", F.regexp_extract("key", "^(.*)/[^/]*$", 1)).otherwise(F.col("key"))
    return answers.where((F.col("kind") == "summary") | (run == run_key))


def named_clusters(spark: SparkSession, folder: str, sessions: DataFrame | None = None,
                   answers: DataFrame | None = None) -> DataFrame:
    """Kept summary clusters joined to their names from the naming answers of each run.

    ``sessions`` (session_id) restricts the clustered summaries, for a run of one tenant, and
    ``answers`` the naming answers. ``session_ids`` are the first three members, as examples: every
    run names the clusters anew, and whole member lists would be repeated for each.
    """
    from sessionscope.plans.answers import cluster_groups

    groups = cluster_groups(spark, folder, sessions).withColumn("session_ids", F.slice("session_ids", 1, 3))
    answers = answers if answers is not None else read_table(spark, folder, "model_responses")
    names = ans.latest_names(ans.parse_cluster_names(answers, ("attempt", "response_id")))
    named = names.join(groups, names["cluster_index"] == groups["cluster_id"])
    return named.select("run_key", "cluster_index", slugify(F.col("name")).alias("slug"), "name", "description", "frequency", "session_ids")


def merged_candidates(spark: SparkSession, folder: str) -> DataFrame:
    findings = _findings(spark, folder)
    clusters = named_clusters(spark, folder)
    return cand.apply_floor(cand.merge(findings, clusters))


def candidate_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Findings and named clusters merged on pattern id, floored by frequency."""
    return merged_candidates(spark, folder).select(
        "run_key", "pattern_id", "source", "title", "severity", "frequency", "ordinal")


def outbox_candidates(findings: DataFrame, titles: DataFrame) -> DataFrame:
    """Findings that survive lexical dedup, redacted, one per pattern id (earliest run and position)."""
    kept = dd.lexical_dedup(findings, ["run_key", "position"], titles)
    redacted, _ = cand.redact_findings(kept)
    first = redacted.groupBy("pattern_id").agg(F.min_by(F.struct(*redacted.columns), F.struct("run_key", "position")).alias("f"))
    return first.select("f.*").select(
        "pattern_id", "title", "severity", F.lit(cand.SOURCE_FINDING).alias("source"),
        F.col("frequency_in_sample").alias("frequency"), "symptom", "proposed_fix",
        F.col("session_examples").alias("examples"), "evidence_quotes", "mast_taxonomy")


def candidate_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Every surviving candidate with its rendered issue body, before anything is emitted."""
    findings = _findings(spark, folder)
    titles = read_table(spark, folder, "issue_snapshot").select("title")
    candidates = outbox_candidates(findings, titles)
    return candidates.join(ob.issue_rows(candidates).select("pattern_id", F.col("body").alias("body_preview")),
                           "pattern_id")


def issue_outbox_append(spark: SparkSession, folder: str, outbox_path: str | None = None,
                        run_id: str = "run-local", dry_run: bool = False) -> DataFrame:
    """Append one issue per new surviving candidate to the outbox; return the appended rows.

    Without ``outbox_path`` the lake's outbox is copied to a fresh folder below the
    checkpoint root and the append goes there, leaving the input table untouched.
    """
    findings = _findings(spark, folder)
    titles = read_table(spark, folder, "issue_snapshot").select("title")
    rows = ob.issue_rows(outbox_candidates(findings, titles))
    if outbox_path is None:
        outbox_path = run_folder(spark, "outbox")
        read_table(spark, folder, "issue_outbox").write.parquet(outbox_path)
    return ob.append_to_outbox(rows, outbox_path, run_id, dry_run)


def pattern_recurrence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failure patterns with the runs that found them, also after an issue was written."""
    findings, _ = ans.parse_findings(read_table(spark, folder, "run_answers"), keep=("received_at",))
    runs = findings.groupBy("pattern_id", "run_key").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    written = read_table(spark, folder, "issue_outbox").groupBy("pattern_id").agg(
        F.count("*").alias("issues"), F.max("emitted_at").alias("last_issue_at"))
    since = F.count_if(F.col("last") > F.col("last_issue_at"))
    return runs.join(written, "pattern_id", "full").groupBy("pattern_id").agg(
        F.count("run_key").alias("runs"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.coalesce(F.max("issues"), F.lit(0)).alias("issues"), F.max("last_issue_at").alias("last_issue_at"),
        since.alias("runs_since_issue"), (since > 0).alias("recurs"))


def issue_body_render(spark: SparkSession, folder: str, command: str = iss.FOLLOWUP_COMMAND) -> DataFrame:
    """The complete issue text of every redacted finding, follow-up task included."""
    redacted, _ = _redacted(_findings(spark, folder))
    body = iss.render_body(*map(F.col, ("title", "symptom", "severity")), F.lit(cand.SOURCE_FINDING), *map(F.col, (
        "frequency_in_sample", "mast_taxonomy", "proposed_fix", "evidence_quotes", "session_examples", "pattern_id")), command)
    return redacted.select("run_key", "position", "pattern_id", "title", body.alias("body"))


def issue_followup_block(spark: SparkSession, folder: str, command: str = iss.FOLLOWUP_COMMAND) -> DataFrame:
    """The task for a coding agent that follows from each redacted finding."""
    redacted, _ = _redacted(_findings(spark, folder))
    text = iss.followup(F.col("title"), F.col("symptom"), F.col("proposed_fix"), command)
    return redacted.select("run_key", "position", "pattern_id", text.alias("followup"))


def outbox_denylist_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox body lines matching any denylist pattern."""
    return ob.denylist_hits(read_table(spark, folder, "issue_outbox"), "outbox_id", "body",
                            read_table(spark, folder, "denylist"))


def _record(spark: SparkSession, fields: dict) -> DataFrame:
    names = sorted(fields)
    schema = ", ".join(f"{n} {_spark_type(fields[n])}" for n in names)
    return spark.createDataFrame([tuple(fields[n] for n in names)], schema)


def _spark_type(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if isinstance(value, dict):
        return "map<string,bigint>"
    if isinstance(value, list):
        return "array<string>"
    return "string"


def write_audit(record: DataFrame, folder: str) -> str:
    """Write a run record as one JSON file below ``folder``."""
    record.coalesce(1).write.mode("overwrite").json(folder)
    return folder


def run_summary_record(spark: SparkSession, folder: str, org: str | None = None, as_of: str | None = None,
                       audit_path: str | None = None) -> DataFrame:
    """A findings-only run with lexical dedup and a dry-run outbox, summarised as one record."""
    return full_analysis_run(spark, folder, org=org, as_of=as_of, strategy="flatten-A",
                             dedup_mode="lexical", dry_run=True, audit_path=audit_path)


def full_analysis_run(spark: SparkSession, folder: str, org: str | None = None, as_of: str | None = None,
                      strategy: str = "hybrid", use_clusters: bool = True, dedup_mode: str = "semantic",
                      dry_run: bool = False, audit_path: str | None = None, k: int = 10,
                      limit: int = 50, window: str = "7d", run_key: str | None = None) -> DataFrame:
    """Whole run for one tenant; returns the run record (one row).

    ``run_key`` names the run whose answers are read, by default that of the newest findings answer.
    Findings and cluster names of other runs play no part.

    Stages: rank sessions and write the prompt table (findings bundle, summary digests);
    read the answers; cluster summaries and name the clusters; merge and floor
    candidates; drop those similar to filed issues; redact; append to the outbox; write
    the audit record. Each stage's result is written below a run folder, so later stages
    read it instead of recomputing, and its count is taken once.
    """
    from sessionscope.plans import prompts as pp
    from sessionscope.plans.common import lake_as_of, largest_tenant, transcript_lines
    from sessionscope.plans.sessions import ranked_sessions

    timings: dict[str, float] = {}
    base = run_folder(spark, "run")
    lines = transcript_lines(spark, folder)
    org = org or largest_tenant(lines)
    as_of = as_of or lake_as_of(lines)

    start = time.monotonic()
    ranked = ranked_sessions(lines, org, as_of, window, limit)
    ranked_events = pp.ranked_session_events(lines, org, ranked)
    bundle = pp.top_k_bundle_prompt(spark, folder, org=org, as_of=as_of, window=window, limit=limit, k=k,
                                    ranked=ranked, ranked_events=ranked_events)
    digests = pp.rest_digest_prompts(spark, folder, org=org, as_of=as_of, window=window, limit=limit, k=k,
                                     ranked=ranked, ranked_events=ranked_events)
    prompts = bundle.select(*pp.PROMPT_COLUMNS).unionByName(digests.select(*pp.PROMPT_COLUMNS))
    prompts.write.parquet(f"{base}/prompts")
    prompts = spark.read.parquet(f"{base}/prompts")
    prompt_stats = prompts.groupBy("kind").count().collect()
    per_kind = {r["kind"]: r["count"] for r in prompt_stats}
    timings["prompts_wall_s"] = time.monotonic() - start

    start = time.monotonic()
    answers = read_table(spark, folder, "model_responses")
    run_key = run_key or newest_run(answers)
    answers = answers_of_run(answers, run_key)
    _, rejects = ans.parse_status(answers)
    rejects.write.parquet(f"{base}/warnings")
    failed = spark.read.parquet(f"{base}/warnings").count()
    findings, _ = ans.parse_findings(answers)
    summaries, _ = ans.parse_summaries(answers)
    sources = cand.strategy_sources(strategy, use_clusters, not summaries.isEmpty())
    findings = findings if sources["findings"] else findings.limit(0)
    timings["answers_wall_s"] = time.monotonic() - start

    start = time.monotonic()
    if sources["clusters"]:
        own_sessions = events(lines.where(F.col("org") == org)).where("session_id is not null").select("session_id").distinct()
        clusters = named_clusters(spark, folder, own_sessions, answers)
    else:
        clusters = spark.createDataFrame([], "run_key string, cluster_index int, slug string, name string, "
                                             "description string, frequency bigint, session_ids array<string>")
    merged = cand.apply_floor(cand.merge(findings, clusters))
    merged.write.parquet(f"{base}/candidates")
    merged = spark.read.parquet(f"{base}/candidates")
    before = merged.count()
    timings["cluster_merge_wall_s"] = time.monotonic() - start

    start = time.monotonic()
    titles = read_table(spark, folder, "issue_snapshot").select("title")
    if dedup_mode == "semantic":
        ids = merged.select("pattern_id").distinct()
        kept_ids, _ = dd.semantic_dedup(ids, "pattern_id", read_table(spark, folder, "pattern_vectors"),
                                        read_table(spark, folder, "issue_vectors"))
        kept = merged.join(kept_ids.select("pattern_id"), "pattern_id", "left_semi")
    elif dedup_mode == "lexical":
        kept = dd.lexical_dedup(merged, ["run_key", "pattern_id"], titles)
    else:
        raise ValueError(f"unknown dedup mode {dedup_mode!r}")
    as_findings = kept.select(
        "run_key", F.col("ordinal").alias("position"), "pattern_id", "title", "severity",
        F.col("frequency").alias("frequency_in_sample"), "symptom", "proposed_fix",
        "mast_taxonomy", F.col("examples").alias("session_examples"), "evidence_quotes", "source")
    redacted, counts = cand.redact_findings(as_findings)
    redacted.write.parquet(f"{base}/redacted")
    redacted = spark.read.parquet(f"{base}/redacted")
    after = redacted.count()
    entity_counts = {r["entity"]: int(r["matches"]) for r in counts.collect()}
    timings["dedup_redact_wall_s"] = time.monotonic() - start

    start = time.monotonic()
    issue_input = redacted.groupBy("pattern_id").agg(
        F.min_by(F.struct(*redacted.columns), F.struct("run_key", "position")).alias("f")).select("f.*").select(
        "pattern_id", "title", "severity", "source", F.col("frequency_in_sample").alias("frequency"),
        "symptom", "proposed_fix", F.col("session_examples").alias("examples"), "evidence_quotes", "mast_taxonomy")
    outbox_path = f"{base}/outbox"
    read_table(spark, folder, "issue_outbox").write.parquet(outbox_path)
    appended = ob.append_to_outbox(ob.issue_rows(issue_input), outbox_path, f"{org}@{as_of}", dry_run)
    pending = appended.count()
    timings["outbox_wall_s"] = time.monotonic() - start

    record = {
        "org": org, "as_of": as_of, "run_key": run_key, "strategy": strategy, "dedup_mode": dedup_mode, "dry_run": dry_run,
        "sessions_ranked": int(ranked.count()),
        "findings_prompts": int(per_kind.get("findings", 0)), "summary_prompts": int(per_kind.get("summary", 0)),
        "candidates_before_dedup": int(before), "candidates_after_dedup": int(after),
        "dropped_duplicates": int(before - after), "issues_emitted": 0 if dry_run else int(pending), "issues_pending": int(pending) if dry_run else 0,
        "redacted": {name: entity_counts.get(name, 0) for name, _ in ENTITIES},
        "failed_answers": int(failed), "stage_seconds_json": json.dumps({k2: round(v, 3) for k2, v in timings.items()}),
        "run_folder": base,
    }
    frame = _record(spark, record)
    write_audit(frame, audit_path or f"{base}/audit")
    return frame
