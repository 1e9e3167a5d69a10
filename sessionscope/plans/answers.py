"""Answer jobs: the model's answers read back as typed tables, and summary clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscope.functions.jsontext import extract_json
from sessionscope.functions.text import slugify
from sessionscope.operators import answers as ans
from sessionscope.operators import clustering as cl
from sessionscope.operators.candidates import SOURCE_CLUSTER, SOURCE_FINDING, strategy_sources
from sessionscope.operators.evidence import check_evidence
from sessionscope.plans.common import transcript_events
from sessionscope.session import run_folder
from sessionscope.tables import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_responses")


def lenient_json_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON object found in every model answer, with a status."""
    return extract_json(responses(spark, folder)).select("response_id", "json", "status")


def findings_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed findings of the valid findings answers (an invalid finding voids its answer)."""
    findings, _ = ans.parse_findings(responses(spark, folder))
    return findings


def findings_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Findings answers that yielded nothing, with the reason (the warnings of the ingest)."""
    _, rejects = ans.parse_findings(responses(spark, folder))
    return rejects


def summary_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed per-session summaries."""
    summaries, _ = ans.parse_summaries(responses(spark, folder))
    return summaries


def cluster_name_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Name and description per cluster-naming answer."""
    return ans.parse_cluster_names(responses(spark, folder))


def cluster_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern id slug of every cluster name."""
    return ans.cluster_slugs(ans.parse_cluster_names(responses(spark, folder)))


def response_parse_status(spark: SparkSession, folder: str) -> DataFrame:
    """Completed and failed answers per kind."""
    status, _ = ans.parse_status(responses(spark, folder))
    return status


def response_parse_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """One warning row per failed answer, with its key and reason."""
    _, warnings = ans.parse_status(responses(spark, folder))
    return warnings


def prompt_table_roundtrip(spark: SparkSession, folder: str, orphans_path: str | None = None) -> DataFrame:
    """Every written prompt with the state of its answers.

    Answers that belong to no prompt are written to ``orphans_path``, by default a fresh folder
    below the checkpoint root.
    """
    prompts, orphans = ans.match_prompts(read_table(spark, folder, "run_prompts"), read_table(spark, folder, "run_answers"))
    orphans.write.parquet(orphans_path or run_folder(spark, "answers-without-prompt"))
    return prompts


def finding_evidence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote that a finding rests on, with the sessions and lines it stands in; invented ones have none."""
    findings, _ = ans.parse_findings(read_table(spark, folder, "run_answers"), keep=("response_id",))
    return check_evidence(findings, transcript_events(spark, folder))


def candidate_comparison_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text by which every finding and every named cluster is compared with filed issues."""
    findings, _ = ans.parse_findings(responses(spark, folder))
    names = ans.parse_cluster_names(responses(spark, folder))
    return findings.select(
        "run_key", F.lit(SOURCE_FINDING).alias("source"), "position", "pattern_id",
        F.concat("title", F.lit(". "), "symptom").alias("text")).unionByName(names.select(
            "run_key", F.lit(SOURCE_CLUSTER).alias("source"), F.col("cluster_index").alias("position"),
            slugify(F.col("name")).alias("pattern_id"), F.concat("name", F.lit(". "), "description").alias("text")))


def embedding_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text every summary is embedded from."""
    summaries, _ = ans.parse_summaries(responses(spark, folder))
    return ans.embedding_text(summaries)


def tfidf_fallback_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF vectors of the summary embedding texts, for runs without given vectors."""
    summaries, _ = ans.parse_summaries(responses(spark, folder))
    return cl.tfidf_vectors(ans.embedding_text(summaries), ["session_id", "attempt"])


def text_summary_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of session summaries by wording, for runs without vectors, with the terms that mark each."""
    answers = responses(spark, folder)
    summaries, _ = ans.parse_summaries(answers, ("response_id",))
    latest = summaries.groupBy("session_id").agg(F.max_by(F.struct(*summaries.columns), F.struct("attempt", "response_id")).alias("s"))
    return cl.text_groups(ans.embedding_text(latest.select("s.*")).select("session_id", "text"))


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return cl.summary_points(read_table(spark, folder, "summary_vectors"))


def cluster_count_rule(spark: SparkSession, folder: str, sessions: DataFrame | None = None) -> DataFrame:
    """Number of summaries, the cluster count k and whether clustering runs; of ``sessions`` only if given."""
    vectors = read_table(spark, folder, "summary_vectors")
    if sessions is not None:
        vectors = vectors.join(sessions, "session_id", "left_semi")
    n = vectors.agg(F.count_distinct("session_id").alias("n"))
    return n.select("n", cl.cluster_count(F.col("n")).alias("k"), cl.clustering_enabled(F.col("n")).alias("enabled"))


def _cluster_plan(spark: SparkSession, folder: str, sessions: DataFrame | None = None) -> tuple[DataFrame, int | None]:
    points = _points(spark, folder)
    if sessions is not None:
        points = points.join(sessions, "session_id", "left_semi")
    row = cluster_count_rule(spark, folder, sessions).first()
    if row is None or not row["enabled"]:
        return points, None
    return points, int(row["k"])


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every summarised session by k-means, with its distance to the group mean."""
    points, k = _cluster_plan(spark, folder)
    if k is None:
        return spark.createDataFrame([], "session_id string, cluster int, distance double")
    return cl.kmeans_assign(points, k)


def cluster_groups(spark: SparkSession, folder: str, sessions: DataFrame | None = None) -> DataFrame:
    """Kept groups (at least 3 members) of the summary clustering, of ``sessions`` only if given."""
    points, k = _cluster_plan(spark, folder, sessions)
    if k is None:
        return spark.createDataFrame([], "cluster_id int, frequency bigint, session_ids array<string>")
    assigned = cl.kmeans_assign(points, k)
    return cl.cluster_groups(assigned.join(points.select("session_id"), "session_id"))


def summary_clustering_run(spark: SparkSession, folder: str) -> DataFrame:
    """Kept summary clusters with their members."""
    return cluster_groups(spark, folder)


def cluster_naming_prompts(spark: SparkSession, folder: str, run_key: str = "clusters") -> DataFrame:
    """One naming prompt per kept cluster."""
    groups = cluster_groups(spark, folder)
    summaries, _ = ans.parse_summaries(responses(spark, folder))
    return cl.naming_prompts(groups.withColumn("run_key", F.lit(run_key)), summaries).drop("run_key", "session_ids")


def strategy_gate(spark: SparkSession, folder: str, use_clusters: bool = True) -> DataFrame:
    """For every strategy: which sources it uses, given the answers and summaries at hand."""
    summaries, _ = ans.parse_summaries(responses(spark, folder))
    findings, _ = ans.parse_findings(responses(spark, folder))
    counts = summaries.agg(F.count("*").alias("summaries")).crossJoin(
        findings.agg(F.count("*").alias("findings")))
    row = counts.first()
    rows = []
    for strategy in ("hybrid", "flatten-A", "map-reduce-B", "cluster-D"):
        chosen = strategy_sources(strategy, use_clusters, row["summaries"] > 0)
        rows.append((strategy, use_clusters, chosen["findings"], chosen["summaries"], chosen["clusters"],
                     int(row["findings"]) if chosen["findings"] else 0,
                     int(row["summaries"]) if chosen["summaries"] else 0))
    return spark.createDataFrame(rows, "strategy string, use_clusters boolean, findings boolean, summaries boolean, "
                                       "clusters boolean, finding_rows bigint, summary_rows bigint")
