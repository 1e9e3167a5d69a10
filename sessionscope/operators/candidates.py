"""Candidates: findings and named clusters merged on pattern id, floored, gated, redacted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.functions.redaction import ENTITIES, entity_counts, redact

SOURCE_FINDING = "opus_top_k"
SOURCE_CLUSTER = "cluster"
STOCK_CLUSTER_FIX = "Investigate the sessions of this cluster and address the shared pattern."
STRATEGIES = ("hybrid", "flatten-A", "map-reduce-B", "cluster-D")


def merge(findings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge a run's findings and clusters on pattern id.

    ``findings``: run_key, position, pattern_id, title, severity, frequency_in_sample,
    symptom, proposed_fix, session_examples, evidence_quotes, mast_taxonomy.
    ``clusters``: run_key, cluster_index, slug, name, description, frequency, session_ids.

    A later duplicate finding replaces the earlier one's fields and keeps its position;
    clusters sharing a slug add up; a finding whose id a cluster shares keeps its source
    and adds the clusters' frequency. Order: findings by first position, then new
    cluster ids by cluster order.
    """
    f_fields = F.struct("title", "severity", "frequency_in_sample", "symptom", "proposed_fix",
                        "session_examples", "evidence_quotes", "mast_taxonomy")
    f = findings.groupBy("run_key", "pattern_id").agg(
        F.min("position").alias("f_first"), F.max_by(f_fields, "position").alias("f"))
    c_fields = F.struct("name", "description", "session_ids")
    c = clusters.groupBy("run_key", F.col("slug").alias("pattern_id")).agg(
        F.min("cluster_index").alias("c_first"), F.min_by(c_fields, "cluster_index").alias("c"),
        F.sum("frequency").alias("c_frequency"))
    merged = f.join(c, ["run_key", "pattern_id"], "full_outer")
    is_finding = F.col("f").isNotNull()
    out = merged.select(
        "run_key", "pattern_id",
        F.when(is_finding, F.lit(SOURCE_FINDING)).otherwise(F.lit(SOURCE_CLUSTER)).alias("source"),
        F.when(is_finding, F.col("f.title")).otherwise(F.col("c.name")).alias("title"),
        F.when(is_finding, F.col("f.severity")).otherwise(F.lit("medium")).alias("severity"),
        (F.coalesce(F.col("f.frequency_in_sample"), F.lit(0)) + F.coalesce(F.col("c_frequency"), F.lit(0)))
        .cast("bigint").alias("frequency"),
        F.when(is_finding, F.col("f.symptom")).otherwise(F.col("c.description")).alias("symptom"),
        F.when(is_finding, F.col("f.proposed_fix")).otherwise(F.lit(STOCK_CLUSTER_FIX)).alias("proposed_fix"),
        F.when(is_finding, F.col("f.session_examples")).otherwise(F.slice(F.col("c.session_ids"), 1, 3)).alias("examples"),
        F.when(is_finding, F.col("f.evidence_quotes")).otherwise(F.array().cast("array<string>")).alias("evidence_quotes"),
        F.when(is_finding, F.col("f.mast_taxonomy")).alias("mast_taxonomy"),
        F.struct((~is_finding).cast("int").alias("new_cluster"),
                 F.when(is_finding, F.col("f_first")).otherwise(F.col("c_first")).alias("at")).alias("_order"),
    )
    return out


def apply_floor(candidates: DataFrame, finding_floor: int = 2, cluster_floor: int = 3) -> DataFrame:
    """Keep clusters seen ``cluster_floor`` times and everything else ``finding_floor`` times,
    then number the survivors of each run in merge order."""
    floor = F.when(F.col("source") == SOURCE_CLUSTER, F.lit(cluster_floor)).otherwise(F.lit(finding_floor))
    kept = candidates.where(F.col("frequency") >= floor)
    w = Window.partitionBy("run_key").orderBy("_order")
    return kept.withColumn("ordinal", (F.row_number().over(w) - 1).cast("int")).drop("_order")


def strategy_sources(strategy: str, use_clusters: bool, summaries_available: bool) -> dict[str, bool]:
    """Which candidate sources a run uses.

    ``hybrid`` takes all; ``flatten-A`` findings only; ``map-reduce-B`` summaries only (no
    candidates of their own); ``cluster-D`` summaries and clusters. Clusters also need the
    flag and at least one summary.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    findings = strategy in ("hybrid", "flatten-A")
    summaries = strategy in ("hybrid", "map-reduce-B", "cluster-D")
    clusters = strategy in ("hybrid", "cluster-D") and use_clusters and summaries_available
    return {"findings": findings, "summaries": summaries, "clusters": clusters}


def redact_findings(findings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Findings with title, symptom, fix and quotes redacted, and per-entity raw match counts.

    Counts are taken on the original texts, before any replacement, over the whole input.
    """
    redacted = findings.withColumn("title", redact(F.col("title"))) \
        .withColumn("symptom", redact(F.col("symptom"))) \
        .withColumn("proposed_fix", redact(F.col("proposed_fix"))) \
        .withColumn("evidence_quotes", F.transform("evidence_quotes", lambda q: redact(q)))
    texts = findings.select(F.explode(F.concat(
        F.array("title", "symptom", "proposed_fix"),
        F.coalesce(F.col("evidence_quotes"), F.array().cast("array<string>")))).alias("text"))
    counted = texts.select(*[c.alias(n) for n, c in entity_counts(F.col("text")).items()])
    totals = counted.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n, _ in ENTITIES])
    counts = totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("entity"), F.col(n).cast("bigint").alias("matches")) for n, _ in ENTITIES])).alias("e")
    ).select("e.entity", "e.matches")
    return redacted, counts
