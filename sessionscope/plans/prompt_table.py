"""The prompt table of every tenant's run: transcript bundle, session digests and cluster naming.

One job ranks, renders and clusters all tenants together. The table is partitioned by run and kind, and a
rerun replaces the partitions that it writes: its own prompts, and no other run's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionscope.operators import clustering as cl
from sessionscope.operators import sessions as ops
from sessionscope.operators.answers import parse_summaries
from sessionscope.plans.common import newest, transcript_lines
from sessionscope.plans.prompts import bundle_text, digest_text, fitted_bundle, rest_compact_rows
from sessionscope.session import materialise, run_folder
from sessionscope.sources.transcripts import events, in_window
from sessionscope.tables import read_or_empty, read_table

PROMPT_SCHEMA = "run_id string, kind string, key string, session_ids array<string>, prompt_text string"


def write_prompts(prompts: DataFrame, path: str) -> None:
    """Put prompts (``PROMPT_SCHEMA``) into the table at ``path``, in place of those of the same run and kind."""
    prompts.write.partitionBy("run_id", "kind").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def read_prompts(spark: SparkSession, path: str) -> DataFrame:
    """The prompt table at ``path``; run ids stay text."""
    return read_or_empty(spark, path, PROMPT_SCHEMA)


def tenant_prompts(lines: DataFrame, vectors: DataFrame, summaries: DataFrame, as_of: str, window: str = "7d",
                   limit: int = 50, k: int = 10) -> DataFrame:
    """The prompts of every tenant with a ranked session; the run id is the tenant's name.

    A tenant's prompts rest on its own lines alone, also where two tenants share a session id.
    """
    ev = ops.by_tenant(events(lines))
    profile = ops.session_profile(ev.where(in_window(as_of, window))).where("not self_ref")
    place = F.row_number().over(Window.partitionBy("org").orderBy(*ops.rank_order()))
    ranked = materialise(profile.withColumn("score", ops.score_of(profile)).withColumn("rank", place.cast("int")).where(F.col("rank") <= limit))
    own = materialise(ev.join(ranked.select("session_id"), "session_id", "left_semi"))
    known = ranked.select("session_id", "org", "rank", ops.own_session_id().alias("own_id"))

    def plain(text: str):
        """The text with the session's own id in its heading and last line."""
        return F.replace(text, F.concat(F.lit("SESSION "), "session_id"), F.concat(F.lit("SESSION "), "own_id"))

    bundle = fitted_bundle(lines, "", as_of, window, limit, k, ranked=ranked, ranked_events=own)
    bundle = bundle.join(known.select("session_id", "org", "own_id"), "session_id").withColumn("text", plain("text"))
    findings = bundle_text(bundle.withColumn("session_id", F.col("own_id")), by=["org"]).select(
        F.col("org").alias("run_id"), F.lit("findings").alias("kind"), F.col("org").alias("key"), "session_ids", "prompt_text")
    digests = digest_text(rest_compact_rows(lines, "", as_of, window, limit, k, ranked=ranked, ranked_events=own)).join(known, "session_id")
    digests = digests.select(F.col("org").alias("run_id"), F.lit("summary").alias("kind"), F.col("own_id").alias("key"),
                             F.array("own_id").alias("session_ids"), plain("prompt_text").alias("prompt_text"))
    rest = known.where(F.col("rank") > k).select("org", F.col("own_id").alias("session_id"))
    groups = cl.group_ranked(cl.summary_points(vectors).join(rest, "session_id"))
    naming = cl.naming_prompts(groups.withColumnRenamed("org", "run_key"), summaries).select(
        F.col("run_key").alias("run_id"), "kind", "key", "session_ids", "prompt_text")
    return findings.unionByName(digests).unionByName(naming)


def prompt_table_refresh(spark: SparkSession, folder: str, path: str | None = None, as_of: str | None = None) -> DataFrame:
    """Write every tenant's prompts into the table at ``path``; return its bundles and digests.

    ``path`` is by default a fresh folder below the checkpoint root, ``as_of`` the latest event's time.
    """
    lines = transcript_lines(spark, folder)
    as_of = as_of or newest(events(lines), "ts")
    path = path or run_folder(spark, "prompt-table")
    if as_of:
        summaries, _ = parse_summaries(read_table(spark, folder, "model_responses"))
        write_prompts(tenant_prompts(lines, read_table(spark, folder, "summary_vectors"), summaries, as_of), path)
    return read_prompts(spark, path).where("kind != 'cluster_name'")
