"""Incremental ingest of the transcript lake with Structured Streaming.

Transcript lines land as Parquet files in a landing folder. The file source reads them
oldest first, a bounded number of files per micro-batch; progress lives in the checkpoint
folder, so a stopped job restarts where it left off.

Each micro-batch is written through ``foreachBatch`` into a folder named after its batch
id, replacing whatever a failed attempt of the same batch left there: a batch replayed
after a crash rewrites the same rows instead of adding them twice. Nothing is dropped as
late: ingest has no watermark, so files that land days after their events still count.

Session metrics are a stateful streaming aggregate keyed by session. The state store keeps
one small row per session; each micro-batch emits the sessions it changed, and the table of
record keeps the newest row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionscope.operators.blocks import explode_blocks
from sessionscope.sources.transcripts import parse_heads, parse_lines

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("org", T.StringType()),
    T.StructField("dev", T.StringType()), T.StructField("proj", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("file_modified", T.TimestampType()), T.StructField("line", T.StringType()),
])


#: Files that a micro-batch takes for each core, so that all cores have work and its size stays bounded.
FILES_PER_CORE = 4


def landing_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transcript lines as a stream over the landing folder, oldest files first.

    A micro-batch takes ``max_files_per_trigger`` files, by default some for every core of the session.
    """
    max_files_per_trigger = max_files_per_trigger or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing_path))


def _write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    frame.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def run_ingest(spark: SparkSession, landing_path: str, events_path: str, quarantine_path: str,
               checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest every file now in the landing folder (in as many micro-batches as needed)
    and stop. Calling it again later picks up only files that landed since."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_heads(batch).drop("v").persist()  # only what is written below
        try:
            _write_batch(parsed.where(F.col("is_event")).select(
                "line_id", "org", "dev", "proj", "session_id", "event_type", "ts", "is_meta", "stop_reason"),
                events_path, batch_id)
            _write_batch(parsed.where(~F.col("is_event")).select(
                "line_id", "org", "dev", "proj", "file_name", "line_no", "line"), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    query = (landing_stream(spark, landing_path, max_files_per_trigger).writeStream
             .foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_table_of_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of all batch folders written so far (empty with ``schema`` before any)."""
    try:
        return spark.read.parquet(path).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


EVENT_TABLE_SCHEMA = ("line_id bigint, org string, dev string, proj string, session_id string, "
                      "event_type string, ts timestamp, is_meta boolean, stop_reason string")
QUARANTINE_SCHEMA = "line_id bigint, org string, dev string, proj string, file_name string, line_no bigint, line string"


def session_metric_updates(lines: DataFrame, by: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Metrics of transcript lines, a stream or not, per session or by the columns ``by``."""
    ev = parse_lines(lines).where(F.col("is_event") & F.col("session_id").isNotNull())
    rows = explode_blocks(ev, keep=[*by, "ts", "event_type", "output_tokens"], outer=True)
    ev_row = F.col("pos").isNull() | (F.col("pos") == 0)
    assistant = F.col("event_type") == "assistant"
    user = F.col("event_type") == "user"
    return rows.groupBy(*by).agg(
        F.sum(F.when(ev_row, 1).otherwise(0)).cast("bigint").alias("events"),
        F.sum(F.when(assistant & (F.col("block_type") == "tool_use"), 1).otherwise(0)).cast("bigint").alias("tool_calls"),
        F.sum(F.when(user & (F.col("block_type") == "tool_result") & F.col("is_error"), 1).otherwise(0))
        .cast("bigint").alias("errors"),
        F.sum(F.when(assistant & ev_row, F.col("output_tokens")).otherwise(0)).cast("bigint").alias("output_tokens"),
        F.min(F.when(ev_row, F.col("ts"))).alias("started_at"),
        F.max(F.when(ev_row, F.col("ts"))).alias("ended_at"),
    )


def run_session_metrics(spark: SparkSession, landing_path: str, updates_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Fold every file now in the landing folder into the per-session state and stop.

    Each micro-batch writes the sessions it changed, tagged with the batch id.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("updated_in", F.lit(batch_id).cast("bigint")), updates_path, batch_id)

    query = (session_metric_updates(landing_stream(spark, landing_path, max_files_per_trigger))
             .writeStream.outputMode("update")
             .foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_session_metrics(spark: SparkSession, updates_path: str) -> DataFrame:
    """The newest row of every session among the written updates."""
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy("session_id").agg(F.max_by(F.struct(
        "events", "tool_calls", "errors", "output_tokens", "started_at", "ended_at"), "updated_in").alias("m"))
    return latest.select("session_id", "m.*")
