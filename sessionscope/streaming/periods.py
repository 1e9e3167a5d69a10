"""Session metrics over a stream that forget idle sessions.

A landing is what one session brings with one landing time. It counts unless it lands later than the
idle bound after the session's latest event. Landings closer than that bound to the event before them
belong to one period of the session; a later one opens a new period.

Each micro-batch first sums up its landings, then places them with windows over these few rows per
session, behind the open period that earlier batches left. Once the stream has passed the bound, no
landing can join a period any more, so its row leaves the state. Everything is written under the batch
id, so a batch that runs again after a crash replaces its own rows and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionscope.sources.transcripts import events
from sessionscope.streaming.ingest import LINE_SCHEMA, session_metric_updates
from sessionscope.tables import read_or_empty

COUNTS = ["events", "tool_calls", "errors", "output_tokens"]
PERIOD_SCHEMA = ("session_id string, opened_at timestamp, events bigint, tool_calls bigint, errors bigint, "
                 "output_tokens bigint, started_at timestamp, ended_at timestamp")
LATE_SCHEMA = "line_id bigint, session_id string, event_type string, ts timestamp, file_modified timestamp"
WEEK = 7 * 24 * 3600


def _beyond(landed: Column, seen: Column, idle_seconds: int) -> Column:
    """Whether a landing comes after the idle bound; exact seconds, whatever the session's time zone."""
    return F.unix_micros(landed) > F.unix_micros(seen) + F.lit(idle_seconds * 1_000_000)


def place_landings(landings: DataFrame, open_periods: DataFrame, idle_seconds: int = WEEK) -> DataFrame:
    """Landings and open periods in order, each with ``late`` and the ``opened_at`` of its period.

    ``landings`` has the metrics per session_id and file_modified; ``carried`` marks the open periods.
    """
    rows = landings.select("session_id", F.col("file_modified").alias("landed"), *COUNTS, "started_at", "ended_at", F.lit(False).alias("carried"))
    rows = rows.unionByName(open_periods.withColumnRenamed("opened_at", "landed").withColumn("carried", F.lit(True)))
    order = Window.partitionBy("session_id").orderBy(F.col("carried").desc(), "landed")
    rows = rows.withColumn("before", F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    seen = F.greatest("before", "ended_at")
    late = ~F.col("carried") & F.coalesce(_beyond(F.col("landed"), seen, idle_seconds), F.lit(True))
    opens = ~late & F.coalesce(_beyond(F.col("landed"), F.col("before"), idle_seconds), F.lit(True))
    rows = rows.withColumn("late", late).withColumn("opens", opens)
    return rows.withColumn("opened_at", F.last(F.when(F.col("opens"), F.col("landed")), ignorenulls=True).over(order)).drop("before", "opens")


def run_session_periods(spark: SparkSession, landing_path: str, target: str, checkpoint_path: str, idle_seconds: int = WEEK) -> None:
    """Take in every file now in the landing folder and stop; a later call goes on from there.

    Files must arrive in ``file_modified`` order, and lines with equal ``file_modified`` together.
    Below ``target``, ``periods`` gets the periods that each batch changed, ``late`` the events of
    late landings, and ``open`` the state, of which the last two batches are kept. ``target`` and
    ``checkpoint_path`` belong together.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        state = f"{target}/open/{{}}"
        before = (spark.read.schema(PERIOD_SCHEMA).parquet(state.format((batch_id - 1) % 2)) if batch_id
                  else spark.createDataFrame([], PERIOD_SCHEMA))
        placed = place_landings(session_metric_updates(batch, ("session_id", "file_modified")), before, idle_seconds).persist()
        try:
            periods = placed.where(~F.col("late")).groupBy("session_id", "opened_at").agg(
                *(F.sum(name).alias(name) for name in COUNTS), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                F.bool_or(~F.col("carried")).alias("changed"))
            periods.where("changed").drop("changed").withColumn("updated_in", F.lit(batch_id).cast("long")).write.mode(
                "overwrite").parquet(f"{target}/periods/batch={batch_id}")
            now = batch.agg(F.max("file_modified")).first()[0]
            still_open = F.lit(True) if now is None else ~_beyond(F.lit(now), F.col("ended_at"), idle_seconds)
            periods.where(still_open).drop("changed").write.mode("overwrite").parquet(state.format(batch_id % 2))
            late = placed.where("late").select("session_id", F.col("landed").alias("file_modified"))
            if not late.isEmpty():
                events(batch).join(late, ["session_id", "file_modified"], "left_semi").select(
                    "line_id", "session_id", "event_type", "ts", "file_modified").write.mode("overwrite").parquet(f"{target}/late/batch={batch_id}")
        finally:
            placed.unpersist()

    query = (spark.readStream.schema(LINE_SCHEMA).parquet(landing_path).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


def session_periods(spark: SparkSession, target: str) -> DataFrame:
    """Every period of every session so far, as its last batch left it."""
    updates = read_or_empty(spark, f"{target}/periods", f"{PERIOD_SCHEMA}, updated_in bigint")
    latest = F.max_by(F.struct(*COUNTS, "started_at", "ended_at"), "updated_in").alias("m")
    return updates.groupBy("session_id", "opened_at").agg(latest).select("session_id", "opened_at", "m.*")


def late_events(spark: SparkSession, target: str) -> DataFrame:
    """The events of all landings that came too late to count."""
    return read_or_empty(spark, f"{target}/late", LATE_SCHEMA)
