"""Shared inputs of the jobs: the transcript lines, the snapshot instant, the default tenant."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscope.sources.transcripts import events
from sessionscope.tables import read_table, spread_scan


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def transcript_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The transcript lines, spread over the session's cores when the scan is small."""
    return spread_scan(read_table(spark, folder, "transcript_lines"))


def transcript_events(spark: SparkSession, folder: str) -> DataFrame:
    return events(transcript_lines(spark, folder))


def lake_as_of(lines: DataFrame) -> str:
    """The lake's snapshot instant: when its newest file landed (ISO-8601, UTC).

    Used as ``as_of`` when a job is not given one, so windows are reproducible for a
    given snapshot. Reads one timestamp column. An empty lake has no events at any time; its
    instant is the epoch.
    """
    return newest(lines, "file_modified") or EPOCH.isoformat()


def newest(df: DataFrame, column: str) -> str | None:
    """The newest timestamp of a column in ISO-8601 and UTC, whatever zone this machine is in."""
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    if micros is None:
        return None
    return (EPOCH + timedelta(microseconds=micros)).isoformat()


def largest_tenant(lines: DataFrame) -> str:
    """The org holding the most lines (ties by name), the default tenant of a job; '' in an empty lake."""
    row = lines.groupBy("org").count().orderBy(F.col("count").desc(), F.col("org")).first()
    return row["org"] if row else ""
