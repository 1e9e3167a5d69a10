"""The issue outbox: rendered issues appended once per pattern id, and the denylist gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionscope.functions.text import strip_ws
from sessionscope.operators.issues import ISSUE_LABEL, render_body
from sessionscope.session import materialise

OUTBOX_COLUMNS = ["outbox_id", "run_id", "pattern_id", "title", "label", "body", "emitted_at"]


def issue_rows(candidates: DataFrame, label: str = ISSUE_LABEL) -> DataFrame:
    """Title, label and rendered body of every candidate."""
    body = render_body(F.col("title"), F.col("symptom"), F.col("severity"), F.col("source"), F.col("frequency"),
                       F.col("mast_taxonomy"), F.col("proposed_fix"), F.col("evidence_quotes"),
                       F.col("examples"), F.col("pattern_id"))
    return candidates.select("pattern_id", "title", F.lit(label).alias("label"), body.alias("body"))


def pending_issues(rows: DataFrame, outbox: DataFrame) -> DataFrame:
    """Rows whose pattern id is not in the outbox yet (exact match)."""
    return rows.join(outbox.select("pattern_id").distinct(), "pattern_id", "left_anti")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def append_to_outbox(rows: DataFrame, outbox_path: str, run_id: str, dry_run: bool = False) -> DataFrame:
    """Append the rows not yet in the outbox table at ``outbox_path``; return what was added.

    The anti-join against the table as it stands makes a rerun add nothing. A dry run
    computes the rows but writes nothing.
    """
    spark = rows.sparkSession
    exists = _path_exists(spark, outbox_path)
    current = spark.read.parquet(outbox_path) if exists else None
    pending = pending_issues(rows, current) if current is not None else rows
    if dry_run:
        return pending
    start = current.agg(F.max("outbox_id")).first()[0] if current is not None else None
    start = (start if start is not None else -1) + 1
    # Bodies stay in their partitions; only the count of each one's rows goes to number them.
    fixed = materialise(pending.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)))
    sizes = fixed.groupBy("_part").agg(F.count("*").alias("_size"), F.min("_at").alias("_first"))
    earlier = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    numbered = fixed.join(F.broadcast(sizes.select("_part", "_first", earlier.alias("_earlier"))), "_part")
    new_rows = numbered.select(
        (F.lit(start) + F.col("_earlier") + F.col("_at") - F.col("_first")).cast("bigint").alias("outbox_id"), F.lit(run_id).alias("run_id"),
        "pattern_id", "title", "label", "body", F.current_timestamp().alias("emitted_at"))
    # The rows to add are fixed before the table they were computed against changes.
    materialised = materialise(new_rows)
    materialised.write.mode("append").parquet(outbox_path)
    return materialised.select("pattern_id", "title", "label", "body")


def denylist_patterns(denylist: DataFrame) -> DataFrame:
    """Pattern lines that are neither blank nor ``#`` comments."""
    p = strip_ws(F.col("pattern"))
    return denylist.where((p != "") & ~p.startswith("#")).select("line_no", "pattern")


def denylist_hits(texts: DataFrame, id_col: str, text_col: str, denylist: DataFrame) -> DataFrame:
    """Lines of ``text_col`` (split on ``\\n``, numbered from 1) matching any denylist pattern.

    The patterns fold into one case-insensitive alternation in a one-row aggregate that
    is joined to every line, so the pattern list never passes through the driver.
    """
    alternation = denylist_patterns(denylist).agg(
        F.concat(F.lit("(?i)"), F.array_join(F.transform(F.collect_list("pattern"),
                                                          lambda p: F.concat(F.lit("(?:"), p, F.lit(")"))), "|"))
        .alias("rx"), F.count("*").alias("n"))
    lines = texts.select(id_col, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("i", "line"))
    joined = lines.crossJoin(F.broadcast(alternation.where(F.col("n") > 0)))
    return joined.where(F.expr("line rlike rx")).select(
        id_col, (F.col("i") + 1).cast("int").alias("line_no"), "line")
