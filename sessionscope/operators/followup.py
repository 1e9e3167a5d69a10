"""Whether work that a session left unfinished was finished in a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.operators.sessions import session_profile


def work_followup(events: DataFrame) -> DataFrame:
    """Every session whose outcome isn't ``task_completed``, with the session that finished the work.

    That is the first later one of the same tenant, developer and project with that outcome: it starts
    after this one ended. ``tries`` counts the later sessions up to it, or all without one, and
    ``wait_hours`` the time until it. Sessions and their ends lie on one timeline per project, so no
    session is joined with all others.
    """
    place = events.where("session_id is not null").groupBy("session_id").agg(F.min_by(F.struct("org", "dev", "proj"), "line_id").alias("at"))
    sessions = session_profile(events).select("session_id", "outcome", "started_at", "ended_at").join(place, "session_id").select(
        "session_id", "at.*", "outcome", "started_at", "ended_at")
    done = F.col("outcome") == "task_completed"
    points = sessions.select("*", F.explode(F.array(F.struct(F.col("started_at").alias("moment"), F.lit(False).alias("is_end")),
                                                    F.struct(F.col("ended_at").alias("moment"), F.lit(True).alias("is_end")))).alias("p"))
    timeline = points.select("*", "p.*").where(F.col("moment").isNotNull() & ~(F.col("is_end") & done))
    order = Window.partitionBy("org", "dev", "proj").orderBy("moment", "is_end", "session_id")
    numbered = timeline.withColumn("number", F.count_if(~F.col("is_end")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    finish = F.when(~F.col("is_end") & done, F.struct("session_id", "started_at", "number"))
    after = order.rowsBetween(1, Window.unboundedFollowing)
    ends = numbered.select("*", F.first(finish, ignorenulls=True).over(after).alias("by"),
                           F.count_if(~F.col("is_end")).over(after).alias("later")).where("is_end")
    found = ends.select("session_id", F.col("by.session_id").alias("finished_by"),
                        F.coalesce(F.col("by.number") - F.col("number"), F.col("later")).alias("tries"),
                        ((F.unix_micros("by.started_at") - F.unix_micros("ended_at")) / 3_600_000_000).alias("wait_hours"))
    return sessions.where(~done).join(found, "session_id", "left").select(
        "session_id", "org", "dev", "proj", "outcome", "ended_at", "finished_by", F.coalesce("tries", F.lit(0)).alias("tries"), "wait_hours")
