"""Streaming 24-hour browser sessions over form posts.

A post may arrive any time after it was sent, and can move every later
session of its browser. So each micro-batch takes the browsers it has posts
of and works out anew, by the batch rule, their sessions from the last one
that began before the earliest new post. Sessions before it stay as they are.
Assignments are kept in buckets by browser, and a batch reads and writes only
the buckets of its own browsers. The result equals the batch rule at any time;
no post is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formfold.operators.sessions import sessionize
from formfold.schema import FORM_POSTS_DDL, FORMS, SESSION_HOURS
from formfold.sources.buckets import BucketedTable
from formfold.sources.storage import materialize
from formfold.sources.tables import stream_source_path

ASSIGNED_DDL = (
    "seq bigint, ts timestamp, browser_id string, session_no int, session_start timestamp, session_start_seq bigint"
)


def session_events(posts: DataFrame) -> DataFrame:
    """Known-form posts without a posted key: ``(seq, ts, browser_id)``."""
    posted = F.col("posted_id")
    return posts.where(
        F.col("form_name").isin(*FORMS) & (posted.isNull() | (posted == "") | (posted == "0"))
    ).select("seq", "ts", "browser_id")


def assignments(spark: SparkSession, out_dir: str) -> BucketedTable:
    """The session of every post so far, in buckets by browser; posts without one are spread by their number."""
    return BucketedTable(spark, out_dir, "coalesce(browser_id, cast(seq AS string))", ASSIGNED_DDL)


def reassign(events: DataFrame, assigned: DataFrame, hours: int = SESSION_HOURS) -> DataFrame:
    """Assignments that change with new ``events``, given those made so far.

    Redelivered posts are left out. Rows of ``assigned`` that keep their
    session are not returned.
    """
    new = materialize(
        events.dropDuplicates(["seq"]).join(assigned.select("seq"), "seq", "left_anti"), "new-session-events"
    )
    earliest = new.where(F.col("browser_id").isNotNull()).groupBy("browser_id").agg(F.min("ts").alias("_earliest"))
    touched = assigned.join(earliest, "browser_id")
    anchors = (
        touched.where(F.col("session_start") < F.col("_earliest"))
        .groupBy("browser_id")
        .agg(F.max(F.struct("session_start", "session_no")).alias("_anchor"))
    )
    again = (
        touched.join(anchors, "browser_id", "left")
        .where(F.col("_anchor").isNull() | (F.col("session_start") >= F.col("_anchor.session_start")))
        .select("seq", "ts", "browser_id")
    )
    numbers = anchors.select("browser_id", (F.col("_anchor.session_no") - 1).alias("_before"))
    return (
        sessionize(materialize(new.unionByName(again), "session-events"), "browser_id", "ts", "seq", hours)
        .join(numbers, "browser_id", "left")
        .select(
            "seq", "ts", "browser_id",
            (F.col("session_no") + F.coalesce("_before", F.lit(0))).cast("int").alias("session_no"),
            "session_start", F.col("session_start_id").alias("session_start_seq"),
        )
    )


def resolved_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every post's session and its key."""
    key = F.sha2(F.concat_ws("/", F.lit("formfold/session"), F.coalesce("browser_id", F.lit("")),
                             F.col("session_start_seq").cast("string")), 256)
    return assignments(spark, out_dir).read(before=1 << 39).select(
        "seq", "browser_id", "session_no", "session_start", key.alias("session_key")
    )


def sessionize_stream(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the session stream over form-post files, keeping the assignments under ``out_dir``."""
    reader = spark.readStream.schema(FORM_POSTS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = session_events(reader.parquet(stream_source_path(posts_path)))

    def write(batch: DataFrame, batch_id: int) -> None:
        table = assignments(batch.sparkSession, out_dir)
        touched = table.touched_by(batch)
        assigned = table.read(batch_id, touched)
        changed = materialize(reassign(batch, assigned), "assignments")
        kept = assigned.join(changed.select("seq"), "seq", "left_anti")
        table.write(kept.unionByName(changed), touched, batch_id)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
