"""An event table that takes each form-success event once, and daily counts kept on top of it.

Events are stored by batch and day. A redelivered post has the time of the
first copy, so a batch is compared only with the stored events of its own
days, and only the counts of these days are worked out again. Each batch
writes folders of its own, which a retry replaces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formfold.functions.times import utc_wall
from formfold.operators.projection import success_events
from formfold.schema import FORM_POSTS_DDL
from formfold.sources.storage import materialize, read_batches, write_snapshot
from formfold.sources.tables import stream_source_path

EVENTS_DDL = (
    "seq bigint, event_ts timestamp, event string, form_label string, page_path string, browser_id string, event_date date"
)
COUNTS_DDL = "event_date date, form_label string, n_events bigint, n_browsers bigint"


def event_table(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """All events so far, each once."""
    return read_batches(spark, os.path.join(out_dir, "events"), EVENTS_DDL, before)


def add_success_events(posts: DataFrame, out_dir: str, batch_id: int) -> None:
    """Add the events of ``posts`` that the event table lacks, and count their days anew."""
    spark = posts.sparkSession
    events = success_events(posts, "browser_id").withColumn("event_date", F.to_date(utc_wall(F.col("event_ts"))))
    events = materialize(events, "success-events")
    days = [r[0] for r in events.select("event_date").distinct().collect()]  # calendar days
    earlier = event_table(spark, out_dir, before=batch_id).where(F.col("event_date").isin(days))
    new = events.join(earlier.select("event_date", "seq"), ["event_date", "seq"], "left_anti")
    path = os.path.join(out_dir, "events")
    write_snapshot(new.select(*events.columns), path, batch_id, partition_by=["event_date"])
    known = event_table(spark, out_dir, before=batch_id + 1).where(F.col("event_date").isin(days))
    counts = known.groupBy("event_date", "form_label").agg(
        F.count("*").alias("n_events"), F.countDistinct("browser_id").alias("n_browsers")
    )
    write_snapshot(counts, os.path.join(out_dir, "counts"), batch_id)


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(event_date, form_label, n_events, n_browsers)`` by the latest count of each day."""
    counts = read_batches(spark, os.path.join(out_dir, "counts"), f"{COUNTS_DDL}, batch bigint")
    latest = counts.groupBy("event_date").agg(F.max("batch").alias("batch"))
    return counts.join(latest, ["event_date", "batch"]).drop("batch")


def stream_success_events(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds the events of form-post files as they arrive.

    With ``available_now`` it takes in everything present and stops.
    """
    reader = spark.readStream.schema(FORM_POSTS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(stream_source_path(posts_path)).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: add_success_events(batch, out_dir, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
