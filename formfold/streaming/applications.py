"""Keeping the application table current from streams of form posts and
accept requests.

Both inputs are read as one file stream (posts and request bodies tagged and
unioned), processed in micro-batches with ``foreachBatch``:

* posts become patches (the batch jobs' code); request bodies are parsed and
  appended to a request log; the ``seq`` numbers seen are kept as ranges, so a
  redelivered row is quarantined, not applied twice;
* the keys touched by the batch are merged from the base table, the batch's
  own writes and the earlier writes that still matter. These are kept by key,
  in buckets, and only the buckets of touched keys are read and written. So
  payload, status and audit times do not depend on batch boundaries or arrival
  order, and no patch is read again;
* ids of new keys are re-ranked over a registry of new keys (one row per
  key), so they follow first-patch order even when posts arrive late;
* the result is written as a new complete snapshot folder per batch id.

Every output is written under a folder named by the batch id and replaced
when Spark retries that batch after a restart, so a replay neither loses
nor applies a row twice. The stream's own checkpoint records progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formfold.functions.times import utc_wall
from formfold.operators.accept import accept_applications, first_accepts
from formfold.operators.intervals import RANGES_DDL, not_in_ranges, with_numbers
from formfold.operators.merge import insert_ranks, max_application_id, merge_rows, writes_that_matter
from formfold.operators.patches import as_patches, explode_patches
from formfold.plans.intake import prepare_intake
from formfold.schema import (
    ACCEPT_BODIES_DDL,
    APPLICATION_NAMES,
    DEFAULT_BASE_URL,
    FORM_POSTS_DDL,
)
from formfold.sources.accept_requests import read_accept_requests
from formfold.sources.buckets import BucketedTable
from formfold.sources.form_posts import known_form
from formfold.sources.storage import exists, latest_snapshot, list_dir, materialize, snapshot_name, write_snapshot
from formfold.sources.tables import stream_source_path

WRITES_DDL = "submission_id string, seq bigint, ts timestamp, column string, value string"


def tagged_stream(spark: SparkSession, posts_path: str, bodies_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Form posts and accept bodies as one stream of ``(kind, seq, ts, post, body)``."""
    def reader(ddl: str):
        r = spark.readStream.schema(ddl)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r

    posts = reader(FORM_POSTS_DDL).parquet(stream_source_path(posts_path))
    bodies = reader(ACCEPT_BODIES_DDL).parquet(stream_source_path(bodies_path))
    post_cols = posts.columns
    return posts.select(
        F.lit("post").alias("kind"), "seq", "ts", F.struct(*post_cols).alias("post"),
        F.lit(None).cast("string").alias("body"),
    ).unionByName(
        bodies.select(
            F.lit("accept").alias("kind"), "seq", "ts",
            F.lit(None).cast(posts.select(F.struct(*post_cols).alias("p")).schema["p"].dataType).alias("post"),
            "body",
        )
    )


class ApplicationStream:
    """State folders and the per-batch update of the streaming table."""

    def __init__(self, spark: SparkSession, base_apps: DataFrame, temp_files: DataFrame, registry: DataFrame,
                 out_dir: str, base_url: str = DEFAULT_BASE_URL):
        self.spark = spark
        self.base_apps = base_apps
        self.temp_files = temp_files
        self.registry = registry
        self.out_dir = out_dir
        self.base_url = base_url
        self.base_max_id = max_application_id(base_apps)
        self.writes = BucketedTable(spark, os.path.join(out_dir, "writes"), "submission_id", WRITES_DDL)

    def path(self, *parts: str) -> str:
        return os.path.join(self.out_dir, *parts)

    def _log(self, name: str, batch_id: int) -> str:
        return self.path(name, snapshot_name(batch_id))

    def _read_log(self, name: str, batch_id: int, ddl: str) -> DataFrame:
        # Every batch folder up to this one; later folders (left by a batch
        # that failed after writing) are ignored.
        keep = [n for n in list_dir(self.spark, self.path(name)) if n.startswith("batch=") and n <= snapshot_name(batch_id)]
        if not keep:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(*[self.path(name, n) for n in keep])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.persist()
        seen_before = self._read_log_latest("seen", batch_id - 1, RANGES_DDL)
        copies = batch.groupBy("kind", "seq").agg(F.count(F.lit(1)).alias("n"))
        fresh_seqs = materialize(not_in_ranges(copies, seen_before).select("kind", "seq"), "fresh-numbers")

        posts = batch.where(F.col("kind") == "post").join(fresh_seqs, ["kind", "seq"], "left_semi").select("post.*")
        bodies = batch.where(F.col("kind") == "accept").join(fresh_seqs, ["kind", "seq"], "left_semi").select(
            "seq", "ts", "body"
        )
        new_patches = prepare_intake(posts, self.temp_files, self.registry, self.base_url, stage=True).patches
        requests = read_accept_requests(bodies)
        requests.write.mode("overwrite").parquet(self._log("requests", batch_id))
        write_snapshot(with_numbers(seen_before, fresh_seqs), self.path("seen"), batch_id)

        # Quarantine, one row per post or request of the batch: those that write
        # nothing with their reason, then those that only came again.
        reason = F.when(known_form(), F.lit("empty_patch")).otherwise(F.lit("unknown_form"))
        empty_posts = (
            posts.groupBy("seq").agg(F.first("form_name").alias("form_name"))
            .join(new_patches.select("seq"), "seq", "left_anti")
            .select(F.lit("post").alias("kind"), "seq", reason.alias("reason"))
        )
        bad_bodies = requests.where(F.col("status_code") != 200).select(
            F.lit("accept").alias("kind"), "seq", F.col("message").alias("reason")
        )
        idle = empty_posts.unionByName(bad_bodies)
        again = (
            copies.join(fresh_seqs.withColumn("_fresh", F.lit(True)), ["kind", "seq"], "left")
            .where(F.col("_fresh").isNull() | (F.col("n") > 1))
            .join(idle, ["kind", "seq"], "left_anti")
            .select("kind", "seq", F.lit("redelivered").alias("reason"))
        )
        idle.unionByName(again).write.mode("overwrite").parquet(self._log("quarantine", batch_id))

        new_requests = spark.read.parquet(self._log("requests", batch_id))
        touched = (
            new_patches.select("submission_id")
            .unionByName(
                new_requests.where(F.col("status_code") == 200).select(F.explode("keys").alias("submission_id"))
            )
            .distinct()
        )
        all_requests = self._read_log("requests", batch_id, "seq bigint, ts timestamp, status_code int, "
                                      "message string, keys array<string>")
        touched = materialize(touched, "touched-keys")
        base_touched = self.base_apps.join(touched, "submission_id", "left_semi")
        buckets = self.writes.touched_by(touched)
        earlier = self.writes.read(batch_id, buckets)
        kept = materialize(earlier.join(touched, "submission_id", "left_semi"), "earlier-writes")
        # Keys that only a request touches have no new patch, but need their earlier writes too.
        patches = new_patches.select("submission_id", "seq", "ts", "patch").unionByName(as_patches(kept))
        rows = merge_rows(base_touched, patches)
        # Patches are shuffled whole; their single writes then stay where they are.
        writes = explode_patches(patches.repartition("submission_id"))
        others = earlier.join(touched, "submission_id", "left_anti")
        self.writes.write(writes_that_matter(writes).unionByName(others), buckets, batch_id)

        # Registry of keys created by the stream, with their first patch.
        keys_path = self.path("new_keys", snapshot_name(batch_id))
        prev_keys = self._read_log_latest("new_keys", batch_id - 1,
                                          "submission_id string, _first_ts timestamp, _first_seq bigint")
        new_keys = (
            prev_keys.unionByName(rows.where(~F.col("_existed")).select("submission_id", "_first_ts", "_first_seq"))
            .groupBy("submission_id")
            .agg(F.min(F.struct("_first_ts", "_first_seq")).alias("f"))
            .select("submission_id", "f._first_ts", "f._first_seq")
        )
        new_keys.write.mode("overwrite").parquet(keys_path)
        new_keys = spark.read.parquet(keys_path)
        ranks = insert_ranks(new_keys)

        # A new key's first patch may be one that no longer matters otherwise.
        created = F.when(F.col("_existed"), F.col("created_at")).otherwise(utc_wall(F.col("_first_ts")))
        rows = rows.drop("_first_ts", "_first_seq").join(new_keys, "submission_id", "left").withColumn("created_at", created)
        firsts = first_accepts(rows, all_requests)
        recomputed = accept_applications(rows, firsts).select(*APPLICATION_NAMES)
        previous = self._read_log_latest("applications", batch_id - 1, None)
        if previous is None:
            untouched = self.base_apps.join(touched, "submission_id", "left_anti")
        else:
            untouched = previous.join(touched, "submission_id", "left_anti")
        table = self._renumber(untouched.select(*APPLICATION_NAMES).unionByName(recomputed), ranks)
        write_snapshot(table, self.path("applications"), batch_id)
        batch.unpersist()

    def _renumber(self, table: DataFrame, ranks: DataFrame) -> DataFrame:
        base_keys = self.base_apps.select("submission_id", F.lit(True).alias("_base"))
        return (
            table.join(base_keys, "submission_id", "left")
            .join(ranks, "submission_id", "left")
            .withColumn(
                "id",
                F.when(F.col("_base").isNull(), F.lit(self.base_max_id) + F.col("insert_rank")).otherwise(
                    F.col("id")
                ),
            )
            .select(*APPLICATION_NAMES)
        )

    def _read_log_latest(self, name: str, batch_id: int, ddl: str | None):
        keep = [n for n in list_dir(self.spark, self.path(name))
                if n.startswith("batch=") and n <= snapshot_name(batch_id)
                and exists(self.spark, os.path.join(self.path(name, n), "_SUCCESS"))]
        if not keep:
            return self.spark.createDataFrame([], ddl) if ddl else None
        return self.spark.read.parquet(self.path(name, keep[-1]))

    def current(self) -> DataFrame:
        """The newest complete snapshot (the base table before any batch)."""
        path = latest_snapshot(self.spark, self.path("applications"))
        return self.spark.read.parquet(path) if path else self.base_apps.select(*APPLICATION_NAMES)


def stream_applications(spark: SparkSession, base_apps: DataFrame, posts_path: str, bodies_path: str,
                        temp_files: DataFrame, registry: DataFrame, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        base_url: str = DEFAULT_BASE_URL) -> tuple[StreamingQuery, ApplicationStream]:
    """Start the streaming job; returns the query and its state folders.

    With ``available_now`` the query processes everything present and stops
    (as in tests and scheduled runs); otherwise it keeps running.
    """
    state = ApplicationStream(spark, base_apps, temp_files, registry, out_dir, base_url)
    stream = tagged_stream(spark, posts_path, bodies_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(state.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), state
