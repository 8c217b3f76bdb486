"""Where jobs write, and table snapshots on plain Parquet.

A snapshot is a complete copy of a table in its own folder, named by a
sortable batch id. A folder counts only once Spark has written its
``_SUCCESS`` marker, so readers never see a half-written snapshot, and a
job never overwrites the snapshot it reads.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.formfold.work.dir"


def _local(path: str) -> str | None:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else path
    return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formfold-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.formfold.work.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    return configured or os.path.join(checkpoint_dir(spark), "formfold-work")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    local = _local(path)
    if local is not None:
        return os.path.exists(local)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty if it does not exist)."""
    local = _local(path)
    if local is not None:
        return sorted(os.listdir(local)) if os.path.isdir(local) else []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def complete_snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    """Snapshot folder names under ``table_dir`` that carry ``_SUCCESS``, oldest first."""
    return [
        name
        for name in list_dir(spark, table_dir)
        if not name.startswith((".", "_")) and exists(spark, os.path.join(table_dir, name, "_SUCCESS"))
    ]


def snapshot_name(batch_id: int) -> str:
    """Sortable folder name of the snapshot written by batch ``batch_id``."""
    return f"batch={batch_id:012d}"


def write_snapshot(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the complete snapshot of ``batch_id`` and return its path.

    Rewriting the same batch id (a retried batch) replaces that snapshot
    only; Spark writes ``_SUCCESS`` after all files, which marks it complete.
    """
    path = os.path.join(table_dir, snapshot_name(batch_id))
    df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return path


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete snapshot, or None."""
    names = complete_snapshots(spark, table_dir)
    return os.path.join(table_dir, names[-1]) if names else None


def read_snapshot_before(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """The newest complete snapshot of a batch before ``batch_id``, or None.

    A retried batch so starts from the same state as its first try.
    """
    names = [n for n in complete_snapshots(spark, table_dir) if n < snapshot_name(batch_id)]
    return spark.read.parquet(os.path.join(table_dir, names[-1])) if names else None


def read_batches(spark: SparkSession, table_dir: str, ddl: str, before: int | None = None) -> DataFrame:
    """All complete batches of a table that every run adds to, empty if there are none.

    ``before``: only batches below this one. ``ddl`` may name partition columns,
    ``batch`` included.
    """
    names = [n for n in complete_snapshots(spark, table_dir) if before is None or n < snapshot_name(before)]
    if not names:
        return spark.createDataFrame([], ddl)
    paths = [os.path.join(table_dir, n) for n in names]
    columns = [c.split()[0] for c in ddl.split(", ")]
    return spark.read.option("basePath", table_dir).schema(ddl).parquet(*paths).select(*columns)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a table under the shared checkpoint folder and
    read it back, cutting the lineage.

    Unlike ``Dataset.checkpoint``, which computes its input a second time to
    save it, this computes the input once. Tasks lost later re-read the
    written files instead of recomputing the stages before them. The table
    is deleted when the application ends.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "formfold-stages", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jpath)
    return spark.read.schema(df.schema).parquet(path)
