"""A table of state by key that each batch reads and writes only in part.

Rows lie in a fixed number of buckets by a hash of their key. A batch reads
the buckets of its keys and writes them anew, under a folder of its own; an
index of one row per bucket says which batch wrote it last. Nothing of an
earlier batch is changed, so a batch can be done over.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.sources.storage import list_dir, read_snapshot_before, snapshot_name, write_snapshot

INDEX_DDL = "bucket int, batch bigint"


class BucketedTable:
    """State with the columns of ``ddl``, under ``path``, in ``buckets`` parts by ``key`` (SQL over the columns)."""

    def __init__(self, spark: SparkSession, path: str, key: str, ddl: str, buckets: int = 64):
        self.spark, self.path, self.key, self.ddl, self.buckets = spark, path, key, ddl, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.expr(self.key)), F.lit(self.buckets)).cast("int")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def _index(self, before: int) -> dict[int, int]:
        index = read_snapshot_before(self.spark, os.path.join(self.path, "index"), before)
        return {} if index is None else dict(index.collect())

    def read(self, before: int, touched: list[int] | None = None) -> DataFrame:
        """The rows in the ``touched`` buckets (default: all) as they were before batch ``before``."""
        index = self._index(before)
        paths = [
            os.path.join(self.path, "rows", snapshot_name(batch), f"bucket={bucket}")
            for bucket, batch in sorted(index.items())
            if touched is None or bucket in touched
        ]
        if not paths:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*paths)

    def write(self, rows: DataFrame, touched: list[int], batch_id: int) -> None:
        """Make ``rows`` the whole content of the ``touched`` buckets."""
        # Spark evens out the files: it splits large buckets and joins small ones.
        placed = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        written = write_snapshot(placed, os.path.join(self.path, "rows"), batch_id, partition_by=["bucket"])
        filled = {int(name.split("=")[1]) for name in list_dir(self.spark, written) if name.startswith("bucket=")}
        index = {b: n for b, n in self._index(batch_id).items() if b not in touched} | dict.fromkeys(filled, batch_id)
        write_snapshot(self.spark.createDataFrame(sorted(index.items()), INDEX_DDL).coalesce(1), os.path.join(self.path, "index"), batch_id)
