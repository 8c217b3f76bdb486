"""Dense positions in a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formfold.sources.storage import materialize

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_positions(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_cols`` order.

    The rows are range-partitioned and sorted; each row's partition and its
    index within the partition are recorded in the same pass and written
    once, and its position is that index plus the row count of all earlier
    partitions. Only the per-partition counts (one row per partition, a bound
    set by the shuffle partition count) are broadcast; no step gathers all
    rows in one task. The order must be total (unique keys) for positions
    to be repeatable.
    """
    pid = F.spark_partition_id()
    tagged = materialize(
        df.orderBy(*order_cols).select(
            "*",
            pid.alias("_pid"),
            (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _PARTITION_BITS)).alias("_local"),
        ),
        "ranked",
    )
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
