"""Sets of numbers kept as ranges, for numbers that come nearly without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20  # no range crosses a multiple of this, so ranges are looked up by block
RANGES_DDL = "kind string, block bigint, first bigint, last bigint"


def not_in_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``rows`` (kind, seq and more) whose seq lies in none of the ``ranges`` of its kind."""
    inside = (
        (F.col("r.kind") == F.col("n.kind")) & (F.col("r.block") == F.floor(F.col("n.seq") / BLOCK))
        & F.col("n.seq").between(F.col("r.first"), F.col("r.last"))
    )
    return rows.alias("n").join(ranges.alias("r"), inside, "left_anti")


def with_numbers(ranges: DataFrame, rows: DataFrame) -> DataFrame:
    """``ranges`` that also hold every seq of ``rows`` (kind, seq); neighbouring ones become one."""
    single = rows.select("kind", F.floor(F.col("seq") / BLOCK).alias("block"), F.col("seq").alias("first"), F.col("seq").alias("last"))
    in_order = Window.partitionBy("kind", "block").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.coalesce(F.col("first") <= reached + 1, F.lit(False)), 0).otherwise(1)
    return (
        ranges.unionByName(single)
        .withColumn("_starts", starts)
        .withColumn("_range", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("kind", "block", "_range")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_range")
    )
