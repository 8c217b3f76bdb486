"""The application table: creating it, and widening older snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.schema import APPLICATION_COLUMNS, APPLICATION_DDL
from formfold.sources.storage import complete_snapshots, exists, latest_snapshot


def empty_applications(spark: SparkSession) -> DataFrame:
    """An empty table with the 56 application columns."""
    return spark.createDataFrame([], APPLICATION_DDL)


def conform_columns(df: DataFrame) -> DataFrame:
    """All 56 columns in order; missing ones (such as ``status`` or
    ``signature`` in old snapshots) are added as NULL. Rows are untouched."""
    present = set(df.columns)
    return df.select(
        *[
            F.col(name).cast(typ).alias(name) if name in present else F.lit(None).cast(typ).alias(name)
            for name, typ in APPLICATION_COLUMNS
        ]
    )


def ensure_applications_table(spark: SparkSession, path: str) -> DataFrame:
    """The application table at ``path``, created empty if nothing is there.

    ``path`` is either a folder of snapshots (the newest complete one is
    read) or a single Parquet table. The folder is written only when absent,
    so running this twice gives the same table.
    """
    if not exists(spark, path):
        empty_applications(spark).write.mode("errorifexists").parquet(path)
        return conform_columns(spark.read.parquet(path))
    source = latest_snapshot(spark, path) if complete_snapshots(spark, path) else path
    return conform_columns(spark.read.parquet(source))
