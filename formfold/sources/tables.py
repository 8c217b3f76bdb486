"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from formfold.schema import TABLE_DDL


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_source_path(path: str) -> str:
    """A path a file stream can read: folders as they are, a single file as a
    one-file glob (file streams need a folder or a pattern)."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables use an explicit schema, never inference."""
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(TABLE_DDL[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).form_posts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
