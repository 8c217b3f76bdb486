"""Turns a table of documents into packed training sequences.

Run it with ``run(spark, tables_dir)``. The folder holds ``documents`` and
``labels``. Each stage works on all that the one before it kept, and is
written as Parquet before the next one reads it:

1. language: documents in no known language go;
2. quality: documents that the classifier rejects go;
3. near_duplicates: one document of each group stays;
4. secrets: secrets are masked in the texts;
5. packing: every piece of every document gets its place in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formfold.llm import jobs
from formfold.sources.storage import materialize
from formfold.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language."""
    return jobs.keep_known_languages(docs)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of good quality."""
    return jobs.keep_good_quality(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jobs.keep_one_of_each_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return jobs.mask_document_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's pieces in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
