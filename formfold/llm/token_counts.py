"""Counts the tokens of each document in flat token files.

A flat file is one stream of little-endian unsigned ids of two or four bytes
in which every document ends with a separator id; there is no index. The files are searched
in blocks by vectorised comparison. A document may start in one block and end
in a later one, so each block takes over the last separator before it from a
running maximum over the blocks of its file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formfold.llm.encoding import token_ids

BLOCK_TOKENS = 1 << 18


def _narrow(ids: Column, id_bytes: int) -> Column:
    """Packed 32-bit ids as ids of ``id_bytes`` bytes; an id that does not fit is an error."""

    @F.pandas_udf("binary")
    def narrow(packed: pd.Series) -> pd.Series:
        def one(p: bytes) -> bytes:
            wide = np.frombuffer(p, "<u4")
            if wide.max(initial=0) >> (8 * id_bytes):
                raise ValueError(f"a token id does not fit in {id_bytes} bytes")
            return wide.astype(f"<u{id_bytes}").tobytes()

        return packed.map(one)

    return narrow(ids)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, id_bytes: int = 2) -> None:
    """Writes the token ids of ``documents`` (text) as flat files in the folder ``path``.

    Two bytes hold the ids of vocabularies up to 65,536 tokens; larger ones
    need ``id_bytes=4``. Strings of special tokens are encoded as ordinary
    text, so only document ends carry ``end_id``. A null or empty text is a
    separator alone. Each task writes one file, so files grow with the size of
    Spark's input splits, not with the corpus.
    """
    ids = _narrow(token_ids(F.col("text"), tokenizer, special=False), id_bytes)
    # Spark's text writer ends every row with the line separator: here, the separator id.
    separator = end_id.to_bytes(id_bytes, "little").decode("latin-1")
    rows = documents.select(ids.cast("string").alias("value"))
    rows.write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(path)


def count_tokens(spark: SparkSession, path: str, end_id: int, block_tokens: int = BLOCK_TOKENS, id_bytes: int = 2) -> DataFrame:
    """One row per document of the flat files in ``path``, whose ids have ``id_bytes`` bytes.

    Returns file, position (from 0 in its file), start (the file's tokens
    before it), n_tokens (without the separator) and complete: false for
    tokens after a file's last separator. Each file must fit in a task's
    memory; an empty file has no documents.
    """
    size = block_tokens * id_bytes
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    blocks = F.expr(
        f"transform(sequence(0, cast((length - 1) / {size} as int)), i -> substring(content, i * {size} + 1, {size}))"
    )
    blocks = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "length", F.posexplode(blocks).alias("block", "ids"))

    @F.pandas_udf("array<long>")
    def ends(ids: pd.Series) -> pd.Series:
        return ids.map(lambda b: np.flatnonzero(np.frombuffer(b, f"<u{id_bytes}") == end_id))

    first = F.col("block") * F.lit(block_tokens).cast("long")
    found = blocks.select("file", "block", (F.col("length") / id_bytes).cast("long").alias("total"), ends("ids").alias("ends"))
    found = found.withColumn("ends", F.transform("ends", lambda x: x + first))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
    found = found.withColumn("last", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1).cast("long")))
    # Tokens after the last separator end with the file.
    is_last = F.col("total") <= first + block_tokens
    open_end = is_last & (F.coalesce(F.array_max("ends"), "last") < F.col("total") - 1)
    found = found.withColumn("ends", F.when(open_end, F.concat("ends", F.array("total"))).otherwise(F.col("ends")))
    starts = F.concat(F.array(F.col("last")), "ends")
    rows = found.select("file", "documents", "total", starts.alias("starts"), F.posexplode("ends").alias("at", "end"))
    start = F.col("starts")[F.col("at")] + 1
    return rows.select(
        "file",
        (F.col("documents") + F.col("at")).alias("position"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("total")).alias("complete"),
    )
