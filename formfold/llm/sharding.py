"""Deals rows out to shards of equal size by a histogram sort.

Rows are ordered by a key that keeps equal texts together. The borders of the
shards are found by counting: each round counts the exact bytes below a set
of trial keys over all partitions, and narrows the range around each border,
until every border is within tolerance. Only then do the rows move, once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.operators.ranking import dense_positions
from formfold.sources.storage import materialize

PROBES = 15  # trial keys for each open border and round
LEAST, MOST = -(1 << 63), (1 << 63) - 1
SAME_TEXT_BITS = 40  # the rest of the key spreads the copies of one text


def text_key(text: Column, row_id: Column) -> Column:
    """Sort key that puts equal texts side by side and still tells their copies apart."""
    low = (1 << (64 - SAME_TEXT_BITS)) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(low)))


def count_below(keys: DataFrame, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of ``keys`` (key, size) below each of the sorted ``borders``."""
    trial = keys.sparkSession.sparkContext.broadcast(borders)

    @F.pandas_udf("int")
    def interval(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(trial.value, key.to_numpy(), side="right"))

    found = np.zeros((2, len(borders) + 1), np.int64)
    for r in keys.groupBy(interval("key").alias("i")).agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():
        found[:, r["i"]] = r["b"], r["n"]
    return found.cumsum(axis=1)[:, :-1]


def find_borders(keys: DataFrame, total: tuple[int, int], parts: int, tolerance: float) -> list[tuple[int, int]]:
    """Borders (key, rows below) that cut ``keys`` into ``parts`` of near equal bytes.

    A border is final when the bytes below it are within ``tolerance`` of a
    part, or when one row or one key is left around it.
    """
    size, rows = total
    targets = [size * i // parts for i in range(1, parts)]
    low, high = [(LEAST, 0, 0)] * len(targets), [(MOST, size, rows)] * len(targets)
    done: dict[int, tuple[int, int]] = {}
    while len(done) < len(targets):
        trial: set[int] = set()
        for i in set(range(len(targets))) - done.keys():
            width = high[i][0] - low[i][0]
            trial |= {low[i][0] + width * k // (PROBES + 1) for k in range(1, PROBES + 1)} - {low[i][0]}
        borders = np.array(sorted(trial), np.int64)
        below, rows_below = count_below(keys, borders)
        for i, target in enumerate(targets):
            if i in done:
                continue
            at = int(np.searchsorted(below, target))  # the first border with at least the target below it
            near = [(int(borders[k]), int(below[k]), int(rows_below[k])) for k in (at - 1, at) if 0 <= k < len(borders)]
            low[i] = max([low[i], *(x for x in near if x[1] < target)])
            high[i] = min([high[i], *(x for x in near if x[1] >= target)])
            best = min(low[i], high[i], key=lambda x: abs(x[1] - target))
            if abs(best[1] - target) <= tolerance * size / parts or high[i][2] - low[i][2] <= 1 or high[i][0] - low[i][0] <= 1:
                done[i] = best[0], best[2]
    return [done[i] for i in range(len(targets))]


def shard_by_bytes(documents: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Adds ``shard`` and ``slot`` (from 0 without gaps in each shard) to ``documents``, whose own columns of these names go.

    Shards have near equal sizes, where a row counts the UTF-8 bytes of
    ``text`` (null: none) plus 1. Only the borders between shards are searched
    for. The rows then move once, into as many ranges of keys as Spark has shuffle
    partitions, and are numbered across these. Tables with fewer rows than
    shards leave some shards empty.
    """
    key = text_key(F.col("text"), F.col("doc_id"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keys = materialize(documents.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    borders = find_borders(keys, tuple(total), shards, tolerance) if total[1] else []
    passed = F.filter(F.array(*(F.lit(k) for k, _ in borders)).cast("array<long>"), lambda border: border <= F.col("_key"))
    starts = F.array(*(F.lit(n).cast("long") for n in (0, *(rows for _, rows in borders))))
    placed = dense_positions(documents.select(F.struct("*").alias("_row"), key.alias("_key")), ["_key", "_row.doc_id"], "_position")
    placed = placed.withColumn("_shard", F.size(passed))
    kept = [F.col("_row")[c].alias(c) for c in documents.columns if c not in ("shard", "slot")]
    return placed.select(*kept, F.col("_shard").alias("shard"), (F.col("_position") - 1 - starts[F.col("_shard")]).alias("slot"))
