"""Hashed character n-grams of texts, and their counts over a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
COUNTED_AT_ONCE = 1 << 22


def buckets(text: str) -> np.ndarray:
    """The bucket of each run of three bytes of ``text`` (none for a shorter text)."""
    b = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return b[:0]
    # Three bytes as one number, mixed by a multiplicative hash whose top bits are the bucket.
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435769)) >> 16


def count_grams(texts: DataFrame, keys: int, prepare: Callable[[str], str] = str) -> np.ndarray:
    """How often each bucket occurs in ``texts`` (key from 0 to ``keys`` - 1, text), one row per key.

    Every partition sends one sum per key and bucket it has met, so the
    result is bounded by ``keys`` times the buckets. ``prepare`` is applied to
    every text first. Null texts count as empty.
    """

    def partial(batches):
        total = np.zeros(keys * BUCKETS, np.int64)
        waiting, size = [], 0

        def add() -> None:
            if waiting:
                total[:] += np.bincount(np.concatenate(waiting), minlength=len(total))
                waiting.clear()

        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                waiting.append(buckets(prepare(text or "")) + np.uint32(key * BUCKETS))
                size += len(waiting[-1])
                if size >= COUNTED_AT_ONCE:
                    add()
                    size = 0
        add()
        total = total.reshape(keys, BUCKETS)
        key, bucket = np.nonzero(total)
        yield pd.DataFrame({"key": key, "bucket": bucket, "n": total[key, bucket]})

    sums = texts.select("key", "text").mapInPandas(partial, "key int, bucket int, n long")
    counts = np.zeros((keys, BUCKETS))
    found = sums.groupBy("key", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["key"], found["bucket"]] = found["n"]
    return counts


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log probability of each bucket, with one added to every count."""
    return np.log((counts + 1) / (counts.sum(-1, keepdims=True) + counts.shape[-1]))
