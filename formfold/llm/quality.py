"""Scores text quality by gradient-boosted trees over statistics of each document.

Statistics are cut into histogram bins, so a tree is grown from sums per bin.
The trees are stored as arrays in heap order (the children of node i are
2i + 1 and 2i + 2) and numpy walks all documents of a batch down one level
at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNS = [ord(c) for c in "!#$%&*+/<=>@\\^_`{|}~"]
ENDS = [ord(c) for c in ".,;:?"]
N_STATISTICS = 12
MAX_TRAINING_ROWS = 20_000


def statistics(text: str) -> tuple[float, ...]:
    """Statistics of one text that tell prose from debris; all zero for a text without words."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return (0.0,) * N_STATISTICS
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = bytes_[97:123].sum() + bytes_[195:].sum()
    capitals, digits, n = bytes_[65:91].sum(), bytes_[48:58].sum(), len(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return (
        np.log1p(n),
        len(raw) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        bytes_[SIGNS].sum() / n,
        bytes_[ENDS].sum() / n,
        bytes_[ord("!")] / n,
        bytes_[ord("|")] / n,
        capitals / (letters + capitals + 1),
        digits / len(raw),
        len(set(lines)) / max(len(lines), 1),
        max(map(len, words)) / 100,
    )


def statistics_column(text: Column) -> Column:
    """``statistics`` of a text column; a null text counts as empty."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return measure(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth as arrays: one row per tree, one column per node."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, shrink: float = 1.0
) -> BoostedTrees:
    """Fits trees to statistics ``x`` and labels ``y`` (0 or 1) by logistic loss.

    Without rows, every document gets an even chance.
    """
    inner = 2**depth - 1
    share = np.clip((y.sum() + 1) / (len(y) + 2), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    features, thresholds, values = [], [], []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T] if len(x) else []
    binned = [np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=False)]
    total = np.full(len(y), base)
    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node, feature, threshold = np.zeros(len(y), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for j, column in enumerate(binned):
                cell = (node - first) * bins + column
                g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve))
                gain = g**2 / (h + shrink) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + shrink) - g[:, -1:] ** 2 / (h[:, -1:] + shrink)
                cut = gain[:, : len(cuts[j])].argmax(1) if len(cuts[j]) else np.zeros(width, np.int64)
                better = np.flatnonzero(gain[np.arange(width), cut] > best + 1e-9) if len(cuts[j]) else []
                for k in better:
                    best[k], feature[first + k], threshold[first + k] = gain[k, cut[k]], j, cuts[j][cut[k]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        value = rate * g / (h + shrink)
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    shape = (len(features), inner)
    return BoostedTrees(
        base,
        np.array(features, np.int64).reshape(shape),
        np.array(thresholds, float).reshape(shape),
        np.array(values, float).reshape(len(values), inner + 1),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Trains on ``documents`` with a ``quality`` in ``labels`` that are not held out.

    At most ``max_rows`` labels are used, chosen by a hash of doc_id; their
    statistics are the only rows that reach the driver.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_rows
    sample = rows.select("doc_id", "quality", statistics_column(F.col("text")).alias("x")).toPandas()
    sample = sample.sort_values(["doc_id", "quality"])
    x = np.array(sample["x"].tolist(), float).reshape(-1, N_STATISTICS)
    return train(x, sample["quality"].to_numpy(float))


def score(text: Column, model: BoostedTrees) -> Column:
    """Chance from 0 to 1 that a text is of good quality; a null text counts as empty."""

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array([statistics(t) for t in texts], float).reshape(-1, N_STATISTICS)))

    return predict(F.coalesce(text, F.lit("")))
