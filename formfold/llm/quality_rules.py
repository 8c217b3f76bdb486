"""Keeps documents that read like trusted text rather than like the raw corpus.

Fixed rules first drop texts that are too short or repeat themselves. The
others are judged by the log-likelihood ratio of their hashed n-grams: how
much likelier these are in trusted documents than in the whole corpus, per
n-gram, so that length does not matter. One threshold holds for every
document; nothing is drawn at random.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.llm.grams import buckets, count_grams, log_shares

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_RATIO = -0.3
FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of ``WINDOW`` words that occur twice or more."""
    runs = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, n = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            n += at + WINDOW - max(at, covered)
            covered = at + WINDOW
    return n


def facts(text: str) -> tuple[int, ...]:
    """The counts named in ``FACTS``; words are split at ASCII white space."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure(text: Column) -> Column:
    """``facts`` of a text column as a struct; a null text has no words."""

    @F.pandas_udf(FACTS)
    def count(texts: pd.Series) -> pd.DataFrame:
        names = [f.split()[0] for f in FACTS.split(", ")]
        return pd.DataFrame([facts(t) for t in texts], columns=names, dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def breaks_rules(found: Column) -> Column:
    """Whether the facts of a text fail the fixed rules: few words, or too many in repeated runs."""
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])


def learn_ratios(documents: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each n-gram between trusted documents and all of them.

    Both sides are counted over every row of ``documents`` (doc_id, text); trusted
    are those with a doc_id in ``trusted_ids``. They are matched by a shuffle for a
    corpus of any size, so that the disk this takes grows in proportion to the texts.
    """
    trusted = trusted_ids.select("doc_id").distinct().withColumn("key", F.lit(1)).hint("merge")
    marked = documents.select("doc_id", "text").join(trusted, "doc_id", "left").withColumn("key", F.coalesce("key", F.lit(0)))
    other, target = count_grams(marked, 2)
    return log_shares(target) - log_shares(other + target)


def likelihood_ratio(text: Column, ratios: np.ndarray) -> Column:
    """Mean ratio of a text's n-grams; 0 for a text without any."""

    @F.pandas_udf("double")
    def ratio(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[g].mean()) if len(g := buckets(t)) else 0.0 for t in texts], dtype="float64")

    return ratio(F.coalesce(text, F.lit("")))
