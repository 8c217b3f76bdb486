"""Finds stretches of a text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period``
words earlier, for the smallest such period, and which no neighbouring word
continues. Runs are found along diagonals: a word whose earlier occurrence
lies ``lag`` words back continues the match of that lag if the word before it
did too. A diagonal that ends long enough is a run and is emitted at once.

A frequent word has very many earlier occurrences in a long text. So each
word is looked up together with the words that follow it, as phrases of 1, 2,
4, 8 ... words, and only the nearest earlier occurrence of each phrase counts.
Inside a run, that of a phrase at least one period long lies exactly one period back:
nearer ones would give a smaller period. So each phrase length finds all runs
whose period is up to that length and more than half of it, none is found
twice, and the work grows with n log n, whatever the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4  # at least 3: shorter runs can lack a whole phrase to look up
RUNS = "array<struct<start:long, length:long, period:long>>"


def _look_up(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small numbers for the phrases, and how far back the nearest earlier occurrence of each lies (0: none)."""
    order = np.argsort(phrases, kind="stable")
    again = phrases[order[1:]] == phrases[order[:-1]]
    lag, number = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
    lag[order[1:][again]] = (order[1:] - order[:-1])[again]
    number[order[1:]] = np.cumsum(~again)
    return number, lag


def find_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``min_words`` words and
    ``min_repeats`` periods or more, by start and then period."""
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    numbers: dict = {}
    phrases = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    n, size, runs = len(words), 1, []
    while min_repeats * (size // 2 + 1) <= n:
        phrases, lag = _look_up(phrases)
        if not lag.any():
            break  # no phrase of this length comes twice, so no longer one does
        on = np.flatnonzero((lag > size // 2) & (lag <= size))
        if len(on):
            # A diagonal goes on while the next word has the same lag.
            ends = np.flatnonzero((np.diff(on) != 1) | (np.diff(lag[on]) != 0))
            first, last = on[np.append(0, ends + 1)], on[np.append(ends, len(on) - 1)]
            period = lag[first]
            start, length = first - period, last - first + size + period
            enough = length >= np.maximum(min_words, min_repeats * period)
            runs += zip(*(x[enough].tolist() for x in (start, length, period)), strict=True)
        # Two phrases side by side make one of twice the length.
        phrases = phrases[:-size] * n + phrases[size:]
        size *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with the first period of each run only; a word that any run repeats goes."""
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    return [w for w, covered in zip(words, repeated.cumsum()[:-1].tolist(), strict=True) if not covered] if runs else words


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """The runs of a text column and the text without their repeats.

    Returns a struct of n_words, ``runs`` (start, length and period in words, by
    start and then period) and ``collapsed`` (the kept words, joined by one
    space). Words are separated by ASCII white space. A null text counts as
    empty; a text without words has no runs and collapses to an empty one.
    """

    @F.pandas_udf(f"n_words long, runs {RUNS}, collapsed string")
    def detect(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.encode().split()
            runs = find_runs(words, min_words, min_repeats)
            found = [{"start": s, "length": n, "period": p} for s, n, p in runs]
            rows.append((len(words), found, b" ".join(without_repeats(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return detect(F.coalesce(text, F.lit("")))


def strongest_run(runs: Column) -> Column:
    """Of ``runs``, the one with the most periods for its length; null if there is none.

    Fractions are compared exactly. Of equal ones the first in order stands.
    """

    def stronger(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)
