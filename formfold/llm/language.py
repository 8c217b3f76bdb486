"""Identifies languages from a text and from what is known about where it stands.

Four kinds of evidence are combined by Bayes' rule: how likely the text's
n-grams are in each language, the language its markup declares, and how often
the pages of its host are in each language. Hosts with few pages lean on the
hosts with the same address suffix, and these on all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.llm.grams import BUCKETS, buckets, count_grams, log_shares
from formfold.sources.storage import materialize

UNKNOWN = "und"
TRUE_DECLARATIONS = 0.9  # share of declarations that are taken to be right
TEXT_WEIGHT = 50.0  # a text counts for at most so many independent n-grams
SMOOTHING = 20.0  # a prior counts as so many pages of the level below it
UNKNOWN_PRIOR = 1e-3
IMPOSSIBLE = -1e3
MAX_TRAINING_ROWS = 2_000  # texts per language


def prose(text: str) -> str:
    """The words of a text that are all letters, in lower case: numbers, addresses and codes have no language."""
    return " ".join(w for w in text.lower().split() if w.strip(punctuation).isalpha())


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of n-grams by language; the last row is text in no known language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def evidence(self, text: str) -> np.ndarray:
        """Log likelihood of ``text`` in each language and in none; without words, only none is likely."""
        grams = buckets(prose(text))
        if not len(grams):
            return np.array([IMPOSSIBLE] * len(self.languages) + [0.0])
        return self.weights[:, grams].mean(1) * min(len(grams), TEXT_WEIGHT)


def fit(texts: DataFrame, languages: tuple[str, ...], max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learns n-gram likelihoods from ``texts`` (row_id, text, language).

    At most ``max_rows`` texts of each language are used, chosen by a hash of
    row_id. Other languages and null texts are left out.
    """
    known = texts.where(F.col("language").isin(*languages) & F.col("text").isNotNull())
    chosen = None
    for i, language in enumerate(languages):
        ids = known.where(F.col("language") == language).select("row_id").orderBy(F.xxhash64("row_id"), "row_id").limit(max_rows)
        ids = ids.withColumn("key", F.lit(i))
        chosen = ids if chosen is None else chosen.unionByName(ids)
    # The chosen ids are bounded by max_rows for each language.
    sample = known.join(F.broadcast(chosen.distinct()), "row_id").select("key", "text")
    none = np.full((1, BUCKETS), -np.log(BUCKETS))
    return LanguageModel(languages, np.vstack([log_shares(count_grams(sample, len(languages), prose)), none]))


def address_suffix(host: Column) -> Column:
    """What follows the last dot of a host name, in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(host, r"\.([^.]+)$", 1)), F.lit(""))


def host_priors(pages: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """How likely each language is on each host, from grouped counts of declared languages.

    ``pages`` has host, suffix and declared. Returns host and prior (one share
    per language), with a row for the null host that holds for all others.
    """
    counts = F.array(*(F.count(F.when(F.col("declared") == x, 1)).cast("double") for x in languages))
    hosts = materialize(pages.groupBy("host", "suffix").agg(counts.alias("n")), "host-languages")

    def total(by: list[str]) -> DataFrame:
        sums = F.array(*(F.sum(F.col("n")[i]) for i in range(len(languages))))
        return hosts.groupBy(*by).agg(sums.alias("n"))

    def smoothed(n: Column, above: Column) -> Column:
        size = F.aggregate(n, F.lit(0.0), lambda a, x: a + x) + SMOOTHING
        return F.zip_with(n, above, lambda x, p: (x + p * SMOOTHING) / size)

    first = total([]).first()["n"]
    everywhere = np.array([x or 0.0 for x in first]) + 1
    share = F.array(*(F.lit(float(x)) for x in everywhere / everywhere.sum()))
    suffixes = total(["suffix"]).select(F.col("suffix").alias("_suffix"), smoothed(F.col("n"), share).alias("above"))
    # A host has one suffix; where rows disagree, the largest one stands.
    own = total(["host"]).join(hosts.groupBy("host").agg(F.max("suffix").alias("suffix")), "host")
    own = own.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix")), "left")
    own = own.select("host", smoothed(F.col("n"), F.coalesce("above", share)).alias("prior"))
    rest = hosts.sparkSession.range(1).select(F.lit(None).cast("string").alias("host"), share.alias("prior"))
    return materialize(own.where(F.col("host").isNotNull()).unionByName(rest), "host-priors")


def identify(rows: DataFrame, model: LanguageModel, text: Column, declared: Column, host: Column, suffix: Column) -> DataFrame:
    """Adds ``language`` and ``confidence`` to ``rows``; their own columns of these names are replaced.

    ``language`` is und where no known language fits and where the text has no
    words (null, empty, numbers only). Other missing evidence is left out.
    """
    languages = model.languages
    pages = rows.select(host.alias("host"), suffix.alias("suffix"), declared.alias("declared"))
    priors = host_priors(pages, languages).withColumnRenamed("host", "_host")

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        return texts.map(model.evidence)

    row = rows.select(F.struct("*").alias("_row"), F.coalesce(text, F.lit("")).alias("_text"), declared.alias("_declared"), F.coalesce(host, F.lit("")).alias("_at"))
    row = row.join(priors.where("_host is not null"), F.col("_at") == F.col("_host"), "left")
    everywhere = priors.where("_host is null").first()["prior"]
    prior = F.coalesce("prior", F.array(*map(F.lit, everywhere)))
    wrong = (1 - TRUE_DECLARATIONS) / max(len(languages) - 1, 1)
    said = [F.when(F.col("_declared") == x, TRUE_DECLARATIONS).when(F.col("_declared").isin(*languages), wrong).otherwise(1.0) for x in languages]
    known = F.array(*(F.log(prior[i] * said[i]) for i in range(len(languages))), F.lit(float(np.log(UNKNOWN_PRIOR))))
    row = row.withColumn("_fit", F.zip_with(likelihoods("_text"), known, lambda a, b: a + b)).withColumn("_best", F.array_max("_fit"))
    names = F.array(*map(F.lit, (*languages, UNKNOWN)))
    found = F.element_at(names, F.array_position("_fit", F.col("_best")).cast("int"))
    sure = 1 / F.aggregate("_fit", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_best")))
    kept = [F.col("_row")[c].alias(c) for c in rows.columns if c not in ("language", "confidence")]
    return row.select(*kept, found.alias("language"), sure.alias("confidence"))
