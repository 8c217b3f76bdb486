"""Scores how toxic a text is by how well two zstandard dictionaries compress it.

The ordinary dictionary is trained on passages of ordinary text. The toxic one
continues it with what only toxic text says again and again: words that no
ordinary document has and that follow many different words, so that copies
of one document do not count. Each window of a text is compressed with both. Where
it holds such a word, or another form of it, the toxic dictionary saves bytes.
Thresholds on these savings are calibrated on labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.llm.quality import BoostedTrees, train
from formfold.sources.storage import materialize

WORD = re.compile(rb"[a-z\x80-\xff]+")
WINDOW_WORDS = 8
LEVEL = 12
ORDINARY_BYTES = 128 << 10
MAX_TRAINING_ROWS = 20_000
MAX_PASSAGES = 60_000
MAX_TOXIC_WORDS = 2_000
MIN_CONTEXTS = 3  # a toxic word follows this many different words at least,
CONTEXTS_PER_DOCUMENT = 0.01  # and more in a larger set of toxic documents
SAVED_BYTES = (2, 3, 4, 6)
N_SAVINGS = len(SAVED_BYTES) + 4


def windows(text: str) -> list[bytes]:
    """The words of a text in lower case, in windows of ``WINDOW_WORDS``."""
    words = WORD.findall(text.encode().lower())
    return [b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


@dataclass(frozen=True)
class Dictionaries:
    """Contents of the two dictionaries; ``toxic`` stands in front of ``ordinary``."""

    ordinary: bytes
    toxic: bytes

    def savings(self, text: str) -> tuple[float, ...]:
        """What the toxic dictionary saves on the windows of a text: on average, at most, in the three best on average,
        the shares of windows that save each of ``SAVED_BYTES`` or more, and how many windows there are (as a logarithm)."""
        plain, more = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)
        saved = np.array([len(plain.compress(w)) - len(more.compress(w)) for w in windows(text)], float)
        if not len(saved):
            return (0.0,) * N_SAVINGS
        best = np.sort(saved)[::-1]
        return saved.mean(), best[0], best[:3].mean(), *((saved >= n).mean() for n in SAVED_BYTES), np.log1p(len(saved))

    def savings_column(self, text: Column) -> Column:
        """``savings`` of a text column; a null text counts as empty."""

        @F.pandas_udf("array<double>")
        def measure(texts: pd.Series) -> pd.Series:
            return texts.map(self.savings)

        return measure(F.coalesce(text, F.lit("")))


@lru_cache(maxsize=4)
def _compressor(content: bytes):
    import zstandard

    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    # Windows are short, so nothing but their own bytes is written.
    params = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, dict_size=len(content), source_size=64, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    shared.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=params)


def train_ordinary(passages: list[bytes], size: int = ORDINARY_BYTES) -> bytes:
    """A dictionary of ``size`` bytes for ``passages``; fewer bytes than ten dictionaries are kept as they are."""
    import zstandard

    if sum(map(len, passages)) < 10 * size:
        return b"".join(passages)[:size]
    return zstandard.train_dictionary(size, passages).as_bytes()


def toxic_words(texts: DataFrame) -> list[bytes]:
    """Words of toxic ``texts`` (toxic, text) that no ordinary one has and that follow many different words; the most various last."""

    def pairs(batches):
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                words = WORD.findall((text or "").encode().lower())
                found = list(set(zip([b"", *words], words, strict=False))) if toxic else [(b"", w) for w in set(words)]
                yield pd.DataFrame({"toxic": toxic, "before": [x for x, _ in found], "word": [w for _, w in found]})

    enough = max(MIN_CONTEXTS, CONTEXTS_PER_DOCUMENT * texts.where("toxic = 1").count())
    words = (
        texts.mapInPandas(pairs, "toxic int, before binary, word binary")
        .distinct()
        .groupBy("word")
        .agg(F.max(F.col("toxic") == 0).alias("ordinary"), F.count("*").alias("n"))
        .where(~F.col("ordinary") & (F.col("n") >= enough))
        .orderBy(F.desc("n"), "word")
        .limit(MAX_TOXIC_WORDS)
    )
    return [bytes(r["word"]) for r in words.collect()][::-1]


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries and the thresholds on what they save."""

    dictionaries: Dictionaries
    trees: BoostedTrees

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that a text is toxic; a null text counts as empty."""

        @F.pandas_udf("double")
        def predict(texts: pd.Series) -> pd.Series:
            saved = np.array([self.dictionaries.savings(t) for t in texts], float).reshape(-1, N_SAVINGS)
            return pd.Series(self.trees.predict(saved))

        return predict(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Trains on ``documents`` (doc_id, text) with a ``toxic`` label (0 or 1) that are not held out.

    At most ``max_rows`` labels are used, chosen by a hash of doc_id; rows with
    a null doc_id or label teach nothing. The driver gets a bounded sample of
    passages, the toxic words and a few numbers for each labelled document.
    Without labels every text gets an even chance.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_rows
    texts = materialize(texts, "labelled-texts")

    @F.pandas_udf("array<binary>")
    def passages(column: pd.Series) -> pd.Series:
        return column.map(windows)

    ordinary = texts.where("toxic = 0").select(F.explode(passages(F.coalesce("text", F.lit("")))).alias("passage")).distinct()
    sample = [bytes(r["passage"]) for r in ordinary.orderBy(F.xxhash64("passage"), "passage").limit(MAX_PASSAGES).collect()]
    toxic = b" %b " % b" ".join(toxic_words(texts.select("toxic", "text")))
    dictionaries = Dictionaries(train_ordinary(sample), toxic)
    rows = texts.select("doc_id", "toxic", dictionaries.savings_column(F.col("text")).alias("x")).toPandas()
    rows = rows.sort_values(["doc_id", "toxic"])
    x = np.array(rows["x"].tolist(), float).reshape(-1, N_SAVINGS)
    return ToxicityModel(dictionaries, train(x, rows["toxic"].to_numpy(float), trees=40, depth=3))
