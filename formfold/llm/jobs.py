"""Corpus jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the Parquet
tables (``documents``, ``labels``, ``pages``, ``embeddings``) and returns one
row per document, piece or neighbour. Vocabulary files are read from the
folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.llm import bpe, language, neighbours, packing, quality, quality_rules, secrets, sharding, simhash, token_counts, toxicity
from formfold.llm.encoding import ID_BYTES
from formfold.sources.storage import materialize, new_run_dir
from formfold.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 50256  # the byte vocabulary's end-of-text id
SEQUENCE_TOKENS = 2048
LANGUAGES = ("de", "en", "es", "fr")
GOOD_SCORE = 0.3
TOXIC_SCORE = 0.7
SURE_LANGUAGE = 0.5
LEDGER_CONF = "spark.formfold.secrets.ledger"


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Cuts and packs ``documents``; the ids of each piece come back as a checksum."""
    pieces = packing.cut_documents(documents, vocabulary(BYTE_VOCABULARY), SEQUENCE_TOKENS, end_id=0)
    pieces = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with a checksum of each text as it arrived."""
    dealt = sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and places of the secrets in each document.

    The ledger of scanned texts lies in the folder that the session's
    ``spark.formfold.secrets.ledger`` names: a later start then scans new texts
    only. Without the setting each start has a ledger of its own.
    """
    ledger = spark.conf.get(LEDGER_CONF, None) or new_run_dir(spark, "secrets_ledger")
    found = secrets.scan_new_versions(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ledger)
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secrets.RULES]
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *count, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to."""
    path = vocabulary(WORD_VOCABULARY)
    coded = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    coded = coded.withColumn("decoded", bpe.decode(F.col("ids"), path))
    n = (F.octet_length("ids") / ID_BYTES).cast("long")
    return coded.select("doc_id", n.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality, by trees trained on the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality.fit(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, by dictionaries trained on the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def _identified(documents: DataFrame) -> DataFrame:
    """``documents`` with language and confidence; the declared language is ``lang``, the host ``source``."""
    texts = documents.select(F.col("doc_id").alias("row_id"), "text", F.col("lang").alias("language"))
    model = language.fit(texts, LANGUAGES)
    return language.identify(documents, model, F.col("text"), F.col("lang"), F.col("source"), language.address_suffix(F.col("source")))


def _understood() -> Column:
    return (F.col("language") != language.UNKNOWN) & (F.col("confidence") >= SURE_LANGUAGE)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, and whether it is one that the corpus keeps."""
    found = _identified(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "language", "confidence", _understood().alias("kept"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each web page from its visible text, markup, address suffix and host."""
    pages = read_table(spark, tables_dir, "pages")
    documents = read_table(spark, tables_dir, "documents")
    model = language.fit(documents.select(F.col("doc_id").alias("row_id"), "text", F.col("lang").alias("language")), LANGUAGES)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    found = language.identify(pages, model, text, declared, host, language.address_suffix(host))
    return found.select("page_id", "language", "confidence")


def token_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the documents as flat token files, then counts the tokens of each document in them."""
    path = os.path.join(new_run_dir(spark, "token_files"), "files")
    token_counts.write_token_files(read_table(spark, tables_dir, "documents"), path, vocabulary(BYTE_VOCABULARY), END_OF_TEXT)
    return token_counts.count_tokens(spark, path, END_OF_TEXT)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_rules_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts about each document's words and whether it passes the quality rules."""
    documents = read_table(spark, tables_dir, "documents")
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    ratios = quality_rules.learn_ratios(documents, trusted)
    text = F.col("text")
    judged = documents.select("doc_id", quality_rules.measure(text).alias("m"), quality_rules.likelihood_ratio(text, ratios).alias("ratio"))
    judged = judged.withColumn("base_failed", quality_rules.breaks_rules(F.col("m")))
    kept = ~F.col("base_failed") & (F.col("ratio") >= quality_rules.MIN_RATIO)
    return judged.select("doc_id", "m.*", "base_failed", kept.alias("kept"), "ratio")


# Stages of the corpus pipeline -------------------------------------------------

def keep_known_languages(documents: DataFrame) -> DataFrame:
    """``documents`` in a language that the corpus keeps."""
    return _identified(documents).where(_understood()).select(*documents.columns)


def keep_good_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that the quality classifier, trained on the labelled ones among them, accepts."""
    model = quality.fit(documents, labels)
    return documents.where(quality.score(F.col("text"), model) >= GOOD_SCORE)


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id."""
    return simhash.one_of_each_group(documents)


def mask_document_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in their texts masked, and n_chars to match. Other columns stay as they are."""
    packed = documents.select(F.struct("*").alias("document"), "text")
    found = secrets.scan_new_versions(packed, new_run_dir(documents.sparkSession, "secrets_ledger"))
    has = F.size("spans") > 0
    masked = F.when(has, secrets.mask_secrets(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    columns = {c: F.col("document")[c] for c in documents.columns} | {"text": masked}
    if "n_chars" in columns:
        kind = documents.schema["n_chars"].dataType
        columns["n_chars"] = F.when(has, F.char_length(masked).cast(kind)).otherwise(columns["n_chars"])
    return found.select(*(column.alias(name) for name, column in columns.items()))
