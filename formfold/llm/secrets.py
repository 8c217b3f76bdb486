"""Finds secrets in every version of a set of files, scanning each text once.

Texts are blobs, named by the hash of their content. A ledger notes which
rule versions have scanned which blobs, so a run reads only new blobs or new
rules, and copies of one text are scanned once. Findings are joined back to
every path that has the blob. Everything here is DataFrame functions.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formfold.sources.storage import complete_snapshots, read_batches, write_snapshot

SCANNED_DDL = "blob_id string, rule string"
FINDINGS_DDL = "blob_id string, rule string, kind string, start bigint, end bigint"
MASK = "[secret]"
PARTS = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` or more characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def id(self) -> str:
        """Name of this version of the rule in the ledger."""
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),  # a shorter run cannot hold a match
)


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _hits(rule: Rule, text: Column) -> Column:
    """For each match of ``rule``: characters before it since the last one, its length, and whether it is a secret."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.when(
        text.rlike(rule.pattern),
        F.transform(
            F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match")),
            lambda x: F.struct(
                F.char_length(x["gap"]).cast("long").alias("gap"),
                F.char_length(x["match"]).cast("long").alias("length"),
                (F.char_length(F.regexp_extract(x["match"], rule.pattern, rule.group)) >= rule.least).alias("secret"),
            ),
        ),
    )


def unseen_blobs(versions: DataFrame, rules: tuple[Rule, ...], ledger: DataFrame | None) -> DataFrame:
    """Distinct texts of ``versions`` (path, text) with the rules that have not scanned them.

    Returns blob_id, text and due (rule ids).
    """
    named = versions.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = named.groupBy("blob_id").agg(F.first("text").alias("text"))
    due = F.array(*(F.lit(r.id) for r in rules))
    if ledger is None:
        return blobs.withColumn("due", due)
    seen = ledger.groupBy("blob_id").agg(F.collect_set("rule").alias("seen"))
    blobs = blobs.join(seen, "blob_id", "left").withColumn("due", F.array_except(due, F.coalesce("seen", F.array())))
    return blobs.where(F.size("due") > 0).drop("seen")


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in ``blobs`` (blob_id, text, due): blob_id, rule, kind, start and end in code points."""
    hits = F.array(
        *(
            F.struct(
                F.lit(r.id).alias("rule"),
                F.lit(r.kind).alias("kind"),
                F.when(F.array_contains("due", r.id), _hits(r, F.col("text"))).alias("hits"),
            )
            for r in rules
        )
    )
    found = blobs.select("blob_id", F.explode(hits).alias("r")).select("blob_id", "r.rule", "r.kind", F.posexplode("r.hits"))
    so_far = Window.partitionBy("blob_id", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    # The piece after the last match has no match, so its length is null.
    found = found.withColumn("end", F.sum(F.col("col.gap") + F.col("col.length")).over(so_far))
    found = found.where("col.secret")
    return found.select("blob_id", "rule", "kind", (F.col("end") - F.col("col.length")).alias("start"), "end")


def update_ledger(blobs: DataFrame) -> DataFrame:
    """Ledger rows (blob_id, rule) to append once ``blobs`` have been scanned."""
    return blobs.select("blob_id", F.explode("due").alias("rule"))


def findings_by_blob(findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per blob with secrets: ``spans``, in order of start and then of the rules."""
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    span = F.struct("start", order[F.col("kind")].alias("order"), "end", "kind")
    return findings.groupBy("blob_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def secrets_by_path(versions: DataFrame, findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (with a column text) and their ``spans``; a text without secrets has an empty list.

    A column ``spans`` of their own goes.

    ``findings`` are all findings so far, those of earlier runs included.
    """
    spans = findings_by_blob(findings, rules).withColumnRenamed("blob_id", "_blob_id")
    # Copies of one text may be a large share of all rows: each part of them meets a copy of its findings.
    # The findings grow with the texts, so they are never broadcast.
    copies = spans.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).hint("merge")
    rows = versions.drop("spans").withColumns({"_blob_id": blob_id(F.col("text")), "_part": F.spark_partition_id() % PARTS})
    joined = rows.join(copies, ["_blob_id", "_part"], "left").drop("_blob_id", "_part")
    empty = F.array().cast(spans.schema["spans"].dataType)
    return joined.withColumn("spans", F.coalesce("spans", empty))


def scan_new_versions(versions: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (with a column text) and their ``spans``, scanning only what the ledger lacks.

    ``ledger_dir`` keeps the findings of every start and which rule versions have
    scanned which texts. Both are added to; the findings come first, so a start
    that stops in between is done over in full. One start at a time may use a ledger.
    """
    spark = versions.sparkSession
    scanned, findings = (os.path.join(ledger_dir, name) for name in ("scanned", "findings"))
    batch_id = len(complete_snapshots(spark, scanned))
    blobs = unseen_blobs(versions, rules, read_batches(spark, scanned, SCANNED_DDL) if batch_id else None)
    write_snapshot(scan_blobs(blobs, rules), findings, batch_id)
    write_snapshot(update_ledger(blobs), scanned, batch_id)
    found = read_batches(spark, findings, FINDINGS_DDL, before=batch_id + 1)
    return secrets_by_path(versions, found.where(F.col("rule").isin([r.id for r in rules])), rules)


def mask_secrets(text: Column, spans: Column) -> Column:
    """``text`` with every secret replaced by ``MASK``; overlapping secrets share one mask."""
    # For each span, the end of those before it tells how much of the text between to keep.
    ends = F.transform(spans, lambda s, i: F.when(i == 0, 0).otherwise(F.array_max(F.slice(spans["end"], 1, i))))
    pieces = F.zip_with(
        spans,
        ends,
        lambda s, end: F.when(
            s["start"] >= end, F.concat(F.substring(text, end.cast("int") + 1, (s["start"] - end).cast("int")), F.lit(MASK))
        ).otherwise(""),
    )
    rest = F.array_max(spans["end"]).cast("int") + 1
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(pieces, ""), F.substring(text, rest, F.char_length(text))))
