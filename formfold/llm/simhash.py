"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found without comparing all pairs:

1. Each fingerprint is embedded as the bit counts of its 32 two-bit segments.
   One changed bit moves one count by one, so the Manhattan distance of two
   embeddings never exceeds the number of differing bits. A count of 0, 1 or 2
   is written as 00, 01 or 11, which makes that distance a plain bit count.
2. The embedding is cut into four quarters of 16 bits. Of two fingerprints at
   distance 3 or less, one half differs by at most one bit, so one of its
   quarters is the same and the counts of the other differ by one step at
   most. With the bits of the first quarter and the counts of the second as a grid cell,
   the two share a cell or lie in neighbouring cells. Four such grids cover all cases.
3. Pairs that meet are held against the Manhattan distance of the whole
   embedding, then against the differing bits themselves.

Equal fingerprints are one row throughout, so copies never multiply.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.operators.components import connected_components
from formfold.operators.hot_keys import join_each_key
from formfold.sources.storage import materialize

MAX_DISTANCE = 3  # the grids above are complete up to this many bits
HASH_SEED = 42
HASHED_AT_ONCE = 1 << 16
LOW_BITS = "6148914691236517205L"  # 0x5555555555555555: the low bit of each segment


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHED_AT_ONCE):
        part = words[at : at + HASHED_AT_ONCE + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
        hashes = np.array([xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text column; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(F.coalesce(text, F.lit("")))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values of ``prints`` that differ in 1 to ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    f = "fingerprint"
    counts = F.expr(
        f"(({f} | shiftrightunsigned({f}, 1)) & {LOW_BITS})"
        f" | shiftleft({f} & shiftrightunsigned({f}, 1) & {LOW_BITS}, 1)"
    )
    grids = prints.select(f, counts.alias("counts"), F.explode(F.expr("array(0, 1, 2, 3)")).alias("grid"))
    same = F.expr(f"shiftrightunsigned({f}, 16 * grid) & 65535L")
    cells = grids.withColumn("same", same).withColumn("cell", F.expr("shiftrightunsigned(counts, 16 * (grid ^ 1)) & 65535L"))
    # The cells one step up: of two neighbours, one always lies below the other.
    up = F.expr(
        """transform(
            filter(sequence(0, 14, 2), i -> (shiftrightunsigned(cell, i) & 3L) != 3L),
            i -> cell + shiftleft(1L + (shiftrightunsigned(cell, i) & 1L), i))"""
    )
    key = ["grid", "same", "cell"]
    here = [F.col(f).alias("a"), F.col("counts").alias("counts_a"), "grid", "same"]
    own = cells.select(*here, "cell", F.lit(False).alias("stepped"))
    stepped = cells.select(*here, F.explode(up).alias("cell"), F.lit(True).alias("stepped"))
    there = cells.select(F.col(f).alias("b"), F.col("counts").alias("counts_b"), *key)
    return (
        own.unionByName(stepped)
        .join(there, key)
        .where("stepped or a < b")
        .where(f"bit_count(counts_a ^ counts_b) <= {max_distance}")
        .where(f"bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def fingerprint_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The group of each distinct fingerprint of ``prints`` (doc_id, fingerprint).

    Returns fingerprint, n_rows (rows that have it), group (the same number for
    all fingerprints that can be reached over links of at most ``max_distance``
    bits) and component_id (the group's smallest doc_id).
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
    distinct = materialize(distinct, "distinct-fingerprints")
    linked = connected_components(close_pairs(distinct.select("fingerprint"), max_distance))
    linked = linked.select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))
    members = distinct.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    members = materialize(members, "fingerprint-groups")
    groups = members.groupBy("group").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n"))
    return join_each_key(members.drop("first_id"), groups, ["group"], "n", members.count())


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of near-duplicate ``documents`` (doc_id, text).

    Returns doc_id, fingerprint (long) and component_id: the smallest doc_id
    that can be reached over links of at most ``max_distance`` bits. Rows with
    a null doc_id are kept and never name a group that has other ids; repeated
    rows come back as often as they stand in the input.
    """
    prints = materialize(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    groups = materialize(fingerprint_groups(prints, max_distance), "groups")
    named = join_each_key(prints, groups, ["fingerprint"], "n_rows", prints.count())
    return named.select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each near-duplicate group of ``documents`` (doc_id, text and any other columns).

    The row with the smallest doc_id stays, one without a doc_id only if the
    group has no other. Of several such rows, repeated ones included, any one stays.
    """
    # Written once with a number for each row, so that rows without an id can be told apart.
    row = F.monotonically_increasing_id().alias("row")
    rows = documents.select(F.struct("*").alias("document"), row, fingerprints(F.col("text"), shingle).alias("fingerprint"))
    rows = materialize(rows, "fingerprinted-documents")
    groups = fingerprint_groups(rows.select("document.doc_id", "fingerprint"), max_distance)
    order = F.struct(F.col("document.doc_id").isNull().alias("no_id"), F.col("document.doc_id").alias("doc_id"), "row")
    first = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = first.join(groups, "fingerprint").groupBy("group").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
