"""Mines hard negatives: rows of another label that score close below an anchor's positives.

Anchors that point the same way form a cluster and share one list of
candidates. An angle bounds how well a candidate can score with any member of
the cluster, so the list is sorted by that bound once, and every member walks
down it until nothing that follows can change its result. The walk is exact.

Components must be whole numbers (see ``quantize``): their products are then
exact in any order, and ties are real ties.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formfold.llm.neighbours import dealt, finite, in_blocks
from formfold.llm.ranking import empty_lists, keep_best
from formfold.sources.storage import materialize

MAX_CLUSTERS = 32
SAMPLED_ANCHORS = 4_000  # the cluster centres are fitted on so many anchors at most
STEPS = 512  # candidates between two looks at the bound
TINY = 1e-9
POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
FOUND = "anchor_id long, positive_id long, positive_score double, vec_id long, score double"


def quantize(vector: Column, steps: int = 256) -> Column:
    """Each component as the whole number of ``steps``-ths below it."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))


@dataclass
class Wanted:
    """Lists to fill: for each, which anchor row asks, for the same or another label, and the scores that count."""

    anchor: np.ndarray
    same_label: bool
    least: np.ndarray
    most: np.ndarray
    k: int


def walk(
    anchors: np.ndarray, labels: np.ndarray, own_ids: np.ndarray, candidates: tuple[np.ndarray, np.ndarray, np.ndarray], wanted: Wanted
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and vec_ids for the lists of one cluster of ``anchors``, highest first, ties by smaller vec_id.

    ``candidates`` are the vectors, vec_ids and labels of one shard.
    """
    score, found = empty_lists(len(wanted.anchor), wanted.k)
    vectors, ids, kinds = candidates
    length, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors, axis=1)
    directions = anchors / np.where(reach > 0, reach, 1)[:, None]
    centre = directions.sum(0)
    centre /= np.linalg.norm(centre) or 1
    width = np.arccos(np.clip(directions @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(vectors @ centre / np.where(length > 0, length, 1), -1, 1))
    # No member scores higher with a candidate than this, per unit of the member's length.
    bound = length * np.cos(np.maximum(angle - width, 0))
    order = np.argsort(-bound, kind="stable")
    # Scores are whole numbers, so half a point and a share of the largest one cover all rounding.
    room = 0.5 + 1e-7 * length.max() * reach[wanted.anchor]
    for start in range(0, len(order), STEPS):
        best = bound[order[start]] * reach[wanted.anchor] + room
        going = np.flatnonzero((best >= score[:, -1]) & (best >= wanted.least))
        if not len(going):
            break  # certified: what follows scores lower than all that was found
        part = order[start : start + STEPS]
        members, at = np.unique(wanted.anchor[going], return_inverse=True)
        products = (anchors[members] @ vectors[part].T)[at.ravel()]
        asks = wanted.anchor[going]
        fits = (labels[asks][:, None] == kinds[part]) == wanted.same_label
        fits &= (own_ids[asks][:, None] != ids[part]) & (products >= score[going, -1:])
        fits &= (products >= wanted.least[going, None]) & (products <= wanted.most[going, None])
        row, column = np.nonzero(fits)
        keep_best(score, found, going[row], products[row, column], ids[part][column])
    return score, found


def _search(anchors: pd.DataFrame, shard: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """What one shard holds for the lists of ``anchors`` (a row per list, with positive_id, least and most)."""
    found = [pd.DataFrame({c.split()[0]: pd.Series(dtype="int64" if "long" in c else "float64") for c in FOUND.split(", ")})]
    if len(anchors) and len(shard):
        shard = shard.drop_duplicates("vec_id")
        candidates = np.array(shard["vector"].tolist(), float), shard["vec_id"].to_numpy(), shard["label"].to_numpy()
        for _, lists in anchors.groupby("cluster"):
            members = lists.drop_duplicates("vec_id")
            row_of = pd.Series(np.arange(len(members)), members["vec_id"])
            wanted = Wanted(row_of[lists["vec_id"]].to_numpy(), same_label, lists["least"].to_numpy(), lists["most"].to_numpy(), k)
            vectors = np.array(members["vector"].tolist(), float)
            score, ids = walk(vectors, members["label"].to_numpy(), members["vec_id"].to_numpy(), candidates, wanted)
            at, place = np.nonzero(ids >= 0)
            own = lists[["vec_id", "positive_id", "positive_score"]].iloc[at].set_axis(["anchor_id", "positive_id", "positive_score"], axis=1)
            found.append(own.assign(vec_id=ids[at, place], score=score[at, place]))
    return pd.concat(found, ignore_index=True)


def fit_centres(anchors: DataFrame, clusters: int = MAX_CLUSTERS, rounds: int = 5) -> np.ndarray:
    """Directions of up to ``clusters`` clusters, fitted on at most ``SAMPLED_ANCHORS`` anchors chosen by a hash."""
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_ANCHORS).select("vector").toPandas()
    x = np.array(sample["vector"].tolist(), float)
    if not len(x):
        return np.zeros((1, 0))
    x /= np.maximum(np.linalg.norm(x, axis=1), TINY)[:, None]
    centres = x[:: max(1, -(-len(x) // clusters))]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        centres = np.array([x[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1), TINY)[:, None]
    return centres


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    shard_rows: int = 20_000,
    anchor_rows: int = 2_000,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of another label in reach.

    Both tables have vec_id (unique), label and vector (all of one length, whole
    numbers); a score is the inner product with the anchor. An anchor's
    positives are the ``positives`` best other rows of its label. A negative's
    score lies between ``least_percent`` and ``most_percent`` of the positive's.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score, ties by smaller vec_id. Rows with a null label or id, or a
    vector that is null or not ``finite``, take no part. Of rows with the same
    vec_id one counts. Other columns are ignored.

    Blocks of about ``anchor_rows`` anchors, clusters kept together, meet
    shards of ``shard_rows`` candidates, so no task holds more than one of each.
    """
    ready = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector"))
    vectors, anchors = (t.select("vec_id", "label", "vector").where(ready) for t in (vectors, anchors))
    centres = fit_centres(anchors)

    @F.pandas_udf("long")
    def cluster(x: pd.Series) -> pd.Series:
        return pd.Series((np.array(x.tolist(), float) @ centres.T).argmax(1) if len(x) else [], dtype="int64")

    anchors = materialize(anchors.dropDuplicates(["vec_id"]).withColumn("cluster", cluster("vector")), "anchors")
    # Clusters follow one another; an anchor's block is where it stands in that order, give or take.
    sizes = dict(anchors.groupBy("cluster").count().collect())  # at most MAX_CLUSTERS rows
    before = {c: sum(n for other, n in sizes.items() if other < c) for c in sizes}
    blocks = max(1, -(-sum(sizes.values()) // anchor_rows))
    shards = max(1, -(-vectors.count() // shard_rows))
    place = F.lit(0).cast("long")
    for c in sizes:
        place = F.when(F.col("cluster") == c, before[c] + F.pmod(F.xxhash64("vec_id"), F.lit(sizes[c]))).otherwise(place)
    anchors = anchors.withColumn("block", F.floor(place / anchor_rows))
    candidates = dealt(vectors, "shard", shards)

    def search(lists: DataFrame, same_label: bool, k: int) -> DataFrame:
        found = in_blocks(lists, candidates, blocks, shards).applyInPandas(lambda a, s: _search(a, s, same_label, k), FOUND)
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    none, number = F.lit(-1).cast("long"), F.lit(0.0)
    any_score = {"positive_id": none, "positive_score": number, "least": F.lit(float("-inf")), "most": F.lit(float("inf"))}
    near = search(anchors.withColumns(any_score), same_label=True, k=positives)
    near = materialize(near.select(F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole scores between the two shares of a positive's.
    least, most = F.ceil(F.col("positive_score") * least_percent / 100), F.floor(F.col("positive_score") * most_percent / 100)
    lists = anchors.join(near, "vec_id").withColumns({"least": least.cast("double"), "most": most.cast("double")})
    hard = search(lists.where("least <= most"), same_label=False, k=negatives)
    return hard.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )
