"""Nearest neighbours by largest inner product, with a vantage-point tree in each shard.

An extra coordinate gives all vectors of a shard the same norm, so that the
largest inner product is the smallest distance and the triangle inequality
holds. Each inner node keeps a vantage point and how far the vectors of its
near and far half lie from it. A search skips a half that cannot hold
anything nearer than what it has found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from formfold.llm.ranking import empty_lists, keep_best

LEAF = 512
COMPARED_AT_ONCE = 1 << 16  # exact products worked out in one go


@dataclass
class Node:
    """A ball of vectors: rows of a leaf, or a vantage point with two halves."""

    rows: np.ndarray | None = None
    vantage: np.ndarray | None = None
    halves: tuple = ()  # (least distance, most distance, node)


class VantageTree:
    """Search tree over the rows of ``vectors``, which are distinct. Of equal products the smaller row is nearer."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors, self.leaf = vectors, leaf
        square = (vectors**2).sum(1)
        self.norm2 = float(square.max(initial=0.0))
        self.lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.norm2 - square, 0))])
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray) -> Node:
        if len(rows) <= self.leaf:
            return Node(rows=rows)
        # The vector farthest from the middle one splits a ball better than its centre.
        start = self.lifted[rows[len(rows) // 2]]
        vantage = self.lifted[rows[_distance(self.lifted[rows], start).argmax()]]
        away = _distance(self.lifted[rows], vantage)
        order = np.argsort(away, kind="stable")
        parts = np.array_split(order, 2)
        return Node(vantage=vantage, halves=tuple((away[p[0]], away[p[-1]], self._build(rows[p])) for p in parts))

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` nearest vectors of each query; missing ones are -1.

        A half is skipped if its least possible distance times ``factor``
        exceeds the distance of the k-th vector found so far. 1 is exact;
        larger values skip more and may miss neighbours.
        """
        score, found = empty_lists(len(queries), k)
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        square = (queries**2).sum(1)
        reach2 = square + self.norm2
        # How far a product taken from a matrix multiplication can be off.
        slack = 4 * queries.shape[1] * np.finfo(float).eps * np.sqrt(square * self.norm2)

        def visit(node: Node, q: np.ndarray) -> None:
            if not len(q):
                return
            if node.rows is not None:
                near = queries[q] @ self.vectors[node.rows].T
                border = np.sort(np.hstack([score[q], near]), axis=1)[:, -k]
                # All that may belong to the k nearest are compared by their exact products.
                at, column = np.nonzero(near >= (border - 2 * slack[q])[:, None])
                for i in range(0, len(at), COMPARED_AT_ONCE):
                    asked, row = q[at[i : i + COMPARED_AT_ONCE]], node.rows[column[i : i + COMPARED_AT_ONCE]]
                    keep_best(score, found, asked, exact_products(queries[asked], self.vectors[row]), row)
                return
            away = _distance(lifted[q], node.vantage)
            gap = np.stack([np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in node.halves])
            near = np.abs(away - node.halves[0][1]) * np.where(away <= node.halves[0][1], -1, 1) > 0  # starts in the far half
            for turn in (0, 1):
                for half in (0, 1):
                    mine = near == bool(half ^ turn)
                    # A little farther than the k-th vector, so that rounding never skips an equally near one.
                    reach = np.sqrt(np.maximum(reach2[q] - 2 * score[q].min(1), 0) + 1e-12 * reach2[q])
                    visit(node.halves[half][2], q[mine & ~(gap[half] * factor > reach)])

        visit(self.root, np.arange(len(queries)))
        return found, score


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row: the same sum for equal vectors, wherever they stand."""
    return (a * b).sum(1)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(1))


def finite(vector: Column) -> Column:
    """Whether a vector is not null and every component is a finite number."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(numbers, F.lit(False))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: ``finite`` and not zero."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_shard(queries: pd.DataFrame, shard: pd.DataFrame, k: int, factor: float) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query within one shard, each query's own left out."""
    none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    if queries.empty or shard.empty:
        return none
    queries, shard = queries.drop_duplicates("vec_id"), shard.drop_duplicates("vec_id").sort_values("vec_id")
    ids = shard["vec_id"].to_numpy()
    every, asked = (np.array(x["vector"].tolist(), dtype=float) for x in (shard, queries))
    # Equal vectors are one row of the tree, in order of their smallest ids; the k + 1 smallest of each can matter.
    _, first, group = np.unique(every, axis=0, return_index=True, return_inverse=True)
    row_of = np.empty(len(first), np.int64)
    row_of[np.argsort(first)] = np.arange(len(first))
    group, vectors = row_of[group.ravel()], every[np.sort(first)]
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(len(vectors) + 1))
    own = queries["vec_id"].to_numpy()
    rows, scores = VantageTree(vectors).search(asked, k + 1, factor)
    q, c = np.nonzero(rows >= 0)
    hit = rows[q, c]
    copies = np.minimum(starts[hit + 1] - starts[hit], k + 1)
    at = np.repeat(starts[hit] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    out = pd.DataFrame({"query_id": np.repeat(own[q], copies), "vec_id": ids[order[at]], "score": np.repeat(scores[q, c], copies)})
    out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(k)


def dealt(table: DataFrame, name: str, parts: int) -> DataFrame:
    """Adds ``name``: one of ``parts`` parts, by a hash of vec_id."""
    return table.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))


def in_blocks(queries: DataFrame, vectors: DataFrame, blocks: int, shards: int) -> PandasCogroupedOps:
    """Each block of ``queries`` (with a column block) with each shard of ``vectors`` (with a column shard)."""

    def copied(table: DataFrame, name: str, copies: int) -> GroupedData:
        numbers = F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))
        return table.withColumn(name, F.explode(numbers)).groupBy("block", "shard")

    return copied(queries, "shard", shards).cogroup(copied(vectors, "block", blocks))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    shard_rows: int = 20_000,
    query_rows: int = 5_000,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both tables have vec_id and vector (all of one length); other columns are
    ignored. A query's own row is left out, and of rows with the same vec_id one
    counts. Returns query_id, rank (from 1), vec_id
    and score, ties to the smaller vec_id. Vectors that are not ``usable``
    take no part. Blocks of ``query_rows`` queries meet shards of
    ``shard_rows`` vectors, so no task holds more than one of each.
    """
    vectors, queries = (t.select("vec_id", "vector").where(usable(F.col("vector"))) for t in (vectors, queries))
    shards, blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, shard_rows), (queries, query_rows)))

    found = in_blocks(dealt(queries, "block", blocks), dealt(vectors, "shard", shards), blocks, shards).applyInPandas(
        lambda q, v: _search_shard(q, v, k, factor), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
