"""Connected components of a link table, without gathering any component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formfold.operators.hot_keys import join_each_key
from formfold.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (two columns of one type that can be ordered, any names).

    Returns node and root, the smallest node it is connected to; roots
    themselves are left out. Every round hangs the larger neighbours of each
    node on its smallest neighbour, then the smaller ones, so paths shrink to
    stars in a logarithmic number of rounds. Each round is written to the
    shared checkpoint folder. An empty link table gives an empty result.
    """
    a, b = links.columns
    ordered = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars, before = materialize(ordered.distinct(), "links"), None
    while (now := _fingerprint(stars)) != before:
        before = now
        larger = materialize(_large_star(stars, now[0]), "links")
        stars = materialize(_small_star(larger, larger.count()), "links")
    return stars


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame, n: int) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"), F.count("*").alias("n"))
    larger = join_each_key(both.where("root > node"), least, ["node"], "n", 2 * n)
    return larger.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(links: DataFrame, n: int) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"), F.count("*").alias("n"))
    others = join_each_key(links, least, ["node"], "n", n).where("root > least")
    others = others.select(F.col("root").alias("node"), F.col("least").alias("root"))
    return least.select("node", F.col("least").alias("root")).unionByName(others).distinct()
