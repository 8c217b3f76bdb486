"""Joining rows to a table with one row per key, when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000


def join_each_key(rows: DataFrame, lookup: DataFrame, on: list[str], n_rows: str, total: int) -> DataFrame:
    """``rows`` with the columns of the one row of ``lookup`` that has their key; rows without one go.

    ``n_rows`` names the column of ``lookup`` that counts the rows of each key
    (it is not returned), and ``total`` is the number of all rows. No more than
    ``MAX_HOT_KEYS`` keys can hold over a thousandth of all rows each. Only these
    are broadcast, so their rows stay where they are; all others meet in a shuffle.
    """
    is_hot = F.col(n_rows) > total / MAX_HOT_KEYS
    hot = lookup.where(is_hot).drop(n_rows)
    near = rows.join(F.broadcast(hot), on)
    far = rows.join(F.broadcast(hot.select(*on)), on, "left_anti").join(lookup.where(~is_hot).drop(n_rows), on)
    return near.unionByName(far)
