"""Packs token sequences of any length into training sequences of a fixed size.

Best-fit decreasing over the whole corpus: the longest pieces go first, each
into the open sequence with the least room that still holds it. Pieces of one
length are interchangeable, and so are sequences with the same room left, so
the packing follows from the histogram of lengths alone. The driver works it
out from at most ``capacity`` counts, whatever the corpus size; every piece
then finds its place from its position in the order of lengths.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.llm.encoding import ID_BYTES, pack_ids, token_ids
from formfold.operators.ranking import dense_positions


class RoomTree:
    """Segment tree over the amounts of room left, for the tightest open sequence."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def set(self, room: int, is_open: bool) -> None:
        """Note whether any sequence has exactly ``room`` left."""
        node = room + self.size
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest room of an open sequence that is ``least`` or more."""
        node = least + self.size
        if self.open[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """The packing of ``counts[length]`` pieces of each length.

    Returns rows (first piece, pieces, first sequence, offset): pieces are
    numbered from 0 from the longest to the shortest, and the pieces of a row
    go to consecutive sequences at the same offset. The number of rows is
    bounded by the capacity, not by the number of pieces.
    """
    tree = RoomTree(capacity)
    by_room: dict[int, deque] = defaultdict(deque)  # runs of sequences: [first, how many]
    rows, piece, opened = [], 0, 0

    def release(room: int, first: int, n: int) -> None:
        if n and room:
            by_room[room].append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, fit = capacity, capacity // length
                first, n = opened, -(-left // fit)
                opened += n
            else:
                fit = room // length
                first, n = by_room[room].popleft()
                tree.set(room, bool(by_room[room]))
            full = min(n, left // fit)  # sequences that take as many pieces as fit
            part = left - full * fit if full < n else 0  # pieces in one more sequence
            for layer in range(fit):
                if k := full + (layer < part):
                    rows.append((piece, k, first, capacity - room + layer * length))
                    piece += k
            release(room - fit * length, first, full)
            if part:
                release(room - part * length, first + full, 1)
            used = full + bool(part)
            release(room, first + used, n - used)
            left -= full * fit + part
    return np.array(rows, dtype=np.int64).reshape(-1, 4)


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenizes ``documents`` (doc_id, text) and cuts those over ``capacity`` ids.

    Returns doc_id, piece, start, length and ids (packed). Every document
    ends with ``end_id``, so a null or empty text is one piece of length 1.
    All pieces of a cut document are full but the first.
    """
    ids = F.concat(token_ids(F.col("text"), tokenizer), F.lit(pack_ids([end_id])))
    whole = documents.select("doc_id", ids.alias("_ids"))
    n = F.expr(f"cast(length(_ids) / {ID_BYTES} as int)")
    whole = whole.withColumn("_n", n).withColumn("_first", F.expr(f"(_n - 1) % {capacity} + 1"))
    pieces = whole.withColumn("piece", F.explode(F.expr(f"sequence(0, cast((_n - _first) / {capacity} as int))")))
    pieces = pieces.withColumn("start", F.expr(f"if(piece = 0, 0L, _first + (piece - 1L) * {capacity})"))
    pieces = pieces.withColumn("length", F.expr(f"if(piece = 0, _first, {capacity})").cast("long"))
    cut = F.expr(f"substring(_ids, cast(start * {ID_BYTES} + 1 as int), cast(length * {ID_BYTES} as int))")
    return pieces.select("doc_id", "piece", "start", "length", cut.alias("ids"))


def pack(items: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``items``, packed by their column ``length``.

    Lengths are from 1 to ``capacity``. ``order`` names columns that tell
    items of one length apart; ties get distinct places all the same. An
    empty table gives an empty result. ``items`` is read several times, so
    pass a written table.
    """
    placed = dense_positions(items, [F.desc("length"), *order], "_position")
    counts = {r["length"]: r["count"] for r in placed.groupBy("length").count().collect()}
    plan = items.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(position: pd.Series) -> pd.DataFrame:
        piece, _, first, offset = plan.value.T
        at = position.to_numpy() - 1
        row = np.searchsorted(piece, at, side="right") - 1
        return pd.DataFrame({"sequence_id": first[row] + at - piece[row], "offset": offset[row]})

    where: Column = place("_position")
    return placed.withColumn("_place", where).select(*items.columns, "_place.sequence_id", "_place.offset")
