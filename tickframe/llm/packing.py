"""Packing of tokenised documents into fixed-size training sequences.

Best-fit decreasing puts every piece, longest first, into the fullest sequence
that still has room.  Which sequence a piece gets depends on lengths alone, and
there are no more lengths than tokens in a sequence.  So the plan is made from
the number of pieces of each length, for many equal pieces at a time, and its
size depends on the sequence length but not on the number of documents.  Tasks
then look up the place of the n-th piece of a length.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import materialize


class RoomTree:
    """A segment tree over remaining capacities, for the tightest that fits.

    A node is set when any sequence with a capacity below it is open.
    """

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def mark(self, room: int, is_open: bool) -> None:
        """Record whether any sequence has exactly ``room`` tokens left."""
        at = self.size + room
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, need: int) -> int | None:
        """The smallest open capacity of at least ``need`` tokens."""
        at = self.size + need
        while not self.open[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at + (not self.open[2 * at])
        return at - self.size


def plan(pieces: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Best-fit decreasing for ``pieces[length]`` pieces of each length.

    Each length gets columns ``first``, ``sequence`` and ``offset``: its pieces
    numbered from ``first`` on, up to the next column's, lie one each in the
    sequences from ``sequence`` on, at ``offset``.
    """
    rooms: dict[int, deque] = defaultdict(deque)  # runs of open sequences by remaining capacity
    tree, places, sequences = RoomTree(capacity), {}, 0
    for length in sorted(pieces, reverse=True):
        placed, left, runs = 0, pieces[length], []
        while left:
            room = tree.tightest(length)
            new = room is None
            room = capacity if new else room
            start, n = (sequences, left) if new else rooms[room].popleft()
            # a sequence stays the tightest until the next piece doesn't fit it
            each = min(room // length, left)
            used = min(n, left // each)
            if new:
                sequences += used
            elif used < n:
                rooms[room].appendleft((start + used, n - used))
            for layer in range(each):
                runs.append((placed + layer * used, start, capacity - room + layer * length))
            after = room - each * length
            if after:
                rooms[after].append((start, used))
                tree.mark(after, True)
            tree.mark(room, bool(rooms[room]))
            placed, left = placed + each * used, left - each * used
        places[length] = np.array(runs, np.int64).T
    return places


def cut_pieces(docs: DataFrame, tokens: str, capacity: int, end_id: int) -> DataFrame:
    """``docs`` with its column ``tokens`` (ids of four bytes each) closed by
    ``end_id`` and cut at every ``capacity`` ids; adds ``piece`` (from 0),
    ``start`` and ``length``, all counted in ids.

    Null tokens count as none, so such a document is the end id alone.
    """
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    closed = docs.withColumn(tokens, F.concat(F.coalesce(F.col(tokens), F.lit(bytearray())), end))
    ids = F.octet_length(tokens) / 4
    return (closed.select("*", F.posexplode(F.sequence(F.lit(0), ids.cast("int") - 1, F.lit(capacity)))
                          .alias("piece", "start"))
            .withColumn(tokens, F.substring(tokens, F.col("start") * 4 + 1, F.lit(4 * capacity)))
            .withColumn("start", F.col("start").cast("long"))
            .withColumn("length", (F.octet_length(tokens) / 4).cast("long")))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each row.

    ``length`` is the number of tokens of a row, 1 to ``capacity``.  Every
    sequence is filled from offset 0 without gaps.  An empty table gives an
    empty one.  Columns that already have one of these two names are replaced.

    Pieces of one length are numbered across the table part by part: each part
    numbers its own, and running totals of the parts' counts say where these
    numbers begin.  So a length that most rows share is still spread out.
    """
    rows = materialize(pieces).select("*", F.spark_partition_id().alias("_part"),
                                      F.monotonically_increasing_id().alias("_row"))
    counts = materialize(rows.groupBy("_part", "length").agg(F.count("*").alias("_n")))
    totals = {int(r[0]): int(r[1]) for r in counts.groupBy("length").agg(F.sum("_n")).collect()}
    shared = rows.sparkSession.sparkContext.broadcast(plan(totals, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        for size, members in length.groupby(length).indices.items():
            first, sequence, offset = shared.value[size]
            wanted = number.to_numpy()[members]
            run = np.searchsorted(first, wanted, "right") - 1
            out[:, members] = sequence[run] + wanted - first[run], offset[run]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("_part", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin"))
    own = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_row")) - 1
    placed = rows.withColumn("_own", own).join(begins, ["_part", "length"]).withColumn(
        "_place", place("length", F.col("_begin") + F.col("_own")))
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")
