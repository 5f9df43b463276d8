"""Packing of pieces into sequences of a fixed length by bounded-space best fit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces packed together by one task; more pieces make more groups.
GROUP = 200_000


class BestFit:
    """Puts each length in the open bin it fills best; at most ``space`` bins are open.

    Bit f of ``free`` is set while an open bin has f places left, so the best
    bin for a length is the lowest set bit from that length on.  When a new bin
    is due and none may be opened, the fullest one closes.
    """

    def __init__(self, capacity: int, space: int):
        self.capacity, self.space = capacity, space
        self.free, self.open, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, left: int) -> int:
        bins = self.bins[left]
        found = bins.pop()
        if not bins:
            self.free ^= 1 << left
        self.open -= 1
        return found

    def put(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it where a piece of this length goes."""
        fits = self.free >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            own = self._take(left)
        else:
            if self.open == self.space:
                self._take((self.free & -self.free).bit_length() - 1)
            left, own = self.capacity, self.made
            self.made += 1
        rest = left - length
        if rest:
            self.bins[rest].append(own)
            self.free |= 1 << rest
            self.open += 1
        return own, self.capacity - left


def pack_pieces(pieces: DataFrame, capacity: int = 2048, space: int = 1 << 14) -> DataFrame:
    """Give every row with a ``length`` of 1 to ``capacity`` its place in a sequence.

    Adds ``sequence_id`` and ``offset`` (replacing columns of these names);
    pieces lie side by side from offset 0.  Pieces are packed in groups dealt
    out at random, as many as there are times ``GROUP`` pieces, so that a group
    stays small and only each group's last sequences are left half empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // GROUP))
    order = F.xxhash64(*[c for c in ("doc_id", "piece", "length") if c in pieces.columns])
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(key, table):
        fit = BestFit(capacity, space)
        table = table.sort_by([("pack_order", "ascending")])
        length = table["length"].to_numpy()
        # Long pieces of each stretch come first, so that its short ones fill what they leave.
        table = table.take(np.lexsort((-length, np.arange(len(length)) // space)))
        found = np.array([fit.put(x) for x in table["length"].to_pylist()], np.int64).reshape(-1, 2)
        return table.drop_columns(["pack_group", "pack_order"]).append_column(
            "sequence_id", pa.array((key[0].as_py() << 40) + found[:, 0])).append_column("offset", pa.array(found[:, 1]))

    return pieces.withColumn("pack_order", order).withColumn("pack_group", F.pmod("pack_order", F.lit(groups))).groupBy(
        "pack_group").applyInArrow(place, schema)
