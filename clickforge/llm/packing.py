"""Packing documents into training sequences of a fixed length.

Only the number of documents of each length matters for a packing, and lengths are at most the
capacity, so the plan is made from a histogram of bounded size. First, sets of documents that
provably belong together in some best packing are fixed (Martello and Toth's dominance rules);
what is left goes, longest first, to the fullest sequence that still has room. The plan names
ranges of documents of one length, and every document finds its place by its rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickforge.llm.scratch import written
from clickforge.llm.tokens import tokenizer, with_end
from clickforge.llm.words import slices


class Plan:
    """Places for documents by length and rank, made from ``counts[length]``."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.left = capacity, np.array(counts, np.int64)
        self.taken, self.bins, self.places = np.zeros(capacity + 1, np.int64), 0, []
        self._fix_dominating()
        self._best_fit()

    def _place(self, size: int, items: int, first_bin: int, per_bin: int, offset: int) -> None:
        self.places.append((size, int(self.taken[size]), first_bin, per_bin, offset))
        self.taken[size] += items
        self.left[size] -= items

    def _dominating(self, size: int, sizes: np.ndarray) -> int | None:
        """The one partner (0: none) that some best packing gives ``size``, or None if no rule tells."""
        room = self.capacity - size
        own = self.left[size] > 1
        others = sizes if own else sizes[sizes != size]
        fitting = others[:np.searchsorted(others, room, "right")]
        if not len(fitting):
            return 0
        best, least = int(fitting[-1]), int(fitting[0])
        if best == room:
            return best
        spare = self.left[least] - (least == size)
        second = least if spare > 1 else int(fitting[1]) if len(fitting) > 1 else None
        if second is None or least + second > room:
            return best
        if 2 * least + second > room:  # at most two more fit: no pair may exceed the best single one
            partner = others[np.maximum(np.searchsorted(others, room - fitting, "right") - 1, 0)]
            pairs = fitting + partner
            if pairs[pairs <= room].max(initial=0) <= best:
                return best
        return None

    def _fix_dominating(self) -> None:
        changed = True
        while changed:
            changed = False
            for size in range(self.capacity, 0, -1):
                while self.left[size]:
                    partner = self._dominating(size, np.flatnonzero(self.left))
                    if partner is None:
                        break
                    changed = True
                    if partner == size:
                        bins = int(self.left[size] // 2)
                        self._place(size, 2 * bins, self.bins, 2, 0)
                    else:
                        bins = int(min(self.left[size], self.left[partner]) if partner else self.left[size])
                        self._place(size, bins, self.bins, 1, 0)
                        if partner:
                            self._place(partner, bins, self.bins, 1, size)
                    self.bins += bins

    def _best_fit(self) -> None:
        """Longest first; sequences with equal room are handled together."""
        rooms: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        open_rooms = np.zeros(self.capacity + 1, bool)

        def keep(room: int, first: int, bins: int) -> None:
            if bins and room:
                rooms[room].append((first, bins))
                open_rooms[room] = True

        for size in np.flatnonzero(self.left)[::-1].tolist():
            while n := int(self.left[size]):
                found = np.flatnonzero(open_rooms[size:])
                if len(found):
                    room = size + int(found[0])
                    first, bins = rooms[room].pop()
                    open_rooms[room] = bool(rooms[room])
                else:
                    room, first, bins = self.capacity, self.bins, -(-n // (self.capacity // size))
                    self.bins += bins
                each = room // size
                full = min(bins, n // each)
                if full:
                    self._place(size, full * each, first, each, self.capacity - room)
                    keep(room - each * size, first, full)
                    keep(room, first + full, bins - full)
                else:
                    self._place(size, n, first, n, self.capacity - room)
                    keep(room - n * size, first, 1)
                    keep(room, first + 1, bins - 1)

    def lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted (length, first rank) keys and their places."""
        table = np.array(sorted(self.places), np.int64).reshape(-1, 5)
        return table[:, 0] * (1 << 48) + table[:, 1], table


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of at most ``capacity`` tokens each.

    Sequences are filled without gaps from offset 0. Rows whose length is null or outside
    1 to ``capacity`` get nulls. Rows of equal length are told apart by their place in a
    written copy of the input, so repeated rows each get a place.
    """
    reserved = ("_part", "_row", "_rank", "_before")
    kept = written(pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "pieces")
    sized = kept.where(F.col(length_col).between(1, capacity))
    counts = written(sized.groupBy(F.col(length_col).alias("_size"), "_part").agg(F.count("*").alias("_n")), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for size, n in counts.groupBy("_size").agg(F.sum("_n")).collect():  # at most one row per length
        histogram[size] = n
    keys, table = Plan(histogram, capacity).lookup()
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_size", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = (kept.withColumn("_rank", F.row_number().over(Window.partitionBy("_part", length_col).orderBy("_row")) - 1)
              .withColumnRenamed("_part", "_own")
              .join(starts, (F.col("_own") == F.col("_part")) & (F.col(length_col) == F.col("_size")), "left"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        ok = rank.notna().to_numpy()
        size, rank = size.fillna(0).to_numpy(np.int64), rank.fillna(0).to_numpy(np.int64)
        _, _from, first, per_bin, offset = table[np.maximum(np.searchsorted(keys, size * (1 << 48) + rank, "right") - 1, 0)].T \
            if len(table) else np.zeros((5, len(size)), np.int64) + 1
        own = rank - _from
        place_of = {"sequence_id": first + own // per_bin, "offset": offset + own % per_bin * size}
        return pd.DataFrame({name: pd.Series(x, dtype="Int64").where(ok) for name, x in place_of.items()})

    placed = ranked.withColumn("_place", place(F.col(length_col).cast("long"), F.col("_before") + F.col("_rank")))
    return placed.select(*[c for c in pieces.columns if c not in reserved], "_place.sequence_id", "_place.offset")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Encode whole texts (null: empty), end each with ``end_id`` and cut the longer ones.

    Returns per piece ``doc_id``, ``piece``, ``start`` (the document's ids before it), ``length``
    and the CRC-32 of its ids as little-endian 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                flat, lengths = with_end(*tokenizer(tokenizer_path).encode(part.column("text")), end_id)
                raw = memoryview(flat.astype("<u4").tobytes())
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                size = np.minimum(lengths[doc] - start, capacity)
                at = (np.cumsum(lengths) - lengths)[doc] + start
                crcs = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size),
                     pa.array(crcs, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"))
