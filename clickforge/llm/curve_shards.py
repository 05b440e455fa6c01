"""Shards along a Hilbert curve through the documents' metadata.

Each dimension is cut at its quantiles into equal steps; the position of a document's cell on
a Hilbert curve then orders the corpus so that neighbours are alike in all dimensions at once.
Equal runs of that order become shards, whose files a reader can skip by the range of any of
the dimensions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.llm.scratch import written

#: Bits of each dimension: 32 steps.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (integers below 2 ** bits).

    From the highest bit down, each dimension's bit either mirrors the first dimension's lower
    bits or swaps them with its own; a Gray code over all bits gives the position.
    """
    x = np.array(cells, np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = x[i] >> bit & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[i] >> bit & 1)
    return index


def with_text_order(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a number that orders each text column of ``columns`` (name of the number: column) by whole values.

    It counts the rows with a smaller text, so common texts take up as much room as their rows; null comes first.
    """
    for name, column in columns.items():
        counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_text")).agg(F.count("*").alias("_n"))
        placed = written(counts.repartitionByRange("_text").sortWithinPartitions("_text")
                         .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "text-order")
        before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        parts = placed.groupBy("_part").agg(F.sum("_n").alias("_n")).select("_part", before(Window.orderBy("_part")).alias("_start"))
        order = (placed.withColumn("_inside", before(Window.partitionBy("_part").orderBy("_row"))).join(parts, "_part")
                 .select("_text", (F.col("_start") + F.col("_inside")).cast("double").alias("_order")))
        rows = (rows.join(order, F.col(column) == F.col("_text"), "left").drop("_text")
                .withColumn(name, F.coalesce("_order", F.lit(-1.0))).drop("_order"))
    return rows


def along_curve(rows: DataFrame, dimensions: dict[str, Column], key: str, shards: int) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` to ``rows``: shard sizes differ by one row at most.

    ``dimensions`` are numeric columns without nulls. Rows of one cell are ordered by ``key``
    (null first), so a crowded cell is cut like any other run. ``slot`` counts from 0 within a
    shard. An empty table gives an empty result.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    rows = written(rows.withColumns(dict(zip(names, dimensions.values()))), "shard-rows")
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = rows.agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).first()
    edges = [np.unique(np.array(cuts[n] or [], float)) for n in names]  # 31 numbers a dimension

    @F.pandas_udf("long")
    def curve(*values: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([np.searchsorted(e, v.to_numpy(), "right") for e, v in zip(edges, values)], axis=1)))

    ordered = (rows.withColumn("curve", curve(*names)).drop(*names)
               .repartitionByRange("curve", key).sortWithinPartitions("curve", key))
    placed = written(ordered.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "curve-order")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))  # a row for each task that wrote
              .select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    total = placed.count()
    rank = F.col("_start") + F.col("_row") - F.col("_first")
    size, more = divmod(total, shards)
    wide = more * (size + 1)
    shard = F.when(rank < wide, F.floor(rank / (size + 1))).otherwise(more + F.floor((rank - wide) / max(size, 1)))
    start = F.col("shard") * size + F.least("shard", F.lit(more))
    return (placed.join(F.broadcast(starts), "_part").withColumn("_rank", rank)
            .withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_rank") - start).cast("long"))
            .drop("_part", "_row", "_first", "_start", "_rank"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the rows of ``along_curve``, with all columns they came with, as one folder per shard, in slot order."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
