"""Connected components of links between integer ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.scratch import written


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` nodes under the links (a, b), within one task."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    return root


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest reachable id) of every id in ``links`` (columns ``a``, ``b``).

    Links are rewired in rounds, each written to the shared folder: every id links its larger
    neighbours to its smallest one, then its smaller ones likewise, until each component is a
    star around its smallest id. The neighbours of a popular id are never gathered: its
    smallest one is an aggregate, joined back to the links.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u != v").distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u != v").distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(least, "u")
        after = written(small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                        .where("u != v").distinct(), "links")
        edges = after
        centres = after.select(F.col("v").alias("u")).distinct().withColumn("n", F.lit(1))
        if after.groupBy("u").agg(F.count("*").alias("n")).union(centres).groupBy("u").agg(F.sum("n").alias("n")).where("n > 1").isEmpty():
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct())
