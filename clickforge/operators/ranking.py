"""Ranks, dense indexes and running totals that stay distributed.

A window partitioned only by a low-cardinality key (a label, a model) runs on as
many tasks as that key has values. These helpers cut the ordering key into ordered
buckets instead: they count each bucket, take running offsets over that small
table, and rank within ``(group, bucket)`` partitions, so the work spreads over
``buckets`` tasks per group whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _offsets(counts: DataFrame, group_cols, bucket_col: str, value_cols) -> DataFrame:
    """Per (group, bucket): the sums of ``value_cols`` over all earlier buckets of the group."""
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0)))
    w = w.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*group_cols, bucket_col,
                         *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_before_{c}") for c in value_cols])


def global_row_number(df: DataFrame, group_cols, bucket: Column, order_cols, out: str = "rank") -> DataFrame:
    """1-based position of each row within its group by ``order_cols``.

    ``bucket`` must be an integer that is non-decreasing in the ordering (for example
    ``floor(u * n)`` for a uniform ``u``). The bucket count table holds one row per
    (group, bucket) present, a number the caller bounds, so it is broadcast.
    """
    group_cols = list(group_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, group_cols, "_bucket", ["_n"])
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    return (b.join(F.broadcast(offsets), [*group_cols, "_bucket"])
             .withColumn(out, F.col("_before__n") + F.row_number().over(w))
             .drop("_bucket", "_before__n"))


def dense_index(df: DataFrame, key: str, n_buckets: int = 64, out: str = "idx") -> DataFrame:
    """Number the distinct values of ``key`` 0..M-1 (any fixed bijection), without a single-task window."""
    keys = df.select(key).distinct()
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets))
    ranked = global_row_number(keys, [], bucket, [F.col(key)], out="_pos")
    return ranked.select(key, (F.col("_pos") - 1).alias(out))


def running_sums(df: DataFrame, group_cols, bucket: Column, order_cols, value_cols) -> DataFrame:
    """Inclusive running sums of ``value_cols`` within each group in the order ``order_cols``.

    ``bucket`` partitions the order into contiguous ranges as in ``global_row_number``.
    Adds ``cum_<col>`` columns.
    """
    group_cols = list(group_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(c) for c in value_cols])
    offsets = _offsets(counts, group_cols, "_bucket", value_cols)
    w = (Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = b.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    out = out.withColumns({f"cum_{c}": F.col(f"_before_{c}") + F.sum(c).over(w) for c in value_cols})
    return out.drop("_bucket", *[f"_before_{c}" for c in value_cols])


def top_k(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order_cols`` order, ranked 1..k without gaps.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle,
    so each input split sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
