"""Exactly-once merges of micro-batches into keyed tables.

State lives in hash buckets of the key and in versions named by the last batch they
include (``through=<batch id>``). A micro-batch reads, for the buckets its rows touch,
the latest state version *before* itself, folds in its own pre-aggregated rows, and
writes the result as version ``through=<its id>``. A replayed batch therefore reads the
same earlier state and writes the same version again, so nothing is counted twice,
and each batch's work is proportional to the state of the buckets it touches rather
than to the whole history. Published tables are rewritten bucket by bucket (dynamic
partition overwrite), which updates rows by key without rewriting the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bucket(col: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def state_before(spark: SparkSession, path: str, batch_id: int, buckets: list[int]) -> DataFrame | None:
    """Latest state version written by a batch before ``batch_id``, for the given buckets."""
    if not path_exists(spark, path):
        return None
    versions = spark.read.parquet(path).filter((F.col("through") < batch_id) & F.col("bucket").isin(buckets))
    # One row per bucket: bounded by the bucket count, so it is broadcast.
    latest = versions.groupBy("bucket").agg(F.max("through").alias("through"))
    return versions.join(F.broadcast(latest), ["bucket", "through"]).drop("through")


def fold_state(spark: SparkSession, path: str, batch_id: int, buckets: list[int], delta: DataFrame, fold) -> DataFrame:
    """Write ``fold(previous state union delta)`` as version ``through=batch_id`` and return it."""
    prev = state_before(spark, path, batch_id, buckets)
    # The delta is folded on its full key first, so raw rows are combined map-side and a
    # hot key never sends its raw rows through one task.
    folded = fold(delta)
    if prev is None:
        merged = folded.repartition("bucket")
    else:
        # Shuffle state and folded delta on the bucket alone: the fold's grouping (bucket
        # first) needs no further exchange, and each bucket is written by one task.
        merged = fold(prev.unionByName(folded.select(*prev.columns)).repartition("bucket"))
    target = f"{path}/through={batch_id}"
    merged.write.mode("overwrite").partitionBy("bucket").parquet(target)
    return spark.read.parquet(target)


def publish_buckets(df: DataFrame, table_path: str) -> None:
    """Overwrite the table's buckets present in ``df`` (which carries ``bucket``), one
    writing task per bucket."""
    (df.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("bucket").parquet(table_path))


def refresh_buckets(df: DataFrame, table_path: str) -> list[int]:
    """Bring the bucketed table to the rows of ``df`` (which carries ``bucket``) and return the buckets rewritten.

    A bucket is rewritten only if its row count or the sum of its rows' hashes differs, so a rerun,
    also one after a stopped write, repairs what is missing and leaves the rest alone. ``df`` is computed
    twice unless the table is new.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{table_path}/_SUCCESS"):
        df.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(table_path)
        return [r["bucket"] for r in spark.read.parquet(table_path).select("bucket").distinct().collect()]
    columns = [c for c in df.columns if c != "bucket"]
    prints = [rows.groupBy("bucket").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).alias(side))
              for rows, side in ((df, "new"), (spark.read.parquet(table_path), "old"))]
    differ = prints[0].join(prints[1], "bucket", "full_outer").filter(~F.col("new").eqNullSafe(F.col("old"))).collect()
    if any(r["new"] is None for r in differ):  # a bucket without rows can only be left out by writing the table anew
        df.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(table_path)
    elif differ:
        publish_buckets(df.filter(F.col("bucket").isin([r["bucket"] for r in differ])), table_path)
    return sorted(r["bucket"] for r in differ)


def run_available(stream_writer) -> None:
    """Process every input file available now, then stop (progress is kept in the checkpoint)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
