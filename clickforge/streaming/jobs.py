"""Streaming jobs: impression ingest, the behaviour profile and item popularity kept
current while their logs arrive as files.

Each job reads its log with Structured Streaming's file source and an explicit schema,
keeps progress in a checkpoint under the shared folder, and processes whatever is
available (a restart resumes after the last committed batch). No watermark is set,
so late or out-of-order rows are never dropped. Keyed state is folded batch by batch
(see ``streaming.merge``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.config import BEHAVIOR_TAGS
from clickforge.operators.aggregates import PROFILE_COLUMNS
from clickforge.plans.datasets import IMPRESSIONS_TABLE_SCHEMA, PROFILE_SCHEMA, canonical_impressions
from clickforge.sources import tables as tb
from clickforge.sources.storage import output_path
from clickforge.streaming.merge import fold_state, key_bucket, path_exists, publish_buckets, run_available

BUCKETS = 64

# The file source skips files much older than the newest one it has seen; parts may arrive years late.
MAX_FILE_AGE = "36500d"


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tb.RAW_SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob keeps the source on this table's files whether it is one file or a folder of parts.
    return tb.canonical(reader.parquet(os.path.join(data_dir, f"{name}*.parquet")), name)


def _paths(spark: SparkSession, data_dir: str, job: str) -> dict:
    root = output_path(spark, data_dir, os.path.join("streams", job))
    return {k: os.path.join(root, k) for k in ("checkpoint", "table", "state")}


def impressions_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the canonical impressions, partitioned by day, through the exactly-once file sink."""
    p = _paths(spark, data_dir, "impressions")
    rows = canonical_impressions(_stream(spark, data_dir, "ad_impressions").drop("noclk"))
    run_available(rows.writeStream.format("parquet").option("checkpointLocation", p["checkpoint"])
                  .partitionBy("day").outputMode("append").option("path", p["table"]))
    return spark.read.schema(IMPRESSIONS_TABLE_SCHEMA).parquet(p["table"])


def _profile_batch(spark: SparkSession, p: dict):
    counts_path, cates_path, brands_path = (os.path.join(p["state"], k) for k in ("counts", "cates", "brands"))
    tag_cols = [f"{t}_count" for t in BEHAVIOR_TAGS]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three state folds: read its files once.
        b = batch.withColumn("bucket", key_bucket("user_id", BUCKETS)).persist()
        counts = b.groupBy("bucket", "user_id").agg(
            F.count(F.lit(1)).alias("total_actions"),
            *[F.count_if(F.col("btag") == F.lit(t)).alias(f"{t}_count") for t in BEHAVIOR_TAGS],
            F.max("time_stamp").alias("max_ts")).persist()
        touched = [r["bucket"] for r in counts.select("bucket").distinct().collect()]
        if not touched:
            counts.unpersist()
            b.unpersist()
            return
        sums = lambda df: df.groupBy("bucket", "user_id").agg(
            *[F.sum(c).alias(c) for c in ("total_actions", *tag_cols)], F.max("max_ts").alias("max_ts"))
        tot = fold_state(spark, counts_path, batch_id, touched, counts, sums)
        cates = fold_state(spark, cates_path, batch_id, touched,
                           b.filter(F.col("cate").isNotNull()).select("bucket", "user_id", "cate"), lambda df: df.distinct())
        brands = fold_state(spark, brands_path, batch_id, touched,
                            b.filter(F.col("brand").isNotNull()).select("bucket", "user_id", "brand"), lambda df: df.distinct())
        counts.unpersist()
        b.unpersist()
        uc = cates.groupBy("user_id").agg(F.count(F.lit(1)).alias("unique_cates_count"))
        ub = brands.groupBy("user_id").agg(F.count(F.lit(1)).alias("unique_brands_count"))
        j = tot.join(uc, "user_id", "left").join(ub, "user_id", "left")
        total = F.col("total_actions")
        profile = j.select(
            "user_id", total.cast("bigint").alias("total_actions"),
            *[F.col(c).cast("bigint").alias(c) for c in tag_cols],
            F.coalesce("unique_cates_count", F.lit(0)).cast("bigint").alias("unique_cates_count"),
            F.coalesce("unique_brands_count", F.lit(0)).cast("bigint").alias("unique_brands_count"),
            F.greatest(F.col("max_ts"), F.lit(0).cast("bigint")).alias("last_action_time"),
            (F.col("buy_count") / total).alias("buy_rate"), (F.col("cart_count") / total).alias("cart_rate"),
            (F.col("fav_count") / total).alias("fav_rate"), "bucket")
        publish_buckets(profile, p["table"])
    return merge


def behavior_profile_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the per-user behaviour profile current as the behaviour log arrives."""
    p = _paths(spark, data_dir, "behavior_profile")
    stream = _stream(spark, data_dir, "behavior_log", max_files)
    run_available(stream.writeStream.foreachBatch(_profile_batch(spark, p)).option("checkpointLocation", p["checkpoint"]))
    try:
        return spark.read.parquet(p["table"]).select(*PROFILE_COLUMNS)
    except Exception as exc:  # no batch has produced a row yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], PROFILE_SCHEMA)


def popularity_stream_upsert(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep item popularity current: clicks seen so far per ad replace the stored counts."""
    p = _paths(spark, data_dir, "popularity")
    clicks_path = os.path.join(p["state"], "clicks")
    stored = tb.read_table(spark, data_dir, "item_popularity").withColumn("bucket", key_bucket("item_id", BUCKETS))

    def merge(batch: DataFrame, batch_id: int) -> None:
        clicks = (batch.filter(F.col("label") == 1).groupBy(F.col("adgroup_id").alias("item_id"))
                  .agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", key_bucket("item_id", BUCKETS))).persist()
        # The first batch publishes every bucket, also when an interrupted attempt left some of them.
        first = batch_id == 0 or not path_exists(spark, p["table"])
        touched = list(range(BUCKETS)) if first else [r["bucket"] for r in clicks.select("bucket").distinct().collect()]
        if not touched:
            clicks.unpersist()
            return
        seen = fold_state(spark, clicks_path, batch_id, touched, clicks,
                          lambda df: df.groupBy("bucket", "item_id").agg(F.sum("n").alias("n")))
        clicks.unpersist()
        old = stored.filter(F.col("bucket").isin(touched)).select("bucket", "item_id", F.col("popularity").alias("_old"))
        merged = old.join(seen.withColumnRenamed("n", "_new"), ["bucket", "item_id"], "full_outer")
        publish_buckets(merged.select("item_id", F.coalesce("_new", "_old").cast("bigint").alias("popularity"), "bucket"),
                        p["table"])

    stream = _stream(spark, data_dir, "ad_impressions", max_files)
    run_available(stream.writeStream.foreachBatch(merge).option("checkpointLocation", p["checkpoint"]))
    if not path_exists(spark, p["table"]):
        return stored.select("item_id", "popularity")
    return spark.read.parquet(p["table"]).select("item_id", "popularity")
