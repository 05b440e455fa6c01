"""Stored tables after repeated and changed writes."""

import os

from pyspark.sql import functions as F

from clickforge.operators import aggregates as agg
from clickforge.plans import datasets
from clickforge.sources import tables as tb
from clickforge.sources.storage import output_path, write_splits
from clickforge.streaming.merge import key_bucket, refresh_buckets


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_only_changed_buckets_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "counts")
    rows = spark.range(500).select(F.col("id").alias("item_id"), F.lit(1).cast("long").alias("popularity")).withColumn("bucket", key_bucket("item_id", 8))
    assert len(refresh_buckets(rows, path)) == 8
    before = _files(path)
    assert refresh_buckets(rows, path) == [] and _files(path) == before
    changed = rows.withColumn("popularity", F.when(F.col("item_id") == 7, 5).otherwise(F.col("popularity")))
    bucket = rows.where("item_id = 7").first()["bucket"]
    assert refresh_buckets(changed, path) == [bucket]
    assert {f for f in _files(path) ^ before if f"bucket={bucket}/" not in f} == set()
    stored = spark.read.parquet(path)
    assert stored.count() == 500 and stored.where("popularity = 5").select("item_id").collect() == [(7,)]
    refresh_buckets(rows.where(F.col("bucket") != bucket), path)
    assert spark.read.parquet(path).where(F.col("bucket") == bucket).count() == 0


def test_popularity_refresh_rerun_writes_nothing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    first = sorted(map(tuple, datasets.popularity_refresh_job(spark, folder).collect()))
    path = output_path(spark, folder, "item_popularity_buckets")
    before = _files(path)
    assert sorted(map(tuple, datasets.popularity_refresh_job(spark, folder).collect())) == first
    assert before and _files(path) == before


def test_a_split_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "splits")
    rows = spark.createDataFrame([(1, "train"), (2, "test")], "id long, split string")
    write_splits(rows, path)
    write_splits(rows.where("split = 'train'"), path)
    assert [r.id for r in spark.read.parquet(path).collect()] == [1]
    write_splits(rows.where("split = 'test'"), path, separate=True)
    assert spark.read.parquet(path).count() == 2


def test_count_tables_come_from_one_pass(spark, data_root):
    folder = os.path.join(data_root, "odd")
    datasets.behavior_profile_job(spark, folder)
    log = tb.behaviors(spark, folder)
    for name, key in (("user_category_counts", "cate"), ("user_brand_counts", "brand")):
        stored = spark.read.parquet(output_path(spark, folder, name))
        want = agg.user_key_counts(log, key)
        assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
