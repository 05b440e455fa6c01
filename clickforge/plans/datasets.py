"""Dataset jobs: cleaned dimensions, the canonical impression table, behaviour profiles,
enrichment, sampling, splits and the full and sampled training sets.

Each job takes a SparkSession and the folder holding the raw Parquet tables and
returns a DataFrame. Jobs that write tables write under the session's shared folder
(see ``sources.storage``) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.config import AD_CODES, SAMPLE_FRACTION, SEED, TEST_DAY, USER_CODES
from clickforge.functions.columns import fill_codes, fill_values
from clickforge.functions.dates import before_day, day_start, up_to_day, utc_day
from clickforge.operators import aggregates as agg
from clickforge.operators.joins import attach_behavior, coverage, enrich
from clickforge.operators.splits import sample_fraction, split_by_day, stratified_split
from clickforge.sources import tables as tb
from clickforge.sources.storage import output_path, write_and_reload, write_splits, write_table
from clickforge.streaming.merge import key_bucket, refresh_buckets

#: Buckets of the popularity table; raise it with the catalogue.
POPULARITY_BUCKETS = 64
IMPRESSION_COLUMNS = ("impression_id", "user_id", "time_stamp", "adgroup_id", "pid", "label")
PROFILE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in agg.PROFILE_COLUMNS[1:9]]
    + [T.StructField(c, T.DoubleType()) for c in agg.PROFILE_COLUMNS[9:]])


def clean_users(users: DataFrame) -> DataFrame:
    """Canonical user dimension with every missing attribute code replaced by -1."""
    return fill_codes(users.select("user_id", *USER_CODES), USER_CODES)


def clean_ads(ads: DataFrame) -> DataFrame:
    """Canonical ad dimension: missing codes -1, missing price 0 (outliers kept)."""
    out = fill_codes(ads.select("adgroup_id", *AD_CODES, "price"), AD_CODES)
    return fill_values(out, {"price": 0.0})


def clean_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned user dimension (one row per input row) and return it."""
    return write_and_reload(spark, clean_users(tb.users(spark, data_dir)), output_path(spark, data_dir, "users_clean"))


def clean_ad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ad dimension (one row per input row) and return it."""
    return write_and_reload(spark, clean_ads(tb.ads(spark, data_dir)), output_path(spark, data_dir, "ads_clean"))


IMPRESSIONS_TABLE_SCHEMA = T.StructType([
    T.StructField("impression_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("time_stamp", T.LongType()), T.StructField("adgroup_id", T.LongType()),
    T.StructField("pid", T.StringType()), T.StructField("label", T.IntegerType()), T.StructField("day", T.IntegerType())])


def canonical_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions with their UTC day (yyyyMMdd); every row and day kept."""
    return impressions.select(*IMPRESSION_COLUMNS, utc_day("time_stamp").alias("day"))


def ingest_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the canonical impression table partitioned by day, replacing earlier output."""
    path = output_path(spark, data_dir, "impressions")
    write_table(canonical_impressions(tb.impressions(spark, data_dir)), path, partition_by=["day"])
    return spark.read.schema(IMPRESSIONS_TABLE_SCHEMA).parquet(path)


def profile_or_empty(spark: SparkSession, behaviors: DataFrame | None, **kw) -> DataFrame:
    if behaviors is None:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return agg.behavior_profile(behaviors, **kw)


def behavior_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every user of the whole behaviour log and write it with per-user category
    and brand counts. The log is read once. Without a behaviour log there is no profile and nothing is written."""
    behaviors = tb.behaviors(spark, data_dir)
    if behaviors is None:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    actions = write_and_reload(spark, agg.action_counts(behaviors), output_path(spark, data_dir, "user_action_counts"))
    cates = write_and_reload(spark, agg.key_counts(actions, "cate"), output_path(spark, data_dir, "user_category_counts"))
    brands = write_and_reload(spark, agg.key_counts(actions, "brand"), output_path(spark, data_dir, "user_brand_counts"))
    profile = agg.profile_from_counts(actions, cates, brands)
    return write_and_reload(spark, profile, output_path(spark, data_dir, "behavior_profile"))


def behavior_profile_before_cutoff(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    """Profile from actions strictly before the test day, so test rows see no future behaviour."""
    return profile_or_empty(spark, tb.behaviors(spark, data_dir), before_ts=day_start(test_day))


def approx_behavior_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile with sketched distinct category and brand counts, for very large logs."""
    return profile_or_empty(spark, tb.behaviors(spark, data_dir), approximate=True)


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_key_counts(tb.behaviors_or_empty(spark, data_dir), "cate")


def user_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_key_counts(tb.behaviors_or_empty(spark, data_dir), "brand")


ENRICH_COLUMNS = ("impression_id", "user_id", "adgroup_id", "time_stamp", "pid", "label",
                  "final_gender_code", "age_level", "pvalue_level", "cate_id", "brand", "price")


def enrich_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression with user and ad attributes (left joins; unknown keys give NULLs)."""
    return enrich(tb.impressions(spark, data_dir), tb.users(spark, data_dir), tb.ads(spark, data_dir)) \
        .select(*ENRICH_COLUMNS)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression rows with no user profile, no ad row and no behaviour."""
    return coverage(tb.impressions(spark, data_dir), tb.users(spark, data_dir), tb.ads(spark, data_dir),
                    tb.behaviors(spark, data_dir))


def impression_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> DataFrame:
    """Deterministic sample by impression id, taken before any join."""
    return sample_fraction(tb.impressions(spark, data_dir), ["impression_id"], fraction, seed=seed) \
        .select(*IMPRESSION_COLUMNS)


def day_split(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    out = split_by_day(tb.impressions(spark, data_dir), test_day)
    return out.select("impression_id", "user_id", "adgroup_id", "label", "day", "split")


def stratified_split_job(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    """80/20 split keeping the click share, over impressions up to the test day."""
    rows = tb.impressions(spark, data_dir).filter(up_to_day(test_day)).select("impression_id", "user_id", "adgroup_id", "label")
    return stratified_split(rows, "impression_id")


def train_rows(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    return tb.impressions(spark, data_dir).filter(before_day(test_day))


def label_summary(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    """Rows and positive rate per day-split side and overall."""
    return agg.label_summary(split_by_day(tb.impressions(spark, data_dir), test_day, day_col=None),
                             by="split", out_name="side")


def class_weights(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    return agg.class_weights(train_rows(spark, data_dir, test_day))


def positive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.positive_history(tb.impressions(spark, data_dir))


def train_with_price(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    ads = tb.ads(spark, data_dir).select("adgroup_id", "price")
    return train_rows(spark, data_dir, test_day).join(ads, "adgroup_id", "left")


def user_click_stats(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    return agg.user_click_stats(train_with_price(spark, data_dir, test_day))


def leave_one_out_click_stats(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    return agg.leave_one_out_click_rate(train_rows(spark, data_dir, test_day))


def popularity_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stored popularity with click counts of the impression log into a bucketed table.

    Only buckets with a changed count are rewritten, none by a rerun on the same log."""
    current = tb.read_table(spark, data_dir, "item_popularity")
    merged = agg.upsert_popularity(current, agg.click_counts(tb.impressions(spark, data_dir)))
    path = output_path(spark, data_dir, "item_popularity_buckets")
    refresh_buckets(merged.withColumn("bucket", key_bucket("item_id", POPULARITY_BUCKETS)), path)
    return spark.read.schema("item_id bigint, popularity bigint, bucket int").parquet(path).drop("bucket")


COMPLETE_COLUMNS = (
    "impression_id", "user_id", "time_stamp", "adgroup_id", "pid", "label", *USER_CODES,
    "cate_id", "campaign_id", "customer_id", "brand", "price", *agg.PROFILE_COLUMNS[1:], "date")


def complete_dataset_frame(impressions: DataFrame, users: DataFrame, ads: DataFrame, profile: DataFrame | None,
                           test_day: int = TEST_DAY, stage=None) -> DataFrame:
    """Every impression up to the test day with user, ad and behaviour columns, split 80/20 by label.

    ``stage``, when given, takes the joined rows and returns them written (see ``staged``):
    the split reads its input three times, and should not redo the joins each time.
    """
    rows = impressions.filter(up_to_day(test_day))
    joined = attach_behavior(enrich(rows, users, ads), profile)
    if profile is None:
        joined = joined.withColumns({c: F.lit(0).cast("bigint") for c in agg.PROFILE_COLUMNS[1:9] if c != "last_action_time"})
        joined = joined.withColumn("last_action_time", F.lit(None).cast("bigint"))
        joined = joined.withColumns({c: F.lit(0.0) for c in agg.PROFILE_COLUMNS[9:]})
    joined = joined.withColumn("date", utc_day("time_stamp")).select(*COMPLETE_COLUMNS)
    if stage is not None:
        joined = stage(joined)
    return stratified_split(joined, "impression_id")


def complete_dataset(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    """Build the full training set, write train and test (replacing earlier output) and a summary."""
    behaviors = tb.behaviors(spark, data_dir)
    profile = agg.behavior_profile(behaviors) if behaviors is not None else None
    df = complete_dataset_frame(tb.impressions(spark, data_dir), tb.users(spark, data_dir), tb.ads(spark, data_dir),
                                profile, test_day, stage=staged(spark, data_dir, "complete_dataset_rows"))
    path = output_path(spark, data_dir, "complete_dataset")
    write_splits(df, path)
    out = spark.read.parquet(path)
    write_table(agg.label_summary(out), output_path(spark, data_dir, "complete_dataset_summary"))
    return out


SAMPLED_COLUMNS = ("impression_id", "user_id", "adgroup_id", "pid", "label", *USER_CODES,
                   "cate_id", "campaign_id", "customer_id", "brand", "price")


def sampled_dataset_frame(impressions: DataFrame, users: DataFrame, ads: DataFrame, fraction: float = SAMPLE_FRACTION,
                          test_day: int = TEST_DAY, seed: int = SEED, stage=None) -> DataFrame:
    """Sample impressions by id before the joins, fill attributes, drop later days, split 80/20.

    ``stage`` works as in ``complete_dataset_frame``."""
    sample = sample_fraction(impressions.filter(up_to_day(test_day)), ["impression_id"], fraction, seed=seed)
    joined = enrich(sample, users, ads)
    filled = fill_codes(joined, [*USER_CODES, *AD_CODES])
    filled = filled.withColumn("pid", F.coalesce(F.col("pid"), F.lit("-1")))
    filled = fill_values(filled, {"price": 0.0}).select(*SAMPLED_COLUMNS)
    if stage is not None:
        filled = stage(filled)
    return stratified_split(filled, "impression_id", seed=seed)


def staged(spark: SparkSession, data_dir: str, name: str):
    """A step that writes rows as table ``name`` under the shared folder and continues from
    the written table, so later passes read it instead of recomputing its lineage."""
    return lambda df: write_and_reload(spark, df, output_path(spark, data_dir, name))


def split_dataset_table(spark: SparkSession, data_dir: str, name: str, fraction: float = 1.0) -> DataFrame:
    """Impressions with filled attributes, split and written once as table ``name``, for jobs that fit
    several states on them (each fit would otherwise redo the joins and the split)."""
    df = sampled_dataset_frame(tb.impressions(spark, data_dir), tb.users(spark, data_dir), tb.ads(spark, data_dir), fraction,
                               stage=staged(spark, data_dir, f"{name}_rows"))
    return write_and_reload(spark, df, output_path(spark, data_dir, name))


def sampled_dataset(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                    test_day: int = TEST_DAY) -> DataFrame:
    """Build the 10% dataset, write train and test (replacing earlier output) and a summary."""
    df = sampled_dataset_frame(tb.impressions(spark, data_dir), tb.users(spark, data_dir), tb.ads(spark, data_dir),
                               fraction, test_day, stage=staged(spark, data_dir, "sampled_dataset_rows"))
    path = output_path(spark, data_dir, "sampled_dataset")
    write_splits(df, path)
    out = spark.read.parquet(path)
    write_table(agg.label_summary(out), output_path(spark, data_dir, "sampled_dataset_summary"))
    return out


def user_interest_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, maps category -> actions and brand -> actions over the whole behaviour log.

    This is the map form of the category and brand count tables. Map keys cannot be
    NULL, so actions without a category or brand count only in the long tables. Each
    map holds one entry per distinct value of the user, bounded by the catalogue.
    """
    behaviors = tb.behaviors_or_empty(spark, data_dir)

    def as_map(key: str, out: str) -> DataFrame:
        counts = agg.user_key_counts(behaviors.filter(F.col(key).isNotNull()), key)
        return counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct(key, "n"))).alias(out))

    return as_map("cate", "category_counts").join(as_map("brand", "brand_counts"), "user_id", "full_outer")
