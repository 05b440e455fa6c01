"""Feature jobs: price scaling, vocabularies, ANOVA selection, crosses, hashes, and the
wide and compact feature sets built from a split dataset.

Statistics are fitted on train rows only, except the default vocabularies, which see
train and test rows so that every test value has a code (``train_only_label_encode``
is the leakage-free variant with a spare code for unseen values). Fitted state is written as tables that later jobs reload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.config import (COMPACT_CATEGORICALS, COMPACT_NUMERICS, ITEM_TOWER_DENSE, ITEM_TOWER_SPARSE, TEST_DAY,
                               USER_TOWER_SPARSE, WIDE_CATEGORICALS)
from clickforge.functions.columns import cross, fill_codes
from clickforge.functions.dates import before_day, up_to_day
from clickforge.operators import features as ft
from clickforge.operators.aggregates import user_click_stats as click_stats
from clickforge.operators.joins import enrich
from clickforge.plans.datasets import split_dataset_table, train_with_price
from clickforge.sources import tables as tb
from clickforge.sources.storage import output_path, save_state, write_and_reload

EMBEDDING_DIM = 32


def train_price_counts(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    """(value, n): train impressions per price, unknown ads and NULL prices as 0."""
    rows = train_with_price(spark, data_dir, test_day)
    return ft.weighted_values(rows, F.coalesce(F.col("price"), F.lit(0.0)))


def _ad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.ads(spark, data_dir).select("adgroup_id", F.coalesce(F.col("price"), F.lit(0.0)).alias("price"))


def price_clip(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Each ad's price capped at the 0.99 quantile of train prices (no lower cap)."""
    cap = ft.fit_quantile_clip(train_price_counts(spark, data_dir), q)
    return _ad_prices(spark, data_dir).select(
        "adgroup_id", "price", F.lit(cap).alias("cap"), ft.clip_upper(F.col("price"), cap).alias("price_cleaned"))


def price_standardize(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Clipped price standardised by the impression-weighted train mean and population deviation."""
    counts = train_price_counts(spark, data_dir).cache()
    cap = ft.fit_quantile_clip(counts, q)
    clipped = counts.groupBy(ft.clip_upper(F.col("value"), cap).alias("value")).agg(F.sum("n").alias("n"))
    mean, std = ft.fit_standard_scale(clipped)
    counts.unpersist()
    cleaned = ft.clip_upper(F.col("price"), cap)
    return _ad_prices(spark, data_dir).select(
        "adgroup_id", F.lit(mean).alias("mean"), F.lit(std).alias("std"),
        ((cleaned - F.lit(mean)) / F.lit(std)).alias("price_normalized"))


def price_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped price centred by the train median and scaled by the interquartile range."""
    med, iqr = ft.fit_robust_scale(train_price_counts(spark, data_dir))
    return _ad_prices(spark, data_dir).select(
        "adgroup_id", F.lit(med).alias("median"), F.lit(iqr).alias("iqr"),
        ((F.col("price") - F.lit(med)) / F.lit(iqr)).alias("price_robust"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketched train price quantiles for clipping and robust scaling at very large scale."""
    rows = train_with_price(spark, data_dir)
    q = ft.approx_quantiles(rows, F.coalesce(F.col("price"), F.lit(0.0)), [0.25, 0.5, 0.75, 0.99], accuracy)
    return spark.createDataFrame([tuple(q)], "q25 double, q50 double, q75 double, q99 double")


def encoded_rows(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    """Enriched impressions up to the test day with NULL codes as -1 and the age-gender cross."""
    rows = enrich(tb.impressions(spark, data_dir).filter(up_to_day(test_day)),
                  tb.users(spark, data_dir), tb.ads(spark, data_dir))
    rows = fill_codes(rows, ["cms_segid", "final_gender_code", "age_level", "pvalue_level", "cate_id", "brand"])
    return rows.withColumn("age_gender", cross("age_level", "final_gender_code"))


def label_encode_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the seven compact categoricals over train and test rows, saved as a table."""
    vocab = ft.fit_label_encoder(encoded_rows(spark, data_dir), COMPACT_CATEGORICALS)
    return write_and_reload(spark, vocab, output_path(spark, data_dir, "vocabulary"))


def train_only_label_encode(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    """Vocabulary from train rows only, with one spare code per feature for unseen values."""
    rows = encoded_rows(spark, data_dir, test_day).filter(before_day(test_day))
    return ft.fit_label_encoder(rows, COMPACT_CATEGORICALS, spare=True)


def numeric_train_rows(spark: SparkSession, data_dir: str, test_day: int = TEST_DAY) -> DataFrame:
    """Train impressions with robust price and their user's click statistics (missing as 0)."""
    rows = train_with_price(spark, data_dir, test_day).withColumn("price", F.coalesce("price", F.lit(0.0)))
    med, iqr = ft.fit_robust_scale(ft.weighted_values(rows, F.col("price")))
    stats = click_stats(rows)
    out = rows.join(stats, "user_id", "left").withColumn("price_robust", (F.col("price") - F.lit(med)) / F.lit(iqr))
    return out


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA F of each compact numeric feature against the click label over train rows."""
    return ft.anova_f(numeric_train_rows(spark, data_dir), COMPACT_NUMERICS)


def select_best_numeric(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three numeric features with the highest F, as ``<feature>_selected`` columns."""
    return ft.select_best(anova_f_scores(spark, data_dir), COMPACT_NUMERICS, k)


def tower_spec(vocab: DataFrame, selected: list[str]) -> DataFrame:
    """One row per model input: tower, sparse or dense, vocabulary size (codes + 1) and width."""
    spark = vocab.sparkSession
    sizes = vocab.filter(F.col("value").isNotNull()).groupBy("feature").agg((F.count(F.lit(1)) + 1).alias("vocabulary_size"))
    rows = ([(f, "user", "sparse") for f in USER_TOWER_SPARSE] + [(f, "item", "sparse") for f in ITEM_TOWER_SPARSE]
            + [(f, "item", "dense") for f in (*ITEM_TOWER_DENSE, *selected)])
    spec = spark.createDataFrame(rows, "feature string, tower string, kind string")
    return (spec.join(sizes, "feature", "left")
            .select("feature", "tower", "kind",
                    F.when(F.col("kind") == "sparse", F.col("vocabulary_size")).cast("bigint").alias("vocabulary_size"),
                    F.when(F.col("kind") == "sparse", F.lit(EMBEDDING_DIM)).otherwise(F.lit(1)).cast("int").alias("embedding_dim")))


def tower_input_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = ft.fit_label_encoder(encoded_rows(spark, data_dir), COMPACT_CATEGORICALS)
    selected = [r["selected_name"] for r in select_best_numeric(spark, data_dir).orderBy("rank").collect()]
    return tower_spec(vocab, selected)


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-gender and category-brand crosses per enriched impression (NULL codes as -1)."""
    rows = enrich(tb.impressions(spark, data_dir), tb.users(spark, data_dir), tb.ads(spark, data_dir))
    return rows.select("impression_id", "user_id", "adgroup_id", cross("age_level", "final_gender_code").alias("age_gender"),
                       cross("cate_id", "brand").alias("cate_brand"))


def hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 1000-bucket hashes of the user, ad, campaign and advertiser ids per impression."""
    rows = tb.impressions(spark, data_dir).join(tb.ads(spark, data_dir).select("adgroup_id", "campaign_id", "customer_id"),
                                                "adgroup_id", "left")
    ids = ["user_id", "adgroup_id", "campaign_id", "customer_id"]
    return ft.hash_columns(rows, ids).select("impression_id", *[f"{c}_hash" for c in ids])


def _saved(df: DataFrame, state_path: str | None, name: str) -> DataFrame:
    """Write fitted state under ``state_path`` and continue from the written table; without a
    path, keep it cached so the several joins that apply it do not refit it."""
    if state_path is None:
        return df.persist()
    return write_and_reload(df.sparkSession, df, f"{state_path}/{name}")


def wide_features(dataset: DataFrame, q: float = 0.99, state_path: str | None = None):
    """Wide feature set of a split dataset: clipped and standardised price and seventeen
    encoded categoricals, among them four id hashes and two crosses. Returns (features, state tables).
    The dataset is read several times, so it should be a written table."""
    spark = dataset.sparkSession
    train = dataset.filter(F.col("split") == "train")
    counts = ft.weighted_values(train, F.coalesce(F.col("price"), F.lit(0.0))).cache()
    cap = ft.fit_quantile_clip(counts, q)
    mean, std = ft.fit_standard_scale(counts.groupBy(ft.clip_upper(F.col("value"), cap).alias("value"))
                                      .agg(F.sum("n").alias("n")))
    counts.unpersist()
    df = dataset.withColumn("price_cleaned", ft.clip_upper(F.coalesce(F.col("price"), F.lit(0.0)), cap))
    df = df.withColumn("price_normalized", (F.col("price_cleaned") - F.lit(mean)) / F.lit(std))
    df = ft.hash_columns(df, ["user_id", "adgroup_id", "campaign_id", "customer_id"])
    df = df.withColumn("age_gender", cross("age_level", "final_gender_code")).withColumn("cate_brand", cross("cate_id", "brand"))
    vocab = _saved(ft.fit_label_encoder(df, WIDE_CATEGORICALS), state_path, "vocabulary")
    enc = ft.apply_label_encoder(df, vocab, WIDE_CATEGORICALS)
    cols = ["impression_id", "split", "label", *WIDE_CATEGORICALS, "price_cleaned", "price_normalized"]
    scalers = spark.createDataFrame([("price_cap", cap), ("price_mean", mean), ("price_std", std)], "name string, value double")
    return enc.select(*cols), {"vocabulary": vocab, "scalers": scalers}


def compact_features(dataset: DataFrame, k: int = 3, state_path: str | None = None):
    """Compact feature set of a split dataset: robust price, age-gender cross, train user
    click statistics (0 for unseen users), seven encoded categoricals and copies of the
    best ``k`` numerics by ANOVA F as ``<col>_selected``. Returns (features, state, selected)."""
    spark = dataset.sparkSession
    train = dataset.filter(F.col("split") == "train")
    price = F.coalesce(F.col("price"), F.lit(0.0))
    med, iqr = ft.fit_robust_scale(ft.weighted_values(train, price))
    stats = click_stats(train.withColumn("price", price))
    df = fill_codes(dataset, ["cms_segid", "final_gender_code", "age_level", "pvalue_level", "cate_id", "brand"])
    df = (df.withColumn("price_robust", (price - F.lit(med)) / F.lit(iqr))
            .withColumn("age_gender", cross("age_level", "final_gender_code"))
            .join(stats, "user_id", "left"))
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(stats.schema[c].dataType))
                         for c in ("user_click_count", "user_click_rate", "user_avg_price")})
    scores = ft.anova_f(df.filter(F.col("split") == "train"), COMPACT_NUMERICS)
    best = [r["feature"] for r in ft.select_best(scores, COMPACT_NUMERICS, k).orderBy("rank").collect()]
    selected = [c for c in COMPACT_NUMERICS if c in best]
    vocab = _saved(ft.fit_label_encoder(df, COMPACT_CATEGORICALS), state_path, "vocabulary")
    enc = ft.apply_label_encoder(df, vocab, COMPACT_CATEGORICALS)
    enc = enc.withColumns({f"{c}_selected": F.col(c) for c in selected})
    cols = ["impression_id", "user_id", "adgroup_id", "split", "label", *COMPACT_CATEGORICALS, *COMPACT_NUMERICS,
            *[f"{c}_selected" for c in selected]]
    scalers = spark.createDataFrame([("price_median", med), ("price_iqr", iqr)], "name string, value double")
    state = {"vocabulary": vocab, "scalers": scalers, "user_click_stats": stats, "anova": scores}
    return enc.select(*cols), state, [f"{c}_selected" for c in selected]


def wide_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide features of all impressions up to the test day; vocabulary and scalers are saved as tables."""
    dataset = split_dataset_table(spark, data_dir, "wide_feature_dataset")
    path = output_path(spark, data_dir, "wide_feature_state")
    feats, state = wide_features(dataset, state_path=path)
    save_state({k: v for k, v in state.items() if k != "vocabulary"}, path)
    return write_and_reload(spark, feats, output_path(spark, data_dir, "wide_features"))


def compact_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact features of all impressions up to the test day; fitted state is saved as tables."""
    dataset = split_dataset_table(spark, data_dir, "compact_feature_dataset")
    path = output_path(spark, data_dir, "compact_feature_state")
    feats, state, _ = compact_features(dataset, state_path=path)
    save_state({k: v for k, v in state.items() if k != "vocabulary"}, path)
    return write_and_reload(spark, feats, output_path(spark, data_dir, "compact_features"))
