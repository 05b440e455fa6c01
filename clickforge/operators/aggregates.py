"""Grouped statistics: behaviour profiles, per-user counts, click statistics, label summaries.

All of these are hash aggregations with map-side partial aggregation, so a user that
holds a large share of the rows is combined within each input split before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.config import BEHAVIOR_TAGS

PROFILE_COLUMNS = (
    "user_id", "total_actions", "ipv_count", "cart_count", "fav_count", "buy_count",
    "unique_cates_count", "unique_brands_count", "last_action_time", "buy_rate", "cart_rate", "fav_rate",
)


def _tag_counts():
    return [F.count_if(F.col("btag") == F.lit(tag)).alias(f"{tag}_count") for tag in BEHAVIOR_TAGS]


def _finish_profile(df: DataFrame) -> DataFrame:
    total = F.col("total_actions")
    return df.select(
        "user_id", "total_actions", "ipv_count", "cart_count", "fav_count", "buy_count",
        "unique_cates_count", "unique_brands_count",
        F.greatest(F.col("max_ts"), F.lit(0).cast("bigint")).alias("last_action_time"),
        (F.col("buy_count") / F.greatest(total, F.lit(1))).alias("buy_rate"),
        (F.col("cart_count") / F.greatest(total, F.lit(1))).alias("cart_rate"),
        (F.col("fav_count") / F.greatest(total, F.lit(1))).alias("fav_rate"),
    )


def behavior_profile(behaviors: DataFrame, before_ts: int | None = None, approximate: bool = False,
                     log2_size: int = 13) -> DataFrame:
    """One row per user: action counts, exact-tag counts, distinct categories and brands,
    the latest action time (at least 0) and the buy, cart and fav rates.

    Tags count only when they equal 'ipv', 'cart', 'fav' or 'buy' exactly; any other
    spelling counts in ``total_actions`` only. ``before_ts`` keeps actions strictly
    before that epoch second. ``approximate`` replaces the two exact distinct counts by
    HyperLogLog sketches of at most 2 ** ``log2_size`` bytes (relative standard deviation
    1.04 / sqrt of that), which avoids the row expansion that two exact distinct counts need
    on very large logs. A sketch grows with what it has met, so a user of few categories takes few bytes.
    """
    df = behaviors if before_ts is None else behaviors.filter(F.col("time_stamp") < F.lit(before_ts))
    if approximate:
        distinct = [F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_size)).alias(f"unique_{c}s_count") for c in ("cate", "brand")]
    else:
        distinct = [F.count_distinct("cate").alias("unique_cates_count"),
                    F.count_distinct("brand").alias("unique_brands_count")]
    agg = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_actions"), *_tag_counts(), *distinct,
        F.max("time_stamp").alias("max_ts"),
    )
    return _finish_profile(agg)


def action_counts(behaviors: DataFrame) -> DataFrame:
    """Actions per user, category and brand: all that the profile and the count tables need of the log.

    A user with a large share of the log spreads over as many groups as they met categories and brands.
    """
    return behaviors.groupBy("user_id", "cate", "brand").agg(
        F.count(F.lit(1)).alias("n"), *_tag_counts(), F.max("time_stamp").alias("max_ts"))


def key_counts(actions: DataFrame, key: str) -> DataFrame:
    """``user_key_counts`` from ``action_counts``."""
    return actions.groupBy("user_id", key).agg(F.sum("n").alias("n"))


def profile_from_counts(actions: DataFrame, cate_counts: DataFrame, brand_counts: DataFrame) -> DataFrame:
    """The behaviour profile from ``action_counts`` and the count tables of categories and brands.

    When those tables are built anyway, this replaces the row expansion of two exact
    distinct counts by sums over tables smaller than the log.
    """
    base = actions.groupBy("user_id").agg(F.sum("n").alias("total_actions"), *[F.sum(f"{t}_count").alias(f"{t}_count") for t in BEHAVIOR_TAGS],
                                          F.max("max_ts").alias("max_ts"))
    uc = cate_counts.groupBy("user_id").agg(F.count("cate").alias("unique_cates_count"))
    ub = brand_counts.groupBy("user_id").agg(F.count("brand").alias("unique_brands_count"))
    return _finish_profile(base.join(uc, "user_id").join(ub, "user_id"))


def user_key_counts(behaviors: DataFrame, key: str) -> DataFrame:
    """Actions per (user, key) over every tag; NULL keys form one group per user."""
    return behaviors.groupBy("user_id", key).agg(F.count(F.lit(1)).alias("n"))


def user_click_stats(train: DataFrame, price_col: str = "price") -> DataFrame:
    """Per user: impressions (not clicks), mean label and mean non-NULL price (0 when none)."""
    return train.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_click_count"),
        F.avg(F.col("label").cast("double")).alias("user_click_rate"),
        F.coalesce(F.avg(price_col), F.lit(0.0)).alias("user_avg_price"),
    )


def leave_one_out_click_rate(train: DataFrame, keep=("impression_id", "user_id", "label")) -> DataFrame:
    """Each row with its user's click rate over the user's *other* rows.

    Aggregates per user once and joins back, instead of a window over a user's rows,
    so a heavy user never has to sit in one sorted partition.
    """
    stats = train.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("label").cast("bigint")).alias("_clicks"))
    other = F.col("_n") - 1
    return (train.select(*keep).join(stats, "user_id")
            .select(*keep,
                    other.alias("user_other_count"),
                    F.when(other > 0, (F.col("_clicks") - F.col("label")) / other)
                     .otherwise(F.lit(0.0)).alias("user_loo_click_rate")))


def label_summary(df: DataFrame, by: str = "split", total_name: str = "all", out_name: str | None = None) -> DataFrame:
    """Row count and positive rate per value of ``by`` plus one overall row."""
    out_name = out_name or by
    both = df.rollup(by).agg(F.count(F.lit(1)).alias("rows"),
                             F.sum(F.col("label").cast("bigint")).alias("positives"),
                             F.grouping(by).alias("_total"))
    side = F.when(F.col("_total") == 1, F.lit(total_name)).otherwise(F.col(by).cast("string"))
    return both.select(side.alias(out_name), F.col("rows").cast("bigint").alias("rows"),
                       F.col("positives").cast("bigint").alias("positives"),
                       (F.col("positives") / F.col("rows")).alias("positive_rate"))


def class_weights(train: DataFrame) -> DataFrame:
    """Weight 1 for negatives and negatives / positives for positives; fails without positives."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    row = counts.agg(F.sum(F.when(F.col("label") == 0, F.col("rows"))).alias("neg"),
                     F.sum(F.when(F.col("label") == 1, F.col("rows"))).alias("pos")).first()
    neg, pos = row["neg"] or 0, row["pos"] or 0
    if pos == 0:
        raise ValueError("class weights need at least one positive row")
    spark = train.sparkSession
    return spark.createDataFrame(
        [(0, int(neg), 1.0), (1, int(pos), float(neg) / float(pos))],
        "label int, rows bigint, weight double")


def positive_history(df: DataFrame, user_col: str = "user_id", item_col: str = "adgroup_id",
                     label_col: str = "label") -> DataFrame:
    """Distinct (user, item) pairs with a positive label, with the number of positive rows."""
    return (df.filter(F.col(label_col) == 1)
              .groupBy(F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))


def click_counts(impressions: DataFrame) -> DataFrame:
    """Clicked rows per ad (repeats count): the new popularity of each clicked ad."""
    return (impressions.filter(F.col("label") == 1)
            .groupBy(F.col("adgroup_id").alias("item_id"))
            .agg(F.count(F.lit(1)).alias("popularity")))


def upsert_popularity(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge by item: a new count replaces the stored one (even when smaller); others stay."""
    cur = current.select("item_id", F.col("popularity").alias("_old"))
    new = updates.select("item_id", F.col("popularity").alias("_new"))
    return (cur.join(new, "item_id", "full_outer")
               .select("item_id", F.coalesce("_new", "_old").cast("bigint").alias("popularity")))

