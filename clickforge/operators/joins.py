"""Enrichment joins and coverage counts.

Dimension joins are plain left equi-joins: Spark broadcasts a side whose measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges, and
adaptive execution splits skewed partitions (a hot user or ad) at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(impressions: DataFrame, users: DataFrame | None, ads: DataFrame | None) -> DataFrame:
    """Left-join users on user_id, then ads on adgroup_id.

    Unmatched impressions stay with NULL attributes; a repeated dimension key multiplies
    rows; NULL keys never match.
    """
    out = impressions
    if users is not None:
        out = out.join(users, "user_id", "left")
    if ads is not None:
        out = out.join(ads, "adgroup_id", "left")
    return out


def attach_behavior(df: DataFrame, profile: DataFrame | None, fill: bool = True) -> DataFrame:
    """Left-join the behaviour profile; the ten counts and rates become 0, last_action_time stays NULL."""
    if profile is None:
        return df
    out = df.join(profile, "user_id", "left")
    if fill:
        measures = [c for c in profile.columns if c not in ("user_id", "last_action_time")]
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(profile.schema[c].dataType)) for c in measures})
    return out


def exclude_items(candidates: DataFrame, exclusions: DataFrame, on) -> DataFrame:
    """Remove candidate rows that appear in ``exclusions`` (an anti join on ``on``)."""
    return candidates.join(exclusions.select(*on).distinct(), list(on), "left_anti")


def coverage(impressions: DataFrame, users: DataFrame, ads: DataFrame, behaviors: DataFrame | None) -> DataFrame:
    """Impression rows without a user profile, without an ad row and without behaviour.

    Each side is reduced to its distinct keys first, so a repeated dimension key never
    multiplies impression rows.
    """
    u = users.select(F.col("user_id").alias("_u")).distinct().withColumn("_has_user", F.lit(1))
    a = ads.select(F.col("adgroup_id").alias("_a")).distinct().withColumn("_has_ad", F.lit(1))
    out = (impressions.select("user_id", "adgroup_id")
           .join(u, F.col("user_id") == F.col("_u"), "left")
           .join(a, F.col("adgroup_id") == F.col("_a"), "left"))
    aggs = [F.count(F.lit(1)).alias("impressions"),
            F.count_if(F.col("_has_user").isNull()).alias("no_user"),
            F.count_if(F.col("_has_ad").isNull()).alias("no_ad")]
    if behaviors is not None:
        b = behaviors.select(F.col("user_id").alias("_b")).distinct().withColumn("_has_b", F.lit(1))
        out = out.join(b, F.col("user_id") == F.col("_b"), "left")
        aggs.append(F.count_if(F.col("_has_b").isNull()).alias("no_behavior"))
    else:
        aggs.append(F.count(F.lit(1)).alias("no_behavior"))
    return out.agg(*aggs)
