"""Approximate distinct counts of the behaviour profile."""

from clickforge.operators.aggregates import behavior_profile


def test_approximate_counts_take_sketches_that_grow_with_their_user(spark):
    log = spark.range(3000).selectExpr("CASE WHEN id < 10 THEN 1 ELSE 2 END AS user_id", "id AS time_stamp", "'ipv' AS btag",
                                       "id AS cate", "CAST(NULL AS BIGINT) AS brand")
    profile = behavior_profile(log, approximate=True)
    assert "hll_sketch_agg" in profile._jdf.queryExecution().optimizedPlan().toString()
    rows = {r.user_id: r for r in profile.collect()}
    assert rows[1].unique_cates_count == 10 and abs(rows[2].unique_cates_count - 2990) < 0.05 * 2990
    assert rows[1].unique_brands_count == 0
