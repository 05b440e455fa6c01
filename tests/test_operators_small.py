"""Small hand-computed cases for the operators, built in the test (odd rows included)."""

import math

import pytest
from pyspark.sql import functions as F

from clickforge.functions.columns import cross
from clickforge.functions.dates import utc_day
from clickforge.operators import aggregates as agg
from clickforge.operators import features as ft
from clickforge.operators import history as hs
from clickforge.operators import negatives as ng
from clickforge.sources.tables import RAW_SCHEMAS, read_csv


def test_cross_of_missing_code(spark):
    df = spark.createDataFrame([(None, 2), (3, -1)], "age_level long, final_gender_code long")
    assert [r.x for r in df.select(cross("age_level", "final_gender_code").alias("x")).collect()] == ["-1_2", "3_-1"]


def test_behavior_profile_counts_exact_tags(spark):
    df = spark.createDataFrame([(1, 5, "ipv", 1, 7), (1, 6, "ipv", 1, 7), (1, 7, "buy", None, None), (1, 0, " buy", 2, 8)],
                               "user_id long, time_stamp long, btag string, cate long, brand long")
    r = agg.behavior_profile(df).first()
    assert (r.total_actions, r.ipv_count, r.buy_count, r.unique_cates_count, r.unique_brands_count) == (4, 2, 1, 2, 2)
    assert r.buy_rate == 0.25 and r.last_action_time == 7


def test_click_stats(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 0, 20.0), (1, 0, 30.0), (1, 0, 40.0)], "user_id long, label int, price double")
    r = agg.user_click_stats(df).first()
    assert (r.user_click_count, r.user_click_rate, r.user_avg_price) == (4, 0.25, 25.0)


def test_upsert_popularity(spark):
    cur = spark.createDataFrame([(1, 5), (2, 2)], "item_id long, popularity long")
    new = spark.createDataFrame([(1, 1), (3, 4)], "item_id long, popularity long")
    assert sorted(map(tuple, agg.upsert_popularity(cur, new).collect())) == [(1, 1), (2, 2), (3, 4)]


def test_price_statistics(spark):
    counts = spark.createDataFrame([(v, 1) for v in (1.0, 2.0, 3.0, 4.0, 10.0, 100.0)], "value double, n long")
    assert ft.fit_quantile_clip(counts) == pytest.approx(95.5)
    mean, std = ft.fit_standard_scale(counts)
    assert (mean, round(std, 6)) == (20.0, 35.893361)
    assert ft.fit_robust_scale(counts) == (3.5, 6.25)


def test_label_encoder_sorts_numbers_as_numbers(spark):
    df = spark.createDataFrame([(10,), (-1,), (2,), (2,)], "x long")
    vocab = ft.fit_label_encoder(df, ["x"])
    enc = ft.apply_label_encoder(df, vocab, ["x"])
    assert [r.x for r in enc.collect()] == [2, 0, 1, 1]
    spare = ft.fit_label_encoder(df, ["x"], spare=True)
    unseen = ft.apply_label_encoder(spark.createDataFrame([(5,)], "x long"), spare, ["x"])
    assert unseen.first().x == 3


@pytest.mark.parametrize("rows_per_range", [1, 3, 10, 1000])
def test_label_encoder_ranges_match_a_full_sort(spark, rows_per_range):
    # Text values share long prefixes, mix scripts and include the empty string and NULL;
    # integers include negatives, repeats and NULL. Codes must equal positions in a full sort.
    words = ["prefix_shared_a", "prefix_shared_b", "prefix_shared", "", "Zeta", "alpha", "éclair", "日本",
             "prefix_shared_a", None, "10", "9", "-1"]
    nums = [5, -3, 12, 0, 7, None, 12, -3, 1 << 40, -(1 << 40), 2, 2, 8]
    df = spark.createDataFrame(list(zip(words, nums)), "w string, n long")
    vocab = {(r.feature, r.value): r.code for r in ft.fit_label_encoder(df, ["w", "n"], rows_per_range=rows_per_range).collect()}
    text = sorted({w for w in words if w is not None}, key=lambda w: w.encode("utf-8"))
    ints = sorted({n for n in nums if n is not None})
    expected = {("w", None): 0, **{("w", w): i + 1 for i, w in enumerate(text)},
                **{("n", str(n)): i for i, n in enumerate(ints)}, ("n", None): len(ints)}
    assert vocab == expected


def test_anova_f(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 0), (4.0, 1), (5.0, 1), (6.0, 1)], "x double, label int")
    assert ft.anova_f(df, ["x"]).first().f_score == pytest.approx(13.5)
    one = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, label int")
    assert ft.anova_f(one, ["x"]).first().f_score is None


def test_random_negative_takes_all_allowed(spark):
    req = spark.createDataFrame([(100, 9, 1)], "request_id long, user_id long, item_id long")
    items = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "adgroup_id long")
    excl = spark.createDataFrame([(9, 2)], "user_id long, item_id long")
    got = ng.random_negatives(req, items, excl, n=5)
    assert sorted(r.negative_item_id for r in got.collect()) == [3, 4]


def test_adaptive_ratio(spark):
    h = spark.createDataFrame([(1, e, a) for e, a in enumerate([0.60, 0.59, 0.60, 0.65], 1)], "run_id long, epoch int, val_auc double")
    rows = sorted(hs.adaptive_ratio(h).collect(), key=lambda r: r.epoch)
    assert [round(r.ratio, 6) for r in rows] == [4.0, 4.4, 4.4, 3.96]
    assert [r.n for r in rows] == [4, 4, 4, 3]


def test_early_stopping(spark):
    aucs = [0.5, 0.6, 0.55, 0.58, 0.59, 0.6, 0.57, 0.7]
    h = spark.createDataFrame([(1, e, a) for e, a in enumerate(aucs, 1)], "run_id long, epoch int, val_auc double")
    r = hs.early_stopping(h).first()
    assert (r.best_epoch, r.best_val_auc, r.stopped_epoch, r.epochs_logged) == (2, 0.6, 7, 8)


def test_csv_reader_binds_by_trimmed_name(spark, tmp_path):
    path = tmp_path / "users.csv"
    path.write_text("userid,new_user_class_level \n1,NULL\n2,3.0\n3,\n")
    df = read_csv(spark, str(path), RAW_SCHEMAS["user_profile"])
    assert [(r.userid, r.new_user_class_level) for r in df.orderBy("userid").collect()] == [(1, None), (2, 3), (3, None)]
    assert df.first().cms_segid is None


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1494633600,)], "time_stamp long")
        assert df.select(utc_day("time_stamp").alias("d")).first().d == 20170513
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sample_negatives_dispatch_and_rows(spark):
    import warnings
    items = spark.createDataFrame([(i,) for i in range(1, 6)], "adgroup_id long")
    req = spark.createDataFrame([(10, 7, 1)], "request_id long, user_id long, item_id long")
    excl = spark.createDataFrame([(7, 1), (7, 2)], "user_id long, item_id long")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        got = ng.sample_negatives(req, "no_such_strategy", excl, 2, items=items).collect()
    assert caught and len(got) == 2 and {r.negative_item_id for r in got} <= {3, 4, 5}
    rows = spark.createDataFrame([(10, 7, 1, 1, "p")], "impression_id long, user_id long, adgroup_id long, label int, pid string")
    neg = ng.negative_rows(rows, spark.createDataFrame(got))
    assert neg.count() == 2 and {r.label for r in neg.collect()} == {0}


def test_user_interest_maps_round_trip(spark, data_root):
    import os
    from clickforge.plans import datasets
    folder = os.path.join(data_root, "odd")
    maps = datasets.user_interest_maps(spark, folder)
    back = maps.select("user_id", F.explode("category_counts").alias("cate", "n"))
    want = datasets.user_category_counts(spark, folder).filter(F.col("cate").isNotNull())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    assert maps.count() == maps.select("user_id").distinct().count()


def test_label_codes_of_texts_that_begin_alike(spark):
    from clickforge.operators.features import fit_label_encoder
    df = spark.createDataFrame([(f"https://{i:02d}",) for i in range(20)], "site string")
    vocab = fit_label_encoder(df, ["site"], rows_per_range=5).collect()
    assert {r.value: r.code for r in vocab} == {f"https://{i:02d}": i for i in range(20)}


def test_jobs_without_a_behavior_log(spark, tmp_path):
    from clickforge.plans import datasets
    for job in (datasets.user_category_counts, datasets.user_brand_counts, datasets.user_interest_maps):
        assert job(spark, str(tmp_path)).count() == 0
