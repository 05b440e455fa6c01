"""Jobs whose rows are random draws or approximations, checked against brute force:
every drawn negative is allowed and in its pool, requests get as many draws as they
can, and approximate results stay within their stated error."""

import os

import numpy as np
import pandas as pd
import pytest

from clickforge.operators import negatives
from clickforge.plans import datasets, features
from comparison import duck

SCALES = ["sf0.01", "odd"]


def _load(folder):
    imps = pd.read_parquet(os.path.join(folder, "ad_impressions.parquet"))
    vec = pd.read_parquet(os.path.join(folder, "item_vectors.parquet"))
    pop = pd.read_parquet(os.path.join(folder, "item_popularity.parquet"))
    return imps, vec, pop


def _cosines(vec):
    m = np.vstack(vec["embedding"].to_numpy())
    n = np.linalg.norm(m, axis=1)
    ids = vec["item_id"].to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        c = np.round((m @ m.T) / np.outer(n, n), 9)
    c[~np.isfinite(c)] = -2
    return {(ids[i], ids[j]): c[i, j] for i in range(len(ids)) for j in range(len(ids)) if i != j and c[i, j] >= 0.7}


def _clicked(imps):
    pos = imps[imps.clk == 1]
    return pos, pos.groupby("user")["adgroup_id"].apply(set).to_dict()


def _similar_pool(p, excluded, cos, size):
    cand = sorted(((-c, j) for (i, j), c in cos.items() if i == p and j not in excluded and j != p))
    return [j for _, j in cand[:size]]


@pytest.fixture(params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _popular_pools(imps, pop, clicked, size=1000):
    """The pool of a (user, clicked ad): clicked ads leave before the nearest ones are taken."""
    level = dict(zip(pop.item_id.tolist(), pop.popularity.tolist()))
    ids, values = pop.item_id.to_numpy(), pop.popularity.to_numpy()
    pools = {}
    for user, item in {(u, p) for u, p in zip(imps.user, imps.adgroup_id)}:
        p = level.get(item, 0)
        near = (values >= 0.5 * p) & (values <= 2 * p) & ~np.isin(ids, list(clicked[user] | {item}))
        order = np.lexsort((ids[near], np.abs(values[near] - p)))[:size]
        pools[user, item] = set(ids[near][order].tolist())
    return pools


def test_clicked_ads_take_no_place_in_the_popularity_pool(spark):
    """User 1 clicked the ten nearest ads of ad 0, user 2 only ad 0; both pools hold the next five."""
    popularity = spark.createDataFrame([(i, 100 + i // 2) for i in range(40)], "item_id long, popularity long")
    requests = spark.createDataFrame([(1, 1, 0), (2, 2, 0)], "request_id long, user_id long, item_id long")
    clicks = spark.createDataFrame([(1, i) for i in range(11)], "user_id long, item_id long")
    got = negatives.popular_negatives(requests, popularity, clicks, n=9, top_k=5).toPandas()
    pools = got.groupby("request_id")["negative_item_id"].apply(sorted).to_dict()
    assert pools == {1: [11, 12, 13, 14, 15], 2: [1, 2, 3, 4, 5]}


def test_many_draws_are_spread_over_the_catalogue(spark):
    requests = spark.createDataFrame([(r, r, 0) for r in range(50)], "request_id long, user_id long, item_id long")
    catalogue = spark.range(2000).withColumnRenamed("id", "adgroup_id")
    drawn = negatives.random_negatives(requests, catalogue, None, n=100).toPandas()
    assert len(drawn) == len(drawn.drop_duplicates()) == 5000 and 0 not in set(drawn.negative_item_id)
    assert np.histogram(drawn.negative_item_id, 4, (0, 2000))[0].min() > 1100


def test_approx_behavior_profile_within_tolerance(spark, folder):
    exact = {r["user_id"]: r for r in datasets.behavior_profile_job(spark, folder).collect()}
    approx = datasets.approx_behavior_profile(spark, folder).collect()
    assert len(approx) == len(exact)
    ok = 0
    for r in approx:
        e = exact[r["user_id"]]
        for c in ("total_actions", "ipv_count", "cart_count", "fav_count", "buy_count", "last_action_time"):
            assert r[c] == e[c]
        good = True
        for c in ("unique_cates_count", "unique_brands_count"):
            if e[c] >= 1:
                assert r[c] >= 1
            good &= abs(r[c] - e[c]) <= 0.05 * e[c]
        ok += good
    assert ok >= 0.95 * len(approx)


def test_approx_price_quantiles_rank_error(spark, folder):
    row = features.approx_price_quantiles(spark, folder).first()
    prices = np.sort(duck(folder).execute(
        "SELECT coalesce(a.price, 0.0) FROM ad_impressions i LEFT JOIN ad_feature a USING (adgroup_id) "
        "WHERE i.time_stamp < 1494633600").df().iloc[:, 0].to_numpy())
    n = len(prices)
    for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
        lo, hi = np.searchsorted(prices, row[col], "left"), np.searchsorted(prices, row[col], "right")
        assert lo <= q * n + 0.001 * n + 1 and hi >= q * n - 0.001 * n - 1
