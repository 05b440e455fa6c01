"""Feature jobs checked against a brute-force rebuild from the written dataset:
dense sorted codes, clipped and scaled prices, train-only user statistics, the ANOVA
selection and the model input description."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from clickforge.config import COMPACT_CATEGORICALS, COMPACT_NUMERICS, WIDE_CATEGORICALS
from clickforge.plans import datasets, features


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def dataset(spark, folder):
    df = datasets.sampled_dataset(spark, folder, fraction=1.0).toPandas()
    df["age_gender"] = df["age_level"].astype(str) + "_" + df["final_gender_code"].astype(str)
    df["cate_brand"] = df["cate_id"].astype(str) + "_" + df["brand"].astype(str)
    return df


def _codes(values: pd.Series) -> dict:
    """Positions among the sorted distinct values: numbers as numbers, text by UTF-8 bytes."""
    distinct = values.dropna().unique().tolist()
    if pd.api.types.is_integer_dtype(values):
        ordered = sorted(int(v) for v in distinct)
    else:
        ordered = sorted(distinct, key=lambda v: v.encode("utf-8"))
    return {v: i for i, v in enumerate(ordered)}


def _one_per_impression(df: pd.DataFrame) -> pd.DataFrame:
    # Rows sharing an impression id are copies of one row, so one row per id stands for them.
    return df.drop_duplicates().drop_duplicates("impression_id").set_index("impression_id")


def test_wide_features_match_brute_force(spark, folder, dataset):
    wide = features.wide_feature_job(spark, folder).toPandas()
    assert len(wide) == len(dataset)
    raw, got = _one_per_impression(dataset), _one_per_impression(wide)
    assert set(raw.index) == set(got.index)
    got = got.loc[raw.index]
    for c in ("user_id", "adgroup_id", "campaign_id", "customer_id"):
        for table in (raw, dataset := dataset.copy()):
            table[f"{c}_hash"] = [int(hashlib.md5(f"42|hash|{v}".encode()).hexdigest()[:13], 16) % 1000 for v in table[c]]
    assert (got["split"] == raw["split"]).all() and (got["label"] == raw["label"]).all()
    for c in WIDE_CATEGORICALS:
        codes = _codes(dataset[c])
        assert (got[c].to_numpy() == raw[c].map(codes).to_numpy()).all(), c
    train_price = dataset.loc[dataset["split"] == "train", "price"].to_numpy()
    cap = np.percentile(train_price, 99)
    clipped = np.minimum(train_price, cap)
    mean, std = clipped.mean(), clipped.std() or 1.0
    assert np.allclose(got["price_cleaned"], np.minimum(raw["price"], cap))
    assert np.allclose(got["price_normalized"], (np.minimum(raw["price"], cap) - mean) / std)


def test_compact_features_match_brute_force(spark, folder, dataset):
    compact = features.compact_feature_job(spark, folder).toPandas()
    assert len(compact) == len(dataset)
    raw, got = _one_per_impression(dataset), _one_per_impression(compact)
    got = got.loc[raw.index]
    for c in COMPACT_CATEGORICALS:
        codes = _codes(dataset[c])
        assert (got[c].to_numpy() == raw[c].map(codes).to_numpy()).all(), c
    train = dataset[dataset["split"] == "train"]
    q1, med, q3 = np.percentile(train["price"], [25, 50, 75])
    assert np.allclose(got["price_robust"], (raw["price"] - med) / ((q3 - q1) or 1.0))
    stats = train.groupby("user_id").agg(n=("label", "size"), rate=("label", "mean"), price=("price", "mean"))
    joined = raw[["user_id"]].join(stats, on="user_id").fillna(0.0)
    assert np.allclose(got["user_click_count"], joined["n"])
    assert np.allclose(got["user_click_rate"], joined["rate"])
    assert np.allclose(got["user_avg_price"], joined["price"])
    selected = [c[: -len("_selected")] for c in compact.columns if c.endswith("_selected")]
    assert len(selected) == 3 and set(selected) <= set(COMPACT_NUMERICS)
    for c in selected:
        assert np.allclose(got[f"{c}_selected"], got[c])


def test_select_best_numeric_ranks_f_scores(spark, folder):
    scores = {r.feature: r.f_score for r in features.anova_f_scores(spark, folder).collect()}
    # Highest F first, undefined F last, ties to the later feature of the input order.
    order = sorted(COMPACT_NUMERICS, key=lambda f: (scores[f] is None, -(scores[f] or 0.0),
                                                     -COMPACT_NUMERICS.index(f)))
    expected = {(f, i + 1, f"{f}_selected") for i, f in enumerate(order[:3])}
    got = {(r.feature, r.rank, r.selected_name) for r in features.select_best_numeric(spark, folder).collect()}
    assert got == expected


def test_tower_input_spec_describes_the_inputs(spark, folder):
    vocab = features.label_encode_vocabulary(spark, folder).toPandas()
    sizes = vocab.dropna(subset=["value"]).groupby("feature").size() + 1
    selected = [r.selected_name for r in features.select_best_numeric(spark, folder).collect()]
    expected = ({(f, "user", "sparse", int(sizes[f]), 32)
                 for f in ("cms_segid", "final_gender_code", "age_level", "pvalue_level", "age_gender")}
                | {(f, "item", "sparse", int(sizes[f]), 32) for f in ("cate_id", "brand")}
                | {(f, "item", "dense", None, 1) for f in ("price_robust", *selected)})
    got = {(r.feature, r.tower, r.kind, r.vocabulary_size, r.embedding_dim)
           for r in features.tower_input_spec(spark, folder).collect()}
    assert got == expected
