"""Negatives read the nearest neighbours, and more only where needed."""

import numpy as np
import pytest

from clickforge.operators import negatives as ng


def _vectors(spark, n=60):
    rng = np.random.default_rng(5)
    return spark.createDataFrame([(i, (rng.normal(size=6) + 2).tolist()) for i in range(n)], "item_id long, embedding array<double>")


@pytest.mark.parametrize("n", [1, 3])
def test_further_positions_are_drawn_only_for_requests_left_short(spark, monkeypatch, n):
    requests = spark.range(200).selectExpr("id AS request_id", "id % 20 AS user_id", "id AS item_id")
    pool = spark.range(1000).selectExpr("id + 1 AS pos", "id AS negative_item_id")
    excluded = spark.range(900).selectExpr("3L AS user_id", "id AS item_id")
    once = ng.draw_from_pool(requests, pool, excluded, n, "draw", attempts=(12 + 4 * n,), single_pool_size=1000).collect()
    drawn, attempt = [], ng._attempt_round

    def counted(pending, *args):
        drawn.append(pending.count() * args[5])
        return attempt(pending, *args)

    monkeypatch.setattr(ng, "_attempt_round", counted)
    assert sorted(ng.draw_from_pool(requests, pool, excluded, n, "draw", single_pool_size=1000).collect()) == sorted(once)
    assert sum(drawn) < 200 * (12 + 4 * n) / 2
