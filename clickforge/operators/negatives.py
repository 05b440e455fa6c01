"""Negative sampling for click requests.

A request is one positive: ``(request_id, user_id, item_id)``. Every sampler returns
``(request_id, user_id, item_id, negative_item_id)``. Draws are functions of the
request and candidate ids (see ``functions.hashing``), so reruns give the same rows.

Uniform draws from a large pool use rejection sampling on an indexed pool: attempt
``j`` of a request picks pool position ``floor(u * size) + 1`` by an equi-join, and
the first ``n`` distinct allowed picks win. Requests still short after the attempts
(their user excludes most of the pool) enumerate their allowed pool exactly, so
every request gets a uniform draw without ever expanding all requests by the pool.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clickforge.config import POPULARITY_BAND, SEED, SIMILARITY_WEIGHT, TOP_K
from clickforge.functions.hashing import uniform
from clickforge.operators.ranking import dense_index
from clickforge.operators.similarity import known_popularity, popularity_lists

OUT_COLS = ("request_id", "user_id", "item_id", "negative_item_id")


def requests_from_clicks(impressions: DataFrame) -> DataFrame:
    """One request per distinct clicked impression id (copies of a row form one request)."""
    return (impressions.filter(F.col("label") == 1)
            .select(F.col("impression_id").alias("request_id"), "user_id", F.col("adgroup_id").alias("item_id"))
            .distinct())


def _first_n(df: DataFrame, n: int, order_cols, key=("request_id",)) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order_cols)
    return df.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= n).drop("_k")


def _allowed(df: DataFrame, exclusions: DataFrame | None, cand: str = "negative_item_id") -> DataFrame:
    """Drop the request's own item and, when given, the user's excluded items."""
    out = df.filter(F.col(cand) != F.col("item_id"))
    if exclusions is not None:
        ex = exclusions.select("user_id", F.col("item_id").alias(cand)).distinct()
        out = out.join(ex, ["user_id", cand], "left_anti")
    return out


def _attempt_round(req: DataFrame, pool: DataFrame, keys, exclusions, n: int, tag: str, attempts: int,
                   seed: int) -> DataFrame:
    """First ``n`` distinct allowed picks per request among ``attempts`` uniform positions."""
    tries = (req.withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(attempts))))
                .withColumn("pos", (F.floor(uniform(tag, "request_id", "_j", seed=seed) * F.col("pool_size")) + 1)
                            .cast("long")))
    hits = _allowed(tries.join(pool, [*keys, "pos"]), exclusions)
    first_hit = hits.groupBy(*OUT_COLS).agg(F.min("_j").alias("_j"))
    return _first_n(first_hit, n, ["_j", "negative_item_id"])


def draw_from_pool(requests: DataFrame, pool: DataFrame, exclusions: DataFrame | None, n: int, tag: str,
                   attempts=None, seed: int = SEED, single_pool_size: int | None = None) -> DataFrame:
    """Up to ``n`` distinct allowed pool members per request, uniformly without replacement.

    ``requests``: request_id, user_id, item_id and, unless the pool is a single one of
    ``single_pool_size`` members, pool_key; with a column pool_size, a request draws from
    that many first positions. ``pool``: (pool_key,) pos (1..size), negative_item_id.
    ``exclusions``: user_id, item_id pairs never to draw.

    Each round draws positions uniformly and keeps the first ``n`` distinct allowed
    hits. By default a first round of n + 2 draws serves almost all requests. The others repeat these
    draws and go on to 12 + 4n, so the number of rounds doesn't change what is drawn. Of a pool of 4n members or more
    12 + 4n draws meet 2.5n different ones on average, so what is left short has a small pool or a user who excluded
    most of it. Such requests list their whole pool (positions exploded and equi-joined), so the
    result is exact and never needs a cross join.
    """
    attempts = attempts or (n + 2, 12 + 4 * n)
    keys = [] if single_pool_size is not None else ["pool_key"]
    pool = pool.withColumn("pos", F.col("pos").cast("long"))
    if single_pool_size is not None:
        req = requests.withColumn("pool_size", F.lit(single_pool_size).cast("long"))
    elif "pool_size" in requests.columns:
        req = requests
    else:
        sizes = pool.groupBy("pool_key").agg(F.max("pos").alias("pool_size"))
        req = requests.join(sizes, "pool_key")
    req = req.filter(F.col("pool_size") > 0)
    done_parts, pending = [], req
    for k in attempts:
        # The round's hits feed both the finished and the pending requests: compute them once.
        got = _attempt_round(pending, pool, keys, exclusions, n, tag, k, seed).persist()
        full = got.groupBy("request_id").agg(F.count(F.lit(1)).alias("_got")).filter(F.col("_got") >= n).select("request_id")
        done_parts.append(got.join(full, "request_id", "left_semi").select(*OUT_COLS))
        pending = pending.join(full, "request_id", "left_anti").persist()
    listed = (pending.withColumn("pos", F.explode(F.sequence(F.lit(1).cast("long"), F.col("pool_size"))))
                     .join(pool, [*keys, "pos"]))
    exact = _first_n(_allowed(listed, exclusions).withColumn(
        "_u", uniform(tag + "-all", "request_id", "negative_item_id", seed=seed)), n, ["_u", "negative_item_id"])
    out = exact.select(*OUT_COLS)
    for part in done_parts:
        out = part.unionByName(out)
    return out


def random_negatives(requests: DataFrame, items: DataFrame, exclusions: DataFrame | None, n: int = 1,
                     item_col: str = "adgroup_id", seed: int = SEED) -> DataFrame:
    """Uniform draws from the whole catalogue, never the request's own item or an excluded one.

    The catalogue gets dense positions 1..M; only M comes to the driver.
    """
    pool = (dense_index(items.select(F.col(item_col).alias("negative_item_id")), "negative_item_id", out="_idx")
            .select((F.col("_idx") + 1).alias("pos"), "negative_item_id"))
    size = items.select(item_col).distinct().count()
    return draw_from_pool(requests, pool, exclusions, n, "random", seed=seed, single_pool_size=size)


@dataclass
class NearestNeighbors:
    """The first neighbours of each item, ``depth`` of them or all there are, and a way to list all neighbours of some items."""

    first: DataFrame
    depth: int
    all_of: Callable[[DataFrame], DataFrame]


def probed(pool_size: int) -> int:
    """How many neighbours of an item are looked at before its whole list is."""
    return 4 * pool_size


def rank_neighbors(neighbors: DataFrame) -> DataFrame:
    """Rank each item's neighbours by cosine descending, ties by ascending id."""
    w = Window.partitionBy("item_id").orderBy(F.col("cosine").desc(), F.col("neighbor_id"))
    return neighbors.withColumn("nrank", F.row_number().over(w))


def top_allowed_neighbors(requests: DataFrame, ranked: DataFrame, exclusions: DataFrame | None, pool_size: int,
                          probe: int | None = None, all_of: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per request, the first ``pool_size`` neighbours of its item that are allowed.

    Phase one joins only the first ``probe`` ranks of each item's list by equi-join on
    (item, rank); requests left short while their item has more neighbours (their user
    excluded many of the top ones) scan their item's full list in phase two. With ``all_of``,
    ``ranked`` need only hold ``probe + 1`` ranks, and the full lists of these few items come from there.
    """
    probe = probe or probed(pool_size)
    depth = ranked.groupBy("item_id").agg(F.max("nrank").alias("_depth"))
    req = requests.join(depth, "item_id")
    near = (req.withColumn("nrank", F.explode(F.sequence(F.lit(1), F.least(F.lit(probe), F.col("_depth")))))
               .join(ranked, ["item_id", "nrank"])
               .withColumnRenamed("neighbor_id", "negative_item_id"))
    near = _first_n(_allowed(near, exclusions), pool_size, ["nrank"])
    if all_of:
        near = near.persist()  # read to find the short requests, and for the answer
    full = near.groupBy("request_id").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= pool_size)
    short = req.filter(F.col("_depth") > probe).join(full, "request_id", "left_anti")
    if all_of:
        ranked = rank_neighbors(all_of(short.select("item_id").distinct()))
    deep = (short.join(ranked.filter(F.col("nrank") > probe), "item_id")
                 .withColumnRenamed("neighbor_id", "negative_item_id"))
    deep_ok = _allowed(deep, exclusions)
    both = near.select(*OUT_COLS, "nrank", "cosine").unionByName(deep_ok.select(*OUT_COLS, "nrank", "cosine"))
    return _first_n(both, pool_size, ["nrank"])


def similar_negatives(requests: DataFrame, neighbors: DataFrame | NearestNeighbors, exclusions: DataFrame | None, n: int = 1,
                      top_k: int = TOP_K, seed: int = SEED, tag: str = "similar") -> DataFrame:
    """Up to ``n`` uniform draws from the first min(top_k, 3n) allowed neighbours by cosine.

    No neighbour, or no vector for the item, gives no row (there is no fallback). ``neighbors``
    are all pairs, or the nearest ones, of which more are listed only where a user excluded most.
    """
    size = min(top_k, 3 * n)
    if isinstance(neighbors, DataFrame):
        pool = top_allowed_neighbors(requests, rank_neighbors(neighbors), exclusions, size)
    else:
        pool = top_allowed_neighbors(requests, rank_neighbors(neighbors.first), exclusions, size,
                                     min(probed(size), neighbors.depth - 1), neighbors.all_of)
    drawn = _first_n(pool.withColumn("_u", uniform(tag, "request_id", "negative_item_id", seed=seed)),
                     n, ["_u", "negative_item_id"])
    return drawn.select(*OUT_COLS)


def _places_taken(asked: DataFrame, lists: DataFrame, exclusions: DataFrame, top_k: int) -> DataFrame:
    """Per ``user_id`` and ``p``: how many excluded items come before the user's ``top_k``-th allowed one.

    The i-th excluded item at rank r has r - i allowed ones before it.
    """
    excluded = exclusions.select("user_id", F.col("item_id").alias("candidate_id"))
    ranks = asked.join(excluded, "user_id").join(lists.select("p", "rank", "candidate_id"), ["p", "candidate_id"])
    order = F.row_number().over(Window.partitionBy("user_id", "p").orderBy("rank"))
    return ranks.withColumn("_i", order).filter(F.col("rank") - F.col("_i") < top_k).groupBy("user_id", "p").agg(F.count(F.lit(1)).alias("taken"))


def popular_negatives(requests: DataFrame, popularity: DataFrame, exclusions: DataFrame | None, n: int = 1,
                      band=POPULARITY_BAND, top_k: int = TOP_K, seed: int = SEED, tag: str = "popular") -> DataFrame:
    """Up to ``n`` uniform draws from the ``top_k`` allowed items nearest in popularity to the request's item.

    ``popularity`` holds ``item_id`` and ``popularity``; ``band`` bounds candidates by multiples of the
    item's own. Not allowed are a user's excluded items and the items of the user's own requests; they
    take no place among the ``top_k``. So a popularity's ranked list is read further by as many
    items as one of its users excluded in the band.
    """
    own = requests.select("user_id", "item_id")
    exclusions = (own if exclusions is None else own.unionByName(exclusions.select("user_id", "item_id"))).distinct()
    req = known_popularity(requests, popularity).drop("known").persist()
    asked = req.select("user_id", "p").distinct()
    levels = (exclusions.join(popularity.select("item_id", F.col("popularity").alias("level")), "item_id")
              .groupBy("user_id", "level").agg(F.count(F.lit(1)).alias("n")))
    inside = (F.col("level") >= F.col("p") * F.lit(band[0])) & (F.col("level") <= F.col("p") * F.lit(band[1]))
    further = (asked.join(levels, "user_id").filter(inside).groupBy("user_id", "p").agg(F.sum("n").alias("n"))
               .groupBy("p").agg(F.max("n").alias("further")))
    depths = (asked.select("p").distinct().join(further, "p", "left")
              .select("p", (F.lit(top_k) + F.coalesce("further", F.lit(0))).alias("depth")))
    lists = popularity_lists(depths, popularity, *band).persist()
    sizes = lists.groupBy("p").agg(F.max("rank").alias("size"))
    req = (req.join(sizes, "p").join(_places_taken(asked, lists, exclusions, top_k), ["user_id", "p"], "left")
           .withColumn("pool_size", F.least("size", F.lit(top_k) + F.coalesce("taken", F.lit(0))).cast("long"))
           .select("request_id", "user_id", "item_id", F.col("p").alias("pool_key"), "pool_size"))
    pool = lists.select(F.col("p").alias("pool_key"), F.col("rank").alias("pos"), F.col("candidate_id").alias("negative_item_id"))
    return draw_from_pool(req, pool, exclusions, n, tag, seed=seed)


def hybrid_negatives(similar: DataFrame, popular: DataFrame, n: int = 1, similarity_weight: float = SIMILARITY_WEIGHT,
                     seed: int = SEED, tag: str = "hybrid") -> DataFrame:
    """Weighted draw without replacement of up to ``n`` items from the union of a similarity
    draw (weight ``similarity_weight``) and a popularity draw (weight 1 - that).

    An item in both keeps the larger weight. Keys ``-ln(u) / w`` (Efraimidis and Spirakis)
    make the smallest ``n`` keys a weighted sample without replacement.
    """
    union = (similar.withColumn("_w", F.lit(similarity_weight))
             .unionByName(popular.withColumn("_w", F.lit(1.0 - similarity_weight))))
    merged = union.groupBy(*OUT_COLS).agg(F.max("_w").alias("_w"))
    keyed = merged.withColumn("_key", -F.log(uniform(tag, "request_id", "negative_item_id", seed=seed)) / F.col("_w"))
    return _first_n(keyed, n, ["_key", "negative_item_id"]).select(*OUT_COLS)


def per_item_pool(items_requested: DataFrame, neighbors: DataFrame, item_exclusions: DataFrame | None,
                  pool_size: int) -> DataFrame:
    """When exclusions depend only on the item, its pool is the same for every request:
    the first ``pool_size`` neighbours that are not the item or listed for it."""
    cand = neighbors.join(items_requested.select("item_id").distinct(), "item_id", "left_semi")
    cand = cand.filter(F.col("neighbor_id") != F.col("item_id"))
    if item_exclusions is not None:
        ex = item_exclusions.select("item_id", F.col("excluded_item_id").alias("neighbor_id")).distinct()
        cand = cand.join(ex, ["item_id", "neighbor_id"], "left_anti")
    w = Window.partitionBy("item_id").orderBy(F.col("cosine").desc(), F.col("neighbor_id"))
    return cand.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= pool_size)


def draw_per_item_pool(requests: DataFrame, pool: DataFrame, key_cols, tag: str, seed: int = SEED) -> DataFrame:
    """One uniform draw per request from its item's pool, by position: no per-request expansion."""
    sizes = pool.groupBy("item_id").agg(F.max("pos").alias("_size"))
    pick = (requests.join(sizes, "item_id")
            .withColumn("pos", (F.floor(uniform(tag, *key_cols, seed=seed) * F.col("_size")) + 1).cast("int")))
    return pick.join(pool.select("item_id", "pos", F.col("neighbor_id").alias("negative_item_id")), ["item_id", "pos"])


STRATEGIES = ("random", "similarity_based", "popularity_based", "hybrid")


def sample_negatives(requests: DataFrame, strategy: str, exclusions: DataFrame | None, n: int = 1, *,
                     items: DataFrame | None = None, neighbors: DataFrame | NearestNeighbors | None = None,
                     popularity: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """Negatives by strategy name: 'similarity_based', 'popularity_based', 'hybrid' or 'random'.

    Any other name warns and draws at random. ``items`` (a table with ``adgroup_id``) serves
    random draws, ``neighbors`` (cosine join output) similarity draws and ``popularity``
    (``item_id``, ``popularity``) popularity draws. Without a popularity table, or with an empty
    one, these are random; an ad with an empty band gets no negative.
    """
    import warnings
    if strategy not in STRATEGIES:
        warnings.warn(f"unknown negative sampling strategy {strategy!r}; drawing at random")
        strategy = "random"

    def popular(n: int) -> DataFrame:
        if popularity is None or popularity.isEmpty():
            return random_negatives(requests, items, exclusions, n, seed=seed)
        return popular_negatives(requests, popularity, exclusions, n, seed=seed)

    if strategy == "similarity_based":
        return similar_negatives(requests, neighbors, exclusions, n, seed=seed)
    if strategy == "popularity_based":
        return popular(n)
    if strategy == "hybrid":
        return hybrid_negatives(similar_negatives(requests, neighbors, exclusions, 2 * n, seed=seed), popular(2 * n), n, seed=seed)
    return random_negatives(requests, items, exclusions, n, seed=seed)


def negative_rows(df: DataFrame, negatives: DataFrame, key: str = "impression_id", item_col: str = "adgroup_id",
                  items: DataFrame | None = None, item_cols=()) -> DataFrame:
    """Label-0 copies of the positive rows of ``df``, one per drawn negative, joined back on the row key.

    The copy keeps the positive row's other columns; with ``items`` the listed item
    attributes ``item_cols`` are refreshed from the negative item's own row.
    """
    drawn = negatives.select(F.col("request_id").alias(key), "negative_item_id")
    rows = df.filter(F.col("label") == 1).join(drawn, key)
    if items is not None and item_cols:
        fresh = items.select(F.col(item_col).alias("negative_item_id"), *[F.col(c).alias(f"_new_{c}") for c in item_cols])
        rows = rows.join(fresh, "negative_item_id", "left").withColumns({c: F.col(f"_new_{c}") for c in item_cols}) \
                   .drop(*[f"_new_{c}" for c in item_cols])
    return rows.withColumn("label", F.lit(0).cast(df.schema["label"].dataType))


def adaptive_negatives(requests: DataFrame, ratios: DataFrame, strategy: str, exclusions: DataFrame | None,
                       run_id: int, **sources) -> DataFrame:
    """Negatives with n = max(1, floor(ratio)) from the latest epoch of ``run_id`` in ``ratios``
    (the output of ``history.adaptive_ratio``); raises when the run has no history."""
    last = ratios.filter(F.col("run_id") == run_id).orderBy(F.col("epoch").desc()).select("n").first()
    if last is None:
        raise ValueError(f"no ratio history for run {run_id}")
    return sample_negatives(requests, strategy, exclusions, int(last["n"]), **sources)
