"""Fitted feature transforms: each ``fit_*`` returns a small state table (or numbers)
computed on train rows; the matching transform applies it by a join or an expression.

Quantiles are exact and interpolated: prices are first counted per distinct value, so
``percentile(value, p, frequency)`` holds one entry per distinct price rather than one
per impression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clickforge.config import HASH_BUCKETS, SEED
from clickforge.functions.columns import int_text
from clickforge.functions.hashing import hash_bucket
from clickforge.operators.ranking import global_row_number

INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")


def weighted_values(rows: DataFrame, value: Column) -> DataFrame:
    """(value, n): each distinct value with the number of rows carrying it."""
    return rows.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, probs) -> list[float]:
    """Linearly interpolated quantiles (numpy's default) of the multiset (value, n)."""
    arr = ", ".join(repr(float(p)) for p in probs)
    row = counts.agg(F.expr(f"percentile(value, array({arr}), n)").alias("q")).first()
    return [None if v is None else float(v) for v in (row["q"] or [None] * len(probs))]


def approx_quantiles(rows: DataFrame, value: Column, probs, accuracy: int = 10000) -> list[float]:
    """Quantiles within rank error N / accuracy, from a mergeable sketch (no distinct-value buffer)."""
    arr = ", ".join(repr(float(p)) for p in probs)
    row = rows.select(value.alias("value")).agg(
        F.expr(f"percentile_approx(value, array({arr}), {accuracy})").alias("q")).first()
    return [None if v is None else float(v) for v in (row["q"] or [None] * len(probs))]


def moments(counts: DataFrame) -> tuple[float, float]:
    """Mean and population standard deviation of the multiset (value, n), in two passes."""
    m = counts.agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("m")).first()["m"]
    if m is None:
        return 0.0, 1.0
    v = counts.agg((F.sum(F.col("n") * (F.col("value") - F.lit(m)) ** 2) / F.sum("n")).alias("v")).first()["v"]
    return float(m), float(v or 0.0) ** 0.5


def fit_quantile_clip(counts: DataFrame, q: float = 0.99) -> float:
    return exact_quantiles(counts, [q])[0]


def clip_upper(col: Column, cap: float) -> Column:
    """Cap at ``cap`` and leave the low end and NULLs alone."""
    return F.when(col > F.lit(cap), F.lit(cap)).otherwise(col)


def fit_standard_scale(counts: DataFrame) -> tuple[float, float]:
    mean, std = moments(counts)
    return mean, (std if std != 0 else 1.0)


def fit_robust_scale(counts: DataFrame) -> tuple[float, float]:
    q1, med, q3 = exact_quantiles(counts, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    return med, (iqr if iqr != 0 else 1.0)


def stack_features(df: DataFrame, cols, numeric=True) -> DataFrame:
    """Long form (feature, num, txt) of the given columns; ``num`` is NULL for text features."""
    parts = []
    for c in cols:
        t = df.schema[c].dataType.simpleString()
        is_num = numeric and t in INTEGER_TYPES
        num = F.col(c).cast("bigint") if is_num else F.lit(None).cast("bigint")
        txt = int_text(c) if is_num else F.col(c).cast("string")
        parts.append(F.struct(F.lit(c).alias("feature"), num.alias("num"), txt.alias("txt")))
    return df.select(F.inline(F.array(*parts)))


# Distinct values per ordered range when ranking a vocabulary: a feature with more values
# is ranked in several ranges (tasks), so a vocabulary of user ids is never sorted by one task.
VOCAB_RANGE_ROWS = 1_000_000


def _order_key(num: Column, txt: Column) -> Column:
    """A bigint that never decreases along the vocabulary order: the number itself, or for
    text the first seven UTF-8 bytes read as a big-endian integer (strings compare by bytes)."""
    prefix = F.rpad(F.substring(F.hex(txt), 1, 14), 14, "0")
    return F.coalesce(num, F.conv(prefix, 16, 10).cast("bigint"))


def fit_label_encoder(df: DataFrame, cols, spare: bool = False, rows_per_range: int = VOCAB_RANGE_ROWS) -> DataFrame:
    """Vocabulary (feature, value, code): 0-based positions among each feature's distinct
    values, sorted numerically for integer features and by code point for text.

    With ``spare``, each feature also gets a row with NULL value and code k (its number
    of values) for values first seen after fitting. Distinct values are found with
    map-side partial aggregation, so only the vocabulary is shuffled. Positions are
    exact: a feature with n values is cut into ceil(n / ``rows_per_range``) equal-width
    ranges of an order key, ranked within (feature, range), and offset by the sizes of
    the earlier ranges (a table of features x ranges counts). The per-feature count and
    key bounds come from the same distinct table, so no extra pass is made.
    """
    numeric = [c for c in cols if df.schema[c].dataType.simpleString() in INTEGER_TYPES]
    distinct = stack_features(df, cols).distinct().withColumn("_key", _order_key(F.col("num"), F.col("txt")))
    # One row per feature, so broadcast.
    bounds = F.broadcast(distinct.groupBy("feature").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_range)).cast("int").alias("_ranges"),
        F.min("_key").cast("double").alias("_lo"), F.max("_key").cast("double").alias("_hi")))
    width = (F.col("_hi") - F.col("_lo")) / F.col("_ranges")
    in_range = F.when((F.col("_ranges") <= 1) | (width == 0), F.lit(0)).otherwise(
        F.least(F.floor((F.col("_key").cast("double") - F.col("_lo")) / width), F.col("_ranges") - 1).cast("int"))
    # A missing value sorts last in an integer feature and first in a text feature.
    missing = F.when(F.col("feature").isin(*numeric), F.col("_ranges")).otherwise(F.lit(-1)) if numeric else F.lit(-1)
    bucket = F.when(F.col("_key").isNotNull(), in_range).otherwise(missing)
    ranked = global_row_number(distinct.join(bounds, "feature"), ["feature"], bucket,
                               [F.col("num").asc_nulls_last(), F.col("txt")], out="_pos")
    vocab = ranked.select("feature", F.col("txt").alias("value"), (F.col("_pos") - 1).cast("bigint").alias("code"))
    if spare:
        extra = vocab.groupBy("feature").agg(F.count(F.lit(1)).cast("bigint").alias("code")) \
                     .select("feature", F.lit(None).cast("string").alias("value"), "code")
        vocab = vocab.unionByName(extra)
    return vocab


BROADCAST_VOCAB_ROWS = 1_000_000


def apply_label_encoder(df: DataFrame, vocab: DataFrame, cols, suffix: str = "",
                        broadcast_rows: int = BROADCAST_VOCAB_ROWS) -> DataFrame:
    """Replace each column by its code; unseen values get the spare code when the vocabulary has one.

    The vocabulary sizes and spare codes come to the driver (a few numbers per feature).
    A feature's value table is broadcast when it has at most ``broadcast_rows`` entries,
    so all small vocabularies apply in one map-side pass; larger ones (for example
    user ids) are joined with a shuffle.
    """
    stats = (vocab.filter(F.col("feature").isin(*cols)).groupBy("feature")
             .agg(F.count("value").alias("n"), F.max(F.when(F.col("value").isNull(), F.col("code"))).alias("spare"))
             .collect())
    sizes = {r["feature"]: r["n"] for r in stats}
    spares = {r["feature"]: r["spare"] for r in stats}
    out = df
    for c in cols:
        known = (vocab.filter((F.col("feature") == c) & F.col("value").isNotNull())
                 .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")))
        if sizes.get(c, 0) <= broadcast_rows:
            known = F.broadcast(known)
        t = df.schema[c].dataType.simpleString()
        key = int_text(c) if t in ("bigint", "int", "smallint", "tinyint") else F.col(c).cast("string")
        out = out.join(known, key == F.col(f"_v_{c}"), "left")
    # One projection at the end keeps plan analysis linear in the number of features.
    coded = {c + suffix: F.coalesce(F.col(f"_c_{c}"), F.lit(spares.get(c)).cast("bigint")) for c in cols}
    exprs = {**{c: F.col(f"`{c}`") for c in df.columns}, **coded}
    names = [*df.columns, *[k for k in coded if k not in df.columns]]
    return out.select(*[exprs[n].alias(n) for n in names])


def anova_f(df: DataFrame, cols, label: str = "label") -> DataFrame:
    """One-way ANOVA F of each numeric column against the label groups (missing as 0).

    F = [sum n_g (m_g - m)^2 / (G - 1)] / [sum n_g v_g / (N - G)] with population
    variances; NULL when there is one group or no within-group variance.
    """
    long = df.select(F.col(label).alias("_g"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("x")) for c in cols])))
    g = long.groupBy("feature", "_g").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.var_pop("x").alias("v"))
    tot = g.groupBy("feature").agg(F.count(F.lit(1)).alias("n_groups"), F.sum("n").alias("n_rows"),
                                   (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mm"))
    j = g.join(tot, "feature")
    s = j.groupBy("feature", "n_groups", "n_rows").agg(F.sum(F.col("n") * (F.col("m") - F.col("mm")) ** 2).alias("ssb"),
                                                       F.sum(F.col("n") * F.col("v")).alias("ssw"))
    between = F.col("ssb") / (F.col("n_groups") - 1)
    within = F.col("ssw") / (F.col("n_rows") - F.col("n_groups"))
    ok = (F.col("n_groups") > 1) & (F.col("n_rows") > F.col("n_groups")) & (F.col("ssw") > 0)
    return s.select("feature", F.when(ok, between / within).alias("f_score"))


def select_best(scores: DataFrame, order, k: int = 3) -> DataFrame:
    """The ``k`` features with the highest F (NULL last; ties to the later feature in ``order``)."""
    pos = F.lit(None).cast("int")
    for i, name in enumerate(order):
        pos = F.when(F.col("feature") == name, F.lit(i)).otherwise(pos)
    w = Window.orderBy(F.col("f_score").desc_nulls_last(), pos.desc())
    # The score table has one row per candidate feature, so a global window is tiny.
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("feature", "rank", F.concat(F.col("feature"), F.lit("_selected")).alias("selected_name"))


def hash_columns(df: DataFrame, cols, buckets: int = HASH_BUCKETS, seed: int = SEED) -> DataFrame:
    """``<col>_hash``: stable bucket of each id (NULL first becomes -1)."""
    return df.withColumns({f"{c}_hash": hash_bucket(F.coalesce(F.col(c), F.lit(-1).cast("bigint")), buckets, seed=seed)
                           for c in cols})
