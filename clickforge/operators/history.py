"""Per-run training history: the adaptive negative ratio and early stopping.

Both fold over a run's epochs in order. A run's history is bounded by its epoch
budget, so each run is one small group; the fold itself is a JVM ``aggregate``
over the run's sorted epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clickforge.config import (EARLY_STOP_PATIENCE, MAX_EPOCHS, RATIO_IMPROVEMENT, RATIO_INITIAL, RATIO_MAX,
                               RATIO_MIN, RATIO_STEP)


def adaptive_ratio(history: DataFrame, initial: float = RATIO_INITIAL, lo: float = RATIO_MIN, hi: float = RATIO_MAX,
                   rate: float = RATIO_STEP, improvement: float = RATIO_IMPROVEMENT) -> DataFrame:
    """Ratio after each epoch: a fall in validation AUC multiplies it by (1 + rate) up to ``hi``;
    a relative rise above ``improvement`` multiplies it by (1 - rate) down to ``lo``.

    The clamps make the update non-linear, so it is an ordered fold rather than a
    running product. ``n`` is the negatives per positive, max(1, floor(ratio)).
    """
    prev = F.lag("val_auc").over(Window.partitionBy("run_id").orderBy("epoch"))
    steps = history.select("run_id", "epoch", "val_auc", prev.alias("prev"))
    per_run = steps.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("epoch", "val_auc", "prev"))).alias("s"))

    def step(acc, e):
        r = F.element_at(acc, -1)
        v, a = e["val_auc"], e["prev"]
        nxt = (F.when(a.isNull(), r)
                .when(v < a, F.least(r * F.lit(1 + rate), F.lit(hi)))
                .when((v - a) / a > F.lit(improvement), F.greatest(r * F.lit(1 - rate), F.lit(lo)))
                .otherwise(r))
        return F.concat(acc, F.array(nxt))

    folded = per_run.select("run_id", "s", F.slice(F.aggregate("s", F.array(F.lit(float(initial))), step), 2, 10 ** 6).alias("r"))
    out = folded.select("run_id", F.posexplode(F.arrays_zip(F.col("s.epoch").alias("epoch"), F.col("r").alias("ratio"))))
    return out.select("run_id", F.col("col.epoch").alias("epoch"), F.col("col.ratio").alias("ratio"),
                      F.greatest(F.lit(1), F.floor(F.col("col.ratio")).cast("int")).alias("n"))


def early_stopping(history: DataFrame, patience: int = EARLY_STOP_PATIENCE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per run: the epoch whose weights are kept and the epoch where training stops.

    An epoch improves when its validation AUC beats every earlier one. Training stops
    at the first epoch ``patience`` epochs after the latest improvement, at the last
    logged epoch, or at ``max_epochs``, whichever comes first.
    """
    w = Window.partitionBy("run_id").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = history.select("run_id", "epoch", "val_auc")
    h = h.withColumn("_best_before", F.max("val_auc").over(before))
    h = h.withColumn("_improved", F.col("_best_before").isNull() | (F.col("val_auc") > F.col("_best_before")))
    h = h.withColumn("_best_epoch", F.max(F.when(F.col("_improved"), F.col("epoch"))).over(upto))
    h = h.withColumn("_best_auc", F.max(F.when(F.col("_improved"), F.col("val_auc"))).over(upto))
    last = F.max("epoch").over(Window.partitionBy("run_id"))
    h = h.withColumn("_stop", (F.col("epoch") - F.col("_best_epoch") >= patience) | (F.col("epoch") == last)
                     | (F.col("epoch") >= max_epochs))
    runs = history.groupBy("run_id").agg(F.count(F.lit(1)).alias("epochs_logged"))
    stop = (h.filter("_stop").groupBy("run_id")
             .agg(F.min_by(F.struct("epoch", "_best_epoch", "_best_auc"), F.col("epoch")).alias("s")))
    return stop.join(runs, "run_id").select(
        "run_id", F.col("s._best_epoch").cast("int").alias("best_epoch"), F.col("s._best_auc").alias("best_val_auc"),
        F.col("s.epoch").cast("int").alias("stopped_epoch"), F.col("epochs_logged").cast("bigint"))
