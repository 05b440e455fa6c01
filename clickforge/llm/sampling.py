"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stratified_sample(rows: DataFrame, key: str, stratum: Column, most: int) -> DataFrame:
    """About ``most`` rows of each stratum, or all if it has fewer; null strata are left out.

    A row stays if the hash of its key lies under the stratum's share, so the sample is the same
    on every run and no rows are shuffled. The number of strata must be small.
    """
    rows = rows.withColumn("_stratum", stratum).where("_stratum IS NOT NULL")
    counts = {r["_stratum"]: r["count"] for r in rows.groupBy("_stratum").count().collect()}
    if not counts:
        return rows.drop("_stratum")
    share = F.coalesce(*[F.when(F.col("_stratum") == s, F.lit(most / n)) for s, n in counts.items()])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < share).drop("_stratum")
