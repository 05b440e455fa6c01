"""Where jobs write tables and state, and how they write them.

Tables go under the shared folder the cluster names in ``spark.checkpoint.dir``
(or ``spark.clickforge.output.dir`` when a job wants another root). Writes replace earlier
output of the same table, so a rerun after a stop adds no duplicate rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.clickforge.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    return root or os.path.join(shared_dir(spark), "clickforge")


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(output_root(spark), dataset_key(data_dir), name)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``, replacing earlier output by default."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write a table and return a DataFrame over the written files (this also cuts lineage)."""
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


def write_splits(df: DataFrame, path: str, split_col: str = "split", mode: str = "overwrite", separate: bool = False) -> None:
    """Write train and test rows as one table partitioned by split, replacing the earlier table.

    With ``separate``, only the splits present in ``df`` are replaced, so that train and test can be
    written one after the other.
    """
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if separate else "static")
       .partitionBy(split_col).parquet(path))


def save_state(tables: dict[str, DataFrame], path: str) -> None:
    """Persist fitted state (scalers, vocabularies, weights, history) as one Parquet table each."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(path, name))


def load_state(spark: SparkSession, path: str, names) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(os.path.join(path, name)) for name in names}
