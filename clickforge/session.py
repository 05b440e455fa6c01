"""Session settings the jobs are designed for.

Users normally get a session from their cluster; ``recommended_conf`` lists the
settings worth adding, and ``local_session`` builds a single-machine session with them
for development.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 2000, partition_bytes: str = "128m",
                     advisory_bytes: str = "128m") -> dict:
    """Adaptive execution (coalescing, skew-join splitting, run-time broadcast choice),
    shuffle sizing and a UTC session zone."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def local_session(cores: int = 8, app: str = "clickforge") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.ui.enabled", "false")
    for k, v in recommended_conf(shuffle_partitions=cores * 2).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
