"""Exact duplicates by a persistent digest index.

The index is a table bucketed and sorted by digest with one row per known text. New rows are
reduced to one row per digest before they meet it, the sort-merge anti-join finds the digests
it lacks, and only those are appended. Each digest carries the name of the batch that brought it,
so a batch taken in again, for example after a failure, gets the same decisions. Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.scratch import new_path, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the text with A to Z lower-cased and nothing else changed; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), 256)


class DigestIndex:
    """Digests of all texts taken in so far, stored under ``path``.

    Opening a path again, also in a later session, continues its index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Take in ``doc_id`` and ``text`` rows; return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

        Of equal texts the largest ``doc_id`` stays, unless the index knew the text before: then
        the earlier row stays and none of these. Rows that repeat an id and a text count each,
        and one of them stays; a null id loses against any other. ``group_size`` counts the rows
        of this call. An empty table leaves the index as it is.

        ``batch`` names these rows. Adding the same rows under the same name again adds nothing and
        returns the same decisions; without a name, each call is a batch of its own.
        """
        batch = batch or uuid.uuid4().hex
        rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest("text").alias("digest"),
                                   F.monotonically_increasing_id().alias("row")), "digests")
        groups = written(rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                                    F.count("*").alias("group_size")), "digest-groups")
        known = self.spark.table(self.table).hint("merge")
        new = written(groups.join(known, "digest", "left_anti")
                      .select("digest", F.col("last.doc_id").alias("keep_id"), F.lit(batch).alias("batch")), "new-digests")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        owners = groups.join(self.spark.table(self.table).hint("merge"), "digest")
        return (rows.join(owners, "digest")
                .select("doc_id", "keep_id", "group_size",
                        ((F.col("batch") == batch) & (F.col("row") == F.col("last.row"))).alias("kept"),
                        F.col("digest").alias("text_sha256")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The decisions of ``DigestIndex.add`` against a new index."""
    spark = docs.sparkSession
    return DigestIndex(spark, new_path(spark, "digest-index")).add(docs)
