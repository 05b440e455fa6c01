"""From raw documents to packed training sequences.

``STAGES`` run in order; each takes the rows that the one before kept. A stage's result is
written and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import exact_dedup, language_id, packing, simhash, toxicity
from clickforge.llm.corpus_jobs import SEQUENCE, TOXIC_FROM, table, vocabulary
from clickforge.llm.scratch import written


#: Column that tells rows apart, since ids can be missing or repeated. Rows with the same id and text share it.
ROW = "row_key"


def _with_keys(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key for an id, so that an operator decides on each row."""
    return docs.withColumn("doc_id", F.col(ROW))


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is in ``rows``, without the key and without repeated rows.

    This is the one time that a stage moves whole texts; both steps use the same shuffle.
    """
    return docs.join(rows.select(ROW), ROW, "left_semi").dropDuplicates([ROW, "doc_id", "text"]).drop(ROW)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model fitted on the labelled ones."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < TOXIC_FROM)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that no language model accepts, among them those without a letter."""
    return docs.where(language_id.is_known_language(F.col("text"), language_id.fit_languages(docs)))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; a missing id loses against any other."""
    docs = _with_keys(docs)
    groups = exact_dedup.exact_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), F.col("text_sha256").alias("group"))
    last = docs.select(ROW, "doc_id").join(groups.distinct(), ROW).groupBy("group").agg(F.max(F.struct("doc_id", ROW)).alias("kept"))
    return _keep(docs, last.select("kept.*"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of SimHash near-duplicates; a missing id loses against any other."""
    docs = _with_keys(docs)
    groups = simhash.near_duplicates(_by_row(docs), shingle=4, budget=4).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    first = (docs.select(ROW, "doc_id").join(groups.distinct(), ROW).groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)).alias("kept")))
    return _keep(docs, first.select("kept.*"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), SEQUENCE), SEQUENCE)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
