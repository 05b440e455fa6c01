"""The operators of this package applied to the tables of a folder.

Each job takes (spark, folder) and reads ``documents``, ``labels``, ``pages`` or ``embeddings``
there. Vocabulary files of tokenizers lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import (
    curve_shards, decontamination, exact_dedup, fill_in_middle, language_id, packing, piece_spans, simhash, token_shards, toxicity,
    vector_graph, warc,
)
from clickforge.llm.scratch import new_path

SEQUENCE = 4096
TOXIC_FROM = 0.3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int):
    """The part of a document in a split by its id: CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as wavelet-matrix token shards and list every document as read back from them."""
    path = new_path(spark, "token-shards")
    token_shards.write_token_shards(table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_shards.read_token_shards(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), SEQUENCE)
    return packing.pack(pieces, SEQUENCE)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its exact copies stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with models fitted on two thirds of them; the rest is held out."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(3) == 1)
    model = language_id.fit_languages(docs.where("NOT held_out"))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives with revisit records for repeated payloads, and list the records."""
    path = new_path(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, budget=4)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into SentencePiece pieces and decode it again."""
    return piece_spans.encoding_digests(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on three quarters of the labels."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(fold(4) != 2))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts along a Hilbert curve through size, language and source."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source")
    rows = curve_shards.with_text_order(rows, {"lang_order": "lang", "source_order": "source"})
    dimensions = {"size": F.col("size").cast("double"), "lang": F.col("lang_order"), "source": F.col("source_order")}
    placed = curve_shards.along_curve(rows, dimensions, "doc_id", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more and keep one of each group."""
    return vector_graph.near_vectors(table(spark, folder, "embeddings"), 0.9)


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, rebuild its text, and return digests of both."""
    outputs = fill_in_middle.rearranged(table(spark, folder, "documents"))
    return fill_in_middle.restored(outputs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in passages of ten words that benchmark items have too, and of which items."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
