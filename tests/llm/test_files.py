"""WARC archives, shards along the curve and the whole pipeline."""

import base64
import gzip
import hashlib
import itertools
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickforge.llm.curve_shards import along_curve, hilbert_index, with_text_order, write_shards
from clickforge.llm.scratch import new_path
from clickforge.llm.warc import read_archives, write_archives


def test_archives(spark):
    """Pages invented for the test; one holds lines that look like a record."""
    rows = [(4, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", "<p>é</p>"), (3, "u", None), (5, "u", ""),
            (6, "u", "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"), (None, "u", "alone"), (7, "u", "long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).withColumn("first", F.lit(2))
    path = new_path(spark, "warc")
    write_archives(pages, path)
    first = {"<p>é</p>": 2, "": 3}
    want = set()
    for page, _, html in rows:
        payload = (html or "").encode()
        to = first.get(html or "", page)
        want.add((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  "response" if to == page else "revisit", None if to == page else to))
    assert {tuple(r) for r in read_archives(spark, path).collect()} == want
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in Path(path.removeprefix("file://")).glob("*.gz"))
    assert stored.count("<p>é</p>".encode()) == 1


def test_no_pages(spark):
    path = new_path(spark, "warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("n", [0, 3, 1001])
def test_shards_are_even_and_gapless(spark, n):
    rows = spark.range(n).selectExpr("id AS doc_id", "id % 17 AS size", "CASE WHEN id % 3 > 0 THEN 'hot' END AS source", "5 AS rank")
    rows = with_text_order(rows, {"place": "source"})
    placed = along_curve(rows, {"size": F.col("size").cast("double"), "source": F.col("place")}, "doc_id", 8)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == n
    assert all(sorted(s) == list(range(len(s))) and k in range(8) for k, s in slots.items())
    sizes = [len(slots.get(k, [])) for k in range(8)]
    assert max(sizes) - min(sizes) <= 1
    if n > 100:
        path = new_path(spark, "shards")
        write_shards(placed, path)
        stored = spark.read.parquet(path)
        assert stored.count() == n
        one = stored.where("shard = 3").agg(F.min("size"), F.max("size"), F.count_distinct("source")).first()
        assert one[1] - one[0] < 16  # a reader that filters by size skips some shards


def test_texts_are_ordered_by_whole_values(spark):
    names = ["https://b.example/x", "https://b.example/y", "https://a.example", None, "https://b.example/x"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "doc_id long, source string")
    found = {r.doc_id: r.place for r in with_text_order(rows, {"place": "source"}).collect()}
    assert found == {0: 1, 4: 1, 1: 3, 2: 0, 3: -1}


def test_rows_without_or_with_repeated_ids_are_written_once(spark):
    rows = spark.createDataFrame([(1, 5.0), (1, 6.0), (None, 7.0)], "doc_id long, size double")
    path = new_path(spark, "shards")
    write_shards(along_curve(rows, {"size": F.col("size")}, "doc_id", 2), path)
    assert sorted(r["size"] for r in spark.read.parquet(path).collect()) == [5.0, 6.0, 7.0]


def test_pipeline(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, f"{data_root}/sf0.001")
        assert after.schema.names == docs.schema.names, name
        assert 0.5 * kept.count() < after.count() <= kept.count(), name
        kept = corpus_pipeline.written(after, "test-stage")
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, f"{data_root}/sf0.001")
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_pipeline_on_odd_rows(spark, texts, data_root):
    docs = texts.select("doc_id", "text").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("x"), "n_chars": F.length("text")})
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, rows, f"{data_root}/sf0.001").count() >= 0, name
