"""Token shards and packing against the tokenizers library and exhaustive checks."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickforge.llm.packing import Plan, pack, token_pieces
from clickforge.llm.scratch import new_path
from clickforge.llm.token_shards import WaveletMatrix, read_token_shards, write_token_shards


def encoded(path, texts, end):
    model = Tokenizer.from_file(path)
    return [e.ids + [end] for e in model.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("n", [0, 1, 9, 3000])
def test_wavelet_matrix(n):
    ids = np.random.default_rng(n).integers(0, 500, n).astype(np.uint16)
    built = WaveletMatrix.build(ids, 16)
    stored = WaveletMatrix(n, [p.tobytes() for p in built.planes], [c.tobytes() for c in built.counts])
    assert stored.ids().tolist() == ids.tolist()
    for token in (0, 7, 499, 65535, 70000):
        assert stored.select(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert stored.rank(token, np.arange(n + 1)).tolist() == [int((ids[:i] == token).sum()) for i in range(n + 1)]
    if n:
        assert stored.access(np.arange(n)).tolist() == ids.tolist()


def test_token_shards_hold_every_document(spark, texts, vocabularies):
    path, file = new_path(spark, "shards"), f"{vocabularies}/byte_bpe_50k.json"
    write_token_shards(texts, path, file)
    found = read_token_shards(spark, path).orderBy("start").collect()
    rows = sorted(texts.select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    start = 0
    for got, row, ids in zip(found, rows, encoded(file, [r.text for r in rows], 0), strict=True):
        assert tuple(got) == (row.doc_id, start, len(ids), crc(ids))
        start += len(ids)


def test_empty_table(spark, texts, vocabularies):
    path = new_path(spark, "shards")
    write_token_shards(texts.limit(0), path, f"{vocabularies}/byte_bpe_50k.json")
    assert read_token_shards(spark, path).count() == 0
    assert pack(token_pieces(texts.limit(0), f"{vocabularies}/word_bpe_49k.json", 64), 64).count() == 0


def fewest(sizes, capacity):
    """Smallest number of bins, by trying every place for each item."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for k in {b: k for k, b in enumerate(bins) if b + sizes[i] <= capacity}.values():
            place(i + 1, [b + sizes[i] * (j == k) for j, b in enumerate(bins)])
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(12))
def test_dominance_and_best_fit_need_few_bins(seed):
    draw = np.random.default_rng(seed)
    sizes = sorted(draw.integers(1, 21, 9).tolist(), reverse=True)
    plan = Plan(np.bincount(sizes, minlength=21), 20)
    assert plan.bins <= fewest(sizes, 20) + 1
    assert plan.left.sum() == 0


def test_fixed_sets_are_optimal():
    """Only exact pairs: every bin is full."""
    assert Plan(np.bincount([15, 15, 5, 5, 12, 8, 10, 10], minlength=21), 20).bins == 4


def test_packed_pieces_fill_sequences_without_gaps(spark, texts, vocabularies):
    file = f"{vocabularies}/word_bpe_49k.json"
    rows = pack(token_pieces(texts, file, 64), 64).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    source = texts.select("doc_id", "text").distinct().collect()
    for row, ids in zip(source, encoded(file, [r.text for r in source], 1)):
        copies = 2 if row.doc_id == 5 else 1
        want = [(p, p * 64, len(ids[p * 64:p * 64 + 64]), crc(ids[p * 64:p * 64 + 64])) for p in range(-(-len(ids) // 64))] * copies
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[row.doc_id]) == sorted(want)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_lengths_that_fit_nowhere_get_no_place(spark):
    rows = spark.createDataFrame([(1, None), (2, 0), (3, 11), (4, 10)], "id int, length long")
    assert {r.id: r.sequence_id for r in pack(rows, 10).collect()} == {1: None, 2: None, 3: None, 4: 0}
