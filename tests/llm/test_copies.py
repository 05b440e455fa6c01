"""Exact, near and vector duplicates against brute force."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from clickforge.llm.components import components
from clickforge.llm.exact_dedup import DigestIndex, exact_duplicates
from clickforge.llm.scratch import new_path
from clickforge.llm.simhash import near_duplicates, near_links
from clickforge.llm.vector_graph import Graph, _audited_beam, near_vectors


def reachable(nodes, links):
    """Smallest reachable node of each, by repeated merging."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = reachable({x for l in links for x in l}, links)
    assert found == want


def digest(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return hashlib.sha256(lower.encode()).hexdigest()


def test_exact_copies(spark, texts):
    found = exact_duplicates(texts).collect()
    rows = texts.select("doc_id", "text").collect()
    groups = {}
    for r in rows:
        groups.setdefault(digest(r.text), []).append(r.doc_id)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == sorted(
        (r.doc_id, max(groups[digest(r.text)]), len(groups[digest(r.text)]), digest(r.text)) for r in rows)
    assert sum(r.kept for r in found) == len(groups)


def test_index_remembers_earlier_texts(spark):
    path = new_path(spark, "index")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    later = spark.createDataFrame([(3, "A"), (4, "c"), (None, "c"), (None, None)], "doc_id long, text string")
    assert all(r.kept for r in DigestIndex(spark, path).add(first).collect())
    found = {(r.doc_id, r.text_sha256): (r.keep_id, r.kept) for r in DigestIndex(spark, path).add(later).collect()}
    assert found == {(3, digest("a")): (1, False), (4, digest("c")): (4, True), (None, digest("c")): (4, False), (None, digest("")): (None, True)}
    assert exact_duplicates(first.limit(0)).count() == 0


def test_a_repeated_batch_gets_the_same_decisions(spark):
    index = DigestIndex(spark, new_path(spark, "index"))
    index.add(spark.createDataFrame([(1, "a")], "doc_id long, text string"), "monday")
    rows = spark.createDataFrame([(2, "A"), (3, "b"), (4, "B")], "doc_id long, text string")
    first = sorted(map(tuple, index.add(rows, "tuesday").collect()))
    assert [r[3] for r in first] == [False, False, True]
    assert sorted(map(tuple, index.add(rows, "tuesday").collect())) == first
    assert not any(r.kept for r in index.add(rows, "wednesday").collect())


def simhash(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    values = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_near_copies(spark, texts):
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)]
    base = [list(draw.choice(words, 300)) for _ in range(6)]
    changed = [(20 + 10 * i + k, " ".join(w if j != 40 * k else "CHANGED" for j, w in enumerate(b))) for i, b in enumerate(base) for k in range(8)]
    docs = texts.select("doc_id", "text").union(spark.createDataFrame(changed, "doc_id long, text string"))
    rows = docs.where("doc_id != 6").collect()
    prints = {r.doc_id: simhash(r.text) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = reachable(prints, links)
    found = near_duplicates(docs).where("doc_id != 6").collect()
    assert len(found) == len(rows) and len(set(want.values())) < len(want) - 10
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{prints[d]:016x}", want[d]) for d in prints}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_divided(spark, monkeypatch):
    from clickforge.llm import simhash as module
    monkeypatch.setattr(module, "GROUP", 20)
    draw = np.random.default_rng(5)
    near = {int(draw.integers(1 << 62)) for _ in range(50)} | {7 << 40 | 1 << int(a) | 1 << int(b) for a, b in draw.integers(0, 40, (150, 2))}
    frame = spark.createDataFrame([(x,) for x in near], "fingerprint long")
    found = {r.id: r.component_id for r in components(near_links(frame)).collect()}
    want = reachable(near, [(a, b) for a in near for b in near if a < b and (a ^ b).bit_count() <= 4])
    assert {x: found.get(x, x) for x in near} == want


def test_vectors(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + draw.normal(size=16) * (0.1 if i % 3 else 0.6)).tolist()) for i in range(1, 900)]
    rows += [(1000, rows[5][1]), (1001, rows[5][1]), (1002, [0.0] * 16), (1003, None), (1004, [float("nan")] * 16), (1005, [None] * 16),
             (1006, [1e200 * x for x in rows[5][1]]), (1007, [1.0, 2.0])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    good = [(i, v) for i, v in rows if i < 1002 or i == 1006]
    unit = np.array([np.array(v) / np.abs(v).max() for _, v in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    ids = [i for i, _ in good]
    want = reachable([i for i, _ in rows], [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    links = dict(zip(ids, near.sum(1).tolist()))
    assert len(found) == len(rows)
    assert all(r.n_links <= links.get(i, 0) and r.kept == (i == r.component_id) for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.98 * sum(links.values())
    assert np.mean([found[i].component_id == want[i] for i in want]) >= 0.98


def test_audit_widens_beams_that_miss_links():
    """A search that finds only the vector itself below a beam of 128, among vectors with few links."""
    class Narrow(Graph):
        def above(self, queries, least, beam):
            row, node = np.nonzero(queries @ self.vectors.T >= (least if beam >= 128 else 0.9999))
            return row, node

    vectors = np.random.default_rng(0).standard_normal((600, 32)).astype(np.float32)
    vectors[1] = vectors[0] + 0.1 * vectors[2]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert _audited_beam(Narrow(vectors, []), 0.9) == 128


def test_vectors_that_share_an_id(spark):
    """One row comes back for each row given; a row without an id is linked with nothing."""
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [1.0, 0.0]), (3, [-1.0, 0.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
