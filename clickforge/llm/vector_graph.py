"""Near-duplicate vectors by navigable small-world graphs, one per shard.

Every shard holds a hierarchy of neighbour graphs over its vectors: few vectors on top, all at the
bottom, each linked to close vectors in different directions. A query walks down from the top
and keeps a beam of the closest vectors it has met. All queries of a block take each step
together, as numpy operations. Beams are widened until a comparison with all vectors of the
shard finds enough of the links, and for every query whose beam was full of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.components import components, local_roots
from clickforge.llm.scratch import written

#: Links of a vector on the upper levels (twice as many at the bottom), and the beam that finds them.
LINKS, BUILD_BEAM = 12, 48
#: Vectors of a shard and queries of a block at most, and the least number of shards.
SHARD_VECTORS, LEAST_SHARDS = 200_000, 6
#: First beam of a query, recall that an audit must reach, and vectors that it compares with all.
BEAM, RECALL, AUDITED = 32, 0.98, 256
QUERIES = 1024


class Graph:
    """Neighbour graphs over unit vectors; ``links[l]`` covers the first ``len(links[l])`` vectors, level 0 all of them."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray]):
        self.vectors, self.links = vectors, links

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """``vectors`` (float32, unit length) in random order: the first ones are the upper levels."""
        n, sizes = len(vectors), []
        while not sizes or sizes[-1] > 4 * LINKS:
            sizes.append(n if not sizes else sizes[-1] // LINKS)
        graph = cls(vectors, [np.empty((0, 0), np.int32)] * len(sizes))
        for level in range(len(sizes) - 1, -1, -1):
            width = 2 * LINKS if level == 0 else LINKS
            graph.links[level] = np.full((sizes[level], width), -1, np.int32)
            at = 0
            while at < sizes[level]:
                batch = np.arange(at, min(sizes[level], at + max(4 * LINKS, min(at, QUERIES))))
                near = vectors[batch] @ vectors[batch].T
                np.fill_diagonal(near, -np.inf)
                top = np.argsort(-near, axis=1)[:, :BUILD_BEAM]
                found, sims = batch[top], np.take_along_axis(near, top, 1)
                if at:
                    old, old_sims = graph.search(vectors[batch], BUILD_BEAM, level, at)
                    found, sims = np.concatenate([old, found], 1), np.concatenate([old_sims, sims], 1)
                graph._connect(level, batch, found, sims)
                at = int(batch[-1]) + 1
        return graph

    def _spread(self, found: np.ndarray, sims: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` close vectors of each row, skipping those closer to one already taken than to the row."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, :BUILD_BEAM]
        found, sims = np.take_along_axis(found, order, 1), np.take_along_axis(sims, order, 1)
        between = np.einsum("qad,qbd->qab", self.vectors[found], self.vectors[found])
        taken = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            hidden = (taken & (between[:, i] > sims[:, i, None])).any(1)
            taken[:, i] = ~hidden & (sims[:, i] > -np.inf) & (taken.sum(1) < width)
        # rows with free places also keep their closest skipped ones
        rank = np.argsort(~taken, axis=1, kind="stable")[:, :width]
        out = np.where(np.take_along_axis(sims, rank, 1) > -np.inf, np.take_along_axis(found, rank, 1), -1)
        return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)

    def _connect(self, level: int, batch: np.ndarray, found: np.ndarray, sims: np.ndarray) -> None:
        """Link new vectors both ways; a vector with too many links chooses again."""
        links = self.links[level]
        width = links.shape[1]
        own = LINKS  # leaves half of the places at the bottom to vectors that come later
        links[batch, :own] = self._spread(found, sims, own)
        source = np.repeat(batch, width)
        target = links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        most = 2 * BUILD_BEAM
        for at in range(0, len(nodes), QUERIES):
            own, start, n = nodes[at:at + QUERIES], first[at:at + QUERIES], np.minimum(count[at:at + QUERIES], most)
            place = start[:, None] + np.arange(n.max())
            more = np.where(np.arange(n.max()) < n[:, None], source[np.minimum(place, len(source) - 1)], -1)
            both = np.sort(np.concatenate([links[own], more], 1), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            close = np.where(both >= 0, np.einsum("qd,qad->qa", self.vectors[own], self.vectors[both]), -np.inf)
            links[own] = self._spread(both, close, width)

    def search(self, queries: np.ndarray, beam: int, level: int = 0, known: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The closest vectors that each query meets (-1: none) and their cosines; ``known`` bounds the vectors already linked."""
        known = len(self.links[level]) if known is None else known
        at = np.zeros(len(queries), np.int64)
        for upper in range(len(self.links) - 1, level, -1):
            at = self._walk(queries, at[:, None], 4, upper, len(self.links[upper]))[0][:, 0]
        return self._walk(queries, np.where(at < known, at, 0)[:, None], beam, level, known)

    def _walk(self, queries: np.ndarray, start: np.ndarray, beam: int, level: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        links, n = self.links[level], len(queries)
        found, sims = np.full((n, beam), -1, np.int64), np.full((n, beam), -np.inf, np.float32)
        found[:, :1] = start
        sims[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[start[:, 0]])
        open_ = np.zeros((n, beam), bool)
        open_[:, 0] = True
        met = np.zeros((n, known), bool)
        met[np.arange(n), start[:, 0]] = True
        rows = np.arange(n)
        while len(rows):
            best = np.where(open_[rows], sims[rows], -np.inf).argmax(1)
            open_[rows, best] = False
            near = links[found[rows, best]]
            fresh = (near >= 0) & (near < known)
            fresh &= ~met[rows[:, None], np.where(fresh, near, 0)]
            r, c = np.nonzero(fresh)
            met[rows[r], near[r, c]] = True
            new = np.full(near.shape, -np.inf, np.float32)
            new[r, c] = np.einsum("id,id->i", queries[rows[r]], self.vectors[near[r, c]])
            all_sims = np.concatenate([sims[rows], new], 1)
            keep = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            sims[rows] = np.take_along_axis(all_sims, keep, 1)
            found[rows] = np.take_along_axis(np.concatenate([found[rows], near], 1), keep, 1)
            open_[rows] = np.take_along_axis(np.concatenate([open_[rows], fresh], 1), keep, 1)
            rows = rows[open_[rows].any(1)]
        order = np.argsort(-sims, axis=1)
        sims = np.take_along_axis(sims, order, 1)
        return np.where(sims > -np.inf, np.take_along_axis(found, order, 1), -1), sims

    def above(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) with cosine of at least ``least``; full beams are widened."""
        left, pairs = np.arange(len(queries)), []
        block = max(1, min(QUERIES, (64 << 20) // max(len(self.vectors), 1)))
        while len(left):
            again = []
            for at in range(0, len(left), block):
                own = left[at:at + block]
                found, sims = self.search(queries[own], beam)
                full = (sims[:, -1] >= least) & (beam < len(self.vectors))
                row, col = np.nonzero((sims >= least) & ~full[:, None])
                pairs.append((own[row], found[row, col]))
                again.append(own[full])
            left, beam = np.concatenate(again), min(4 * beam, len(self.vectors))
        if not pairs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _unit(embeddings: pd.Series) -> np.ndarray:
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _audited_beam(graph: Graph, least: float) -> int:
    """The narrowest beam that finds enough of the links of audited vectors, on average over the vectors.

    Audited are stored vectors that have links to others, and copies of stored vectors moved until
    their cosine is just above ``least``, so that a shard with few links is tested too.
    """
    stored = np.unique(np.linspace(0, len(graph.vectors) - 1, AUDITED).astype(int))
    own = graph.vectors[stored]
    aside = np.random.default_rng(1).standard_normal(own.shape).astype(np.float32)
    aside -= np.einsum("id,id->i", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-6)
    near = least + 0.1 * (1 - least)
    audits = []
    for queries in (own, (near * own + math.sqrt(max(1 - near * near, 0)) * aside).astype(np.float32)):
        true = queries @ graph.vectors.T >= least
        if queries is own:
            true[np.arange(len(stored)), stored] = False
        linked = true.any(1)
        if linked.any():
            audits.append((queries[linked], true[linked]))

    def recall(queries: np.ndarray, true: np.ndarray, beam: int) -> float:
        row, node = graph.above(queries, least, beam)
        return (np.bincount(row, true[row, node], len(queries)) / true.sum(1)).mean()

    beam = BEAM
    while beam < len(graph.vectors) and any(recall(*audit, beam) < RECALL for audit in audits):
        beam *= 2
    return min(beam, max(len(graph.vectors), 1))


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links`` (others with a cosine of ``least`` or more), ``component_id`` and ``kept`` of each vector.

    Vectors that are null, zero or hold null or non-finite numbers have no links; those of different
    lengths aren't compared. Equal vectors count one by one but are
    searched once. Rows that share an id are told apart, though their groups bear the same name; rows
    without one have no links and are kept. An empty table gives an empty result.
    """
    rows = written(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                                  F.monotonically_increasing_id().alias("row")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    keyed = rows.where(usable).withColumn("key", F.sha2(F.concat_ws(",", F.transform("embedding", lambda x: (x + 0.0).cast("string"))), 256))
    distinct = written(keyed.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
                       .withColumn("size", F.size("embedding")), "distinct-vectors")
    n = distinct.count()
    shards = max(LEAST_SHARDS, math.ceil(n / SHARD_VECTORS))
    blocks = max(2, math.ceil(n / SHARD_VECTORS))
    dealt = distinct.select("id", "copies", "embedding", "size", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
                            F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).alias("block"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id").sample(frac=1, random_state=1)
        unit = _unit(rows["embedding"])
        graph = Graph.build(unit.astype(np.float32))
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "size": rows["size"].iloc[:1], "beam": _audited_beam(graph, least),
                             "ids": [rows["id"].to_numpy().tobytes()], "copies": [rows["copies"].to_numpy().tobytes()],
                             "unit": [unit.tobytes()], "links": [[x.tobytes() for x in graph.links]]})

    graphs = written(dealt.groupBy("shard", "size").applyInPandas(
        build, "shard long, size int, beam int, ids binary, copies binary, unit binary, links array<binary>"), "vector-graphs")

    def query(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({"id": [], "n_links": [], "root": []}).astype("int64")
        one = stored.iloc[0]
        ids, copies = np.frombuffer(one["ids"], np.int64), np.frombuffer(one["copies"], np.int64)
        unit = np.frombuffer(one["unit"]).reshape(len(ids), -1)
        links = [np.frombuffer(x, np.int32) for x in one["links"]]
        graph = Graph(unit.astype(np.float32), [x.reshape(-1, LINKS * (1 + (i == 0))) for i, x in enumerate(links)])
        own, own_ids = _unit(asked["embedding"]), asked["id"].to_numpy()
        row, node = graph.above(own.astype(np.float32), least - 1e-5, int(one["beam"]))
        sure = np.concatenate([np.einsum("id,id->i", own[row[i:i + 65536]], unit[node[i:i + 65536]]) >= least
                               for i in range(0, len(row), 65536)] or [np.empty(0, bool)]) & (own_ids[row] != ids[node])
        row, node = row[sure], node[sure]
        names, index = np.unique(np.concatenate([own_ids[row], ids[node]]), return_inverse=True)
        roots = names[local_roots(len(names), index[:len(row)], index[len(row):])]
        counts = np.bincount(row, copies[node], len(own_ids)).astype(np.int64)
        linked = counts > 0
        return pd.DataFrame({"id": np.concatenate([own_ids[linked], names]), "root": np.concatenate([own_ids[linked], roots]),
                             "n_links": np.concatenate([counts[linked], np.zeros(len(names), np.int64)])})[["id", "n_links", "root"]]

    everywhere = dealt.select("id", "embedding", "size", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    cells = ["shard", "block", "size"]
    found = written(everywhere.groupBy(*cells).cogroup(spread.groupBy(*cells)).applyInPandas(query, "id long, n_links long, root long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    named = (distinct.select("key", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
             .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    return (rows.select("vec_id", "row").join(keyed.select("row", "key").join(named, "key").drop("key"), "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
