"""Near-duplicates by SimHash fingerprints and a trie self-join.

Fingerprints within ``budget`` differing bits agree on at least one of ``budget + 1`` parts of
their bits, so they meet in the group of that part. Groups that are still large are divided
again by parts of their free bits. What then remains large is a dense cloud of fingerprints: it
is cut into blocks, and each pair of blocks is joined on its own. Inside a group the sorted fingerprints form a binary trie;
pairs of its nodes are followed downwards together, and a pair is dropped as soon as its
differing bits exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.components import components, local_roots
from clickforge.llm.scratch import written
from clickforge.llm.words import slices

#: Fingerprints that one trie should hold, and how often larger groups are divided by further bits.
GROUP, DIVISIONS = 4096, 2
#: Node pairs that are followed at once.
FRONTIER = 1 << 19


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of the XXH64 values (seed 42) of word shingles; a bit is set if over half the values have it.

    Words are separated by ASCII white space, with A to Z lower-cased. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    join = b" ".join
    runs = map(join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [join(words)]
    values = np.fromiter((xxh64_intdigest(x, 42) for x in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(values), 1 << 16):
        ones += np.unpackbits(values[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(values)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of each text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.array([fingerprint(x or "", shingle) for x in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, fingerprint bigint"))


def trie_links(values: np.ndarray, group: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs. ``values`` (unsigned) are distinct and ascending within each ``group`` run."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(values)]
    found = [(np.empty(0, np.int64),) * 2]
    ones = {}
    stack = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        a, a_end, b, b_end, used = pairs
        leaf = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaf], b[leaf]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= budget)
        found.append((x[near], y[near]))
        pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
        a, a_end, b, b_end, used = pairs
        a_mid = a_end - ones[bit][a_end] + ones[bit][a]
        b_mid = b_end - ones[bit][b_end] + ones[bit][b]
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, used]), np.stack([a_mid, a_end, b_mid, b_end, used]),
            np.stack([a, a_mid, b_mid, b_end, used + 1]), np.stack([a_mid, a_end, b, b_mid, used + 1])[:, ~same]], axis=1)
        children = children[:, (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= budget)]
        if children.shape[1]:
            stack.append((bit - 1, children))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _parts(mask: int, budget: int) -> list[int]:
    """``mask`` with one more part of the free bits, for each of ``budget + 1`` parts."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    edges = [len(free) * i // (budget + 1) for i in range(budget + 2)]
    return [mask | sum(1 << b for b in free[i:j]) for i, j in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, budget: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within ``budget`` bits of each other.

    Each trie contributes a star for each set of fingerprints that it connects, not all pairs.
    """
    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            group = pd.factorize(pd.MultiIndex.from_frame(rows[cell]))[0]
            order = np.lexsort((values, group))
            values = values[order]
            root = local_roots(len(values), *trie_links(values, group[order], budget))
            apart = root != np.arange(len(root))
            return pd.DataFrame({"a": values[apart].view(np.int64), "b": values[root[apart]].view(np.int64)})

        held, size = [], 0
        for frame in frames:
            held.append(frame)
            size += len(frame)
            if size < 16 * GROUP:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = (rows[cell] == rows[cell].iloc[-1]).all(axis=1)
            yield linked(rows[~last])
            held, size = [rows[last]], int(last.sum())
        if size:
            yield linked(pd.concat(held, ignore_index=True))

    cell, masks, found = ["mask", "key", "pair"], [0], None
    rows = prints.select("fingerprint").distinct().withColumn("mask", F.lit(0).cast("long"))
    for level in range(1, DIVISIONS + 1):
        finer = {m: _parts(m, budget) for m in masks}  # 5 parts, then 25
        masks = [x for parts in finer.values() for x in parts]
        steps = F.create_map(*[y for m, parts in finer.items()
                               for y in (F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(x)) for x in parts]))])
        rows = written(rows.select("fingerprint", F.explode(steps[F.col("mask")].cast("array<long>")).alias("mask"))
                       .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))), "fingerprint-groups")
        large = written(rows.groupBy("mask", "key").count().where(F.col("count") > GROUP), "large-groups")
        done = large.isEmpty()
        small = (rows if done else rows.join(large, ["mask", "key"], "left_anti")).withColumn("pair", F.lit(0).cast("long"))
        if not done and level == DIVISIONS:
            blocks = F.ceil(F.col("count") / (GROUP // 2))
            dense = (rows.join(large, ["mask", "key"]).withColumn("blocks", blocks)
                     .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
            pair = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
            small = small.unionByName(dense.select("fingerprint", "mask", "key", pair.alias("pair")))
        links = small.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(join, "a long, b long")
        found = links if found is None else found.union(links)
        if done:
            break
        rows = rows.join(large, ["mask", "key"], "left_semi").select("fingerprint", "mask")
    return found


def near_duplicates(docs: DataFrame, shingle: int = 4, budget: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable by links.

    Equal fingerprints are linked, so texts without words form one group. Rows that repeat an id
    stay; a null id joins groups but never names one unless it is alone.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(near_links(first, budget)).withColumnRenamed("id", "fingerprint")
    groups = first.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component_id", "fingerprint"))
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.select("fingerprint", "group").join(smallest, "group").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
