"""Token ids of a corpus as succinct shards: one wavelet matrix per run of documents.

A shard keeps its ids as bit planes, highest bit first; in each plane the ids are ordered by
the bits above it. Counts of set bits at regular places turn the planes into an index: the id
at a position, how often an id occurs before a position and where its k-th occurrence lies are
all found in one pass over the planes, without unpacking the shard. Shards are rows of a
Parquet table, so any store that Spark can write holds them, compressed, under Spark's commit
protocol.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickforge.llm.tokens import tokenizer, with_end
from clickforge.llm.words import slices

#: Bits between two stored counts of a plane.
BLOCK = 512
#: A shard is closed once it holds this many ids; documents aren't cut.
SHARD_TOKENS = 1 << 19

SHARD_SCHEMA = ("part int, seq int, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, "
                "planes array<binary>, counts array<binary>")


class WaveletMatrix:
    """Token ids with access, rank and select, all for arrays of arguments at once."""

    def __init__(self, n: int, planes: list[bytes], counts: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, np.uint32) for c in counts]
        self.zeros = [n - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, counts = [], []
        for level in range(bits - 1, -1, -1):
            bit = (ids & ids.dtype.type(1 << level)) != 0
            packed = np.packbits(bit)
            blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.uint32) \
                if len(packed) else []
            planes.append(packed.tobytes())
            counts.append(np.concatenate([[0], np.cumsum(blocks)]).astype(np.uint32).tobytes())
            ids = np.concatenate([ids.take(np.flatnonzero(~bit)), ids.take(np.flatnonzero(bit))])
        return cls(len(ids), planes, counts)

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each position."""
        plane, block = self.planes[level], at // BLOCK
        found = self.counts[level][block].astype(np.int64)
        for step in range(BLOCK // 8):
            byte = block * (BLOCK // 8) + step
            left = np.clip(at - byte * 8, 0, 8)
            if not left.any():
                break
            value = plane[np.minimum(byte, len(plane) - 1)]
            found += np.bitwise_count(value & (0xFF00 >> left & 0xFF).astype(np.uint8))
        return found

    def access(self, at) -> np.ndarray:
        """The ids at the given positions."""
        at = np.atleast_1d(np.asarray(at, np.int64))
        ids = np.zeros(len(at), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, at)
            bit = self.planes[level][at // 8] >> (7 - at % 8).astype(np.uint8) & 1
            ids = ids * 2 + bit
            at = np.where(bit, zeros + ones, at - ones)
        return ids

    def _range(self, token: int, end) -> tuple[np.ndarray, np.ndarray]:
        """Where the last plane's order has the occurrences of ``token`` that lie before ``end``."""
        low, high = np.zeros(1, np.int64), np.atleast_1d(np.asarray(end, np.int64))
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, low), self._ones(level, high)
            if token >> (len(self.zeros) - 1 - level) & 1:
                low, high = zeros + a, zeros + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, end) -> np.ndarray:
        """How often ``token`` occurs before each position."""
        if token < 0 or token >> len(self.zeros) or not self.n:
            return np.zeros(len(np.atleast_1d(end)), np.int64)
        low, high = self._range(token, end)
        return high - low

    def select(self, token: int) -> np.ndarray:
        """The positions of all occurrences of ``token``, ascending."""
        if not self.rank(token, self.n)[0]:
            return np.empty(0, np.int64)
        low, high = self._range(token, self.n)
        at = np.arange(low[0], high[0])
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            if token >> (len(self.zeros) - 1 - level) & 1:
                at = np.flatnonzero(bit)[at - self.zeros[level]]
            else:
                at = np.flatnonzero(~bit)[at]
        return at

    def ids(self) -> np.ndarray:
        """All ids in their order: each plane sorts those below it back."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.n, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~bit)] = out[:self.zeros[level]]
            above[np.flatnonzero(bit)] = out[self.zeros[level]:] | kind(1 << len(self.planes) - 1 - level)
            out = above
        return out


def _shard_writer(tokenizer_path: str, end_id: int, bits: int) -> Callable:
    schema = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_tokens", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                        ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq = TaskContext.get().partitionId(), 0
        docs, sizes, ids, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids).astype(np.uint16 if bits <= 16 else np.uint32), bits)
            row = {"part": part, "seq": seq, "doc_ids": [x for d in docs for x in d],
                   "doc_tokens": np.concatenate(sizes), "n_tokens": matrix.n,
                   "planes": [p.tobytes() for p in matrix.planes], "counts": [c.tobytes() for c in matrix.counts]}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for part_of in slices(batch, "text", 4 * SHARD_TOKENS):
                flat, lengths = with_end(*tokenizer(tokenizer_path).encode(part_of.column("text")), end_id)
                docs.append(part_of.column("doc_id").to_pylist())
                sizes.append(lengths)
                ids.append(flat)
                held += len(flat)
                if held >= SHARD_TOKENS:
                    yield shard()
                    seq, held = seq + 1, 0
                    docs, sizes, ids = [], [], []
        if docs:
            yield shard()

    return write


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode whole texts and write them to ``path`` in ascending ``doc_id`` order.

    Null texts count as empty; every document ends with ``end_id``. Rows that repeat a
    ``doc_id`` are kept, next to each other; a null id comes first. An empty table writes no
    shard. The vocabulary's size decides how many bits an id takes.
    """
    from tokenizers import Tokenizer

    bits = max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id, 1).bit_length()
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_shard_writer(tokenizer_path, end_id, bits), SHARD_SCHEMA).write.parquet(path))


def shard_offsets(shards: DataFrame) -> DataFrame:
    """``part``, ``seq`` and the number of ids in all shards before each.

    The one global running sum is over a row for each task that wrote.
    """
    own = shards.select("part", "seq", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (own.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (own.withColumn("seq_start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(parts, "part")
            .select("part", "seq", (F.col("part_start") + F.col("seq_start")).alias("shard_start")))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = WaveletMatrix(row["n_tokens"], row["planes"], row["counts"]).ids().astype("<u4")
            lengths = np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(lengths)
            raw = memoryview(ids.tobytes())
            crcs = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(n, row["part"], np.int32)),
                 pa.array(np.full(n, row["seq"], np.int32)), pa.array(ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                names=["doc_id", "part", "seq", "own_start", "n_tokens", "ids_crc32"])


def read_token_shards(spark, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and the CRC-32 of its ids as little-endian 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    docs = shards.mapInArrow(_read, "doc_id bigint, part int, seq int, own_start bigint, n_tokens bigint, ids_crc32 bigint")
    return (docs.join(shard_offsets(shards), ["part", "seq"])
            .select("doc_id", (F.col("shard_start") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32"))
