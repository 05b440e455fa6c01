"""SentencePiece encoding that keeps the place of every piece in the original text.

The model's compiled character map rewrites a text by its longest known prefix, step by step.
Doing that here, and noting which source bytes each written byte comes from, projects the
pieces, which the library finds in the rewritten text, back to byte spans of the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.words import WordCache, slices

#: SentencePiece's mark for a space.
SPACE = "▁"
BYTE_PIECE = 6


class CharacterMap:
    """A compiled map: a double-array trie over UTF-8 prefixes, then their replacements, each ended by a zero byte.

    A trie unit holds, from the lowest bit: the byte that leads to it (8 bits), whether a value
    hangs below it (1), whether its offset is scaled by 256 (1), and the offset (21). The highest bit
    marks a value.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]
        self.seen: dict[bytes, tuple[int, bytes]] = {}

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``text[at:]`` in the map."""
        units, found = self.units, None
        if not units:
            return None
        offset = lambda unit: (unit >> 10 & 0x1FFFFF) << (8 if unit & 0x200 else 0)
        node = offset(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= offset(unit)
            if unit & 0x100:
                start = units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start:self.replacements.index(0, start)]
        return found


class PieceEncoder:
    """Ids as the library's ``encode(text)`` gives them, with the byte span of each piece."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as schema

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = schema.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.widths = np.array([1 if p.type == BYTE_PIECE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces], np.int64)
        # Words are independent if nothing rewrites the text and a piece has spaces at its start only.
        self.by_word = (not self.map.units and self.spec.add_dummy_prefix and not self.spec.remove_extra_whitespaces
                        and self.spec.escape_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix
                        and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces) and not any(p.type == 4 for p in proto.pieces)
                        and self.model.unk_id() not in self.model.encode("\U0010FFFD"))
        self.names = [str(i) for i in range(len(self.widths))]
        self.cache = WordCache(self._words)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = self.model.encode(words, num_threads=1)
        return np.array([i for row in rows for i in row], np.uint32), np.fromiter(map(len, rows), np.int64, len(rows))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The rewritten text (spaces unmarked) and, for each of its bytes and its end, the source byte where it begins."""
        raw, out, source, at = text.encode("utf-8", "replace"), bytearray(), [], 0
        squeeze = self.spec.remove_extra_whitespaces
        after_space = squeeze
        while at < len(raw):
            size, new = self.map.longest(raw, at) or (0, b"")
            if not size:
                size = 1 if raw[at] < 0x80 else 2 if raw[at] < 0xE0 else 3 if raw[at] < 0xF0 else 4
                new = raw[at:at + size]
            if after_space:
                new = new.lstrip(b" ")
            after_space = squeeze and (new.endswith(b" ") if new else after_space)
            new = new.replace(SPACE.encode(), b" ")  # the mark itself reads as a space
            out += new
            source += [at] * len(new)
            at += size
        end = len(raw)
        while squeeze and out.endswith(b" "):
            out.pop()
            end = source.pop()
        if self.spec.add_dummy_prefix and out:
            out, source = b" " + out, [source[0], *source]
        return bytes(out).decode("utf-8", "replace"), np.array([*source, end], np.int64)

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, begins and ends of one text; pieces unknown to the model are as wide as their surface."""
        pieces, ids = self.model.encode(text, out_type=str), np.array(self.model.encode(text), np.uint32)
        _, source = self.normalise(text)
        widths = self.widths[ids]
        for i in np.flatnonzero(ids == self.model.unk_id()):
            widths[i] = len(pieces[i].replace(SPACE, " ").encode())
        ends = np.minimum(np.cumsum(widths), len(source) - 1)
        return ids, source[np.minimum(ends - widths, len(source) - 1)], source[ends]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, begins and ends of the pieces of all texts, and the number of pieces of each; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if self.by_word:
            whole = np.asarray(pc.match_substring_regex(texts, f"^ |  | $|{SPACE}"))
            flat, lengths = self.cache.texts(pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " "))
            ends = np.cumsum(self.widths[flat])
            first = np.concatenate([[0], ends])[np.cumsum(lengths) - lengths]
            ends = ends - np.repeat(first, lengths) - 1  # the space before the first word isn't in the text
            begins = np.maximum(ends - self.widths[flat], 0)
        else:
            whole, lengths = np.ones(len(texts), bool), np.zeros(len(texts), np.int64)
            flat, begins, ends = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
        if whole.any():
            edges = np.cumsum(lengths)[:-1]
            parts = list(zip(np.split(flat, edges), np.split(begins, edges), np.split(ends, edges)))
            for i in np.flatnonzero(whole).tolist():
                parts[i] = self._whole(texts[i].as_py())
            flat, begins, ends = (np.concatenate(x) for x in zip(*parts))
            lengths = np.array([len(p[0]) for p in parts], np.int64)
        return flat, begins, ends, lengths


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker."""
    return PieceEncoder(path)


def encode_spans(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``begins`` and ``ends`` (byte offsets in the UTF-8 text) of every whole text.

    Null and empty texts have no pieces. Bytes that a character spells out share the place where
    it begins if the character map changed it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, begins, ends, lengths = encoder(model_path).encode(part.column("text"))
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (ids, begins, ends)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], names=["doc_id", "ids", "begins", "ends"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, ids array<int>, begins array<int>, ends array<int>")


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document ``n_tokens``, SHA-256 of the ids joined by commas and of the text decoded from them, and ``covered_bytes``, the end of its last piece.

    The same encoding as ``encode_spans``, summed up where it is made: the ids never leave the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                model = encoder(model_path)
                ids, _, ends, lengths = model.encode(part.column("text"))
                edges = np.cumsum(lengths).tolist()
                rows = [ids[e - n:e].tolist() for e, n in zip(edges, lengths.tolist())]
                name = model.names.__getitem__
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lengths), pa.array([sha(",".join(map(name, r))) for r in rows]),
                     pa.array([sha(model.model.decode(r) if r else "") for r in rows]),
                     pa.array([int(ends[e - 1]) if n else 0 for e, n in zip(edges, lengths.tolist())], pa.int64())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, covered_bytes bigint")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
