"""Fill-in-the-middle training texts by displacement scatter.

Each text is cut into a prefix, a middle and a suffix, which change places behind markers. A whole
Arrow batch is rearranged at once: the cuts give every segment a displacement, a difference array
and its cumulative sum give it to every byte, and one scatter writes all outputs. The way back
finds the markers, builds the displacements again and gathers the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Forms of an output, by the order of its segments.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
MARK = 3  # bytes of a marker


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on nothing but the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the borders between them; null counts as empty."""
    held = pc.fill_null(texts, "").cast(pa.large_binary())
    edges = np.frombuffer(held.buffers()[1], np.int64)[held.offset:held.offset + len(held) + 1]
    data = np.frombuffer(held.buffers()[2] or b"", np.uint8)
    return data[edges[0]:edges[-1]], edges - edges[0]


def _texts(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(edges, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).cast(pa.string())


def _displaced(size: int, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Where each of ``size`` bytes goes if the bytes from each start on move by as much; of equal starts the last counts."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts.ravel(), np.diff(moves.ravel(), prepend=0))
    return np.cumsum(steps)[:size] + np.arange(size)


def scatter(data: np.ndarray, edges: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and borders of the outputs. ``cuts`` has the two byte positions of each text where its middle begins and ends."""
    begin, end = edges[:-1], edges[1:]
    moved, turned = form != PLAIN, form == SUFFIX_FIRST
    out = np.concatenate([[0], np.cumsum(end - begin + 3 * MARK * moved)])
    first, last = cuts[:, 0] - begin, end - cuts[:, 1]
    places = np.stack([out[:-1] + MARK + turned * (last + MARK), out[:-1] + 3 * MARK + first + last,
                       out[:-1] + MARK + ~turned * (first + MARK)], axis=1)
    starts = np.stack([begin, cuts[:, 0], cuts[:, 1]], axis=1)
    moves = np.where(moved[:, None], places - starts, (out[:-1] - begin)[:, None])
    result = np.empty(out[-1], np.uint8)
    result[_displaced(len(data), starts, moves)] = data
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), places[moved].T):
        result[place[:, None] - MARK + np.arange(MARK)] = np.frombuffer(mark.encode(), np.uint8)
    return result, out


def gather(data: np.ndarray, edges: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and borders of the texts that ``scatter`` took, from nothing but its outputs and their forms."""
    moved, turned = form != PLAIN, (form == SUFFIX_FIRST)[form != PLAIN]
    found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], list(b"PSM"))) if len(data) > 2 else np.empty(0, int)
    text = np.searchsorted(edges, found, "right") - 1
    found = found[moved[text] & (found + MARK <= edges[text + 1])]
    marks = found.reshape(-1, 3) + MARK  # where the segments behind the markers begin
    sizes = np.diff(np.concatenate([marks, edges[1:][moved][:, None] + MARK], axis=1), axis=1) - MARK
    order = np.where(turned[:, None], [1, 2, 0], [0, 2, 1])  # prefix, middle, suffix
    marks, sizes = np.take_along_axis(marks, order, 1), np.take_along_axis(sizes, order, 1)
    out = np.concatenate([[0], np.cumsum(np.diff(edges) - 3 * MARK * moved)])
    starts = np.repeat(out[:-1, None], 3, axis=1)
    starts[moved] += np.cumsum(sizes, axis=1) - sizes
    moves = np.repeat((edges[:-1] - out[:-1])[:, None], 3, axis=1)
    moves[moved] = marks - starts[moved]
    return data[_displaced(out[-1], starts, moves)], out


def rearranged(docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each whole text.

    Both cuts are uniform over the places between code points. Texts that are empty or hold a
    marker stay ``plain``, as do those that the draw leaves out; their two counts are null. A null
    text counts as empty, a null id draws as an empty one, and rows that repeat an id are cut by
    the same draws.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                h = np.stack([np.asarray(part.column(f"h{i}")) for i in range(4)], axis=1)
                data, edges = _bytes(texts)
                points = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))  # first bytes of code points
                first = np.searchsorted(points, edges)
                n = np.diff(first)
                ends = np.sort(h[:, :2] % (n[:, None] + 1), axis=1)
                marked = np.asarray(pc.match_substring_regex(texts, "<[PSM]>").cast(pa.int8())) == 1
                plain = (n == 0) | marked | (h[:, 2] % 100 >= moved_percent)
                form = np.where(plain, PLAIN, np.where(h[:, 3] % 100 < suffix_first_percent, SUFFIX_FIRST, PREFIX_FIRST))
                output = _texts(*scatter(data, edges, points[first[:-1, None] + ends], form))
                counts = [pa.array(x, pa.int64(), mask=plain) for x in (ends[:, 0], ends[:, 1] - ends[:, 0])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()), *counts, output],
                                                 names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    drawn = [h.alias(f"h{i}") for i, h in enumerate(draws(F.col("doc_id"), seed))]
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"), *drawn)
            .mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"))


def restored(outputs: DataFrame) -> DataFrame:
    """Rows of ``rearranged`` with the column ``restored``: the text rebuilt from ``output`` and ``form``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "output"):
                form = np.array(part.column("form").to_pylist(), object)
                text = _texts(*gather(*_bytes(part.column("output")), form))
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=[*part.schema.names, "restored"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in outputs.schema.fields)
    return outputs.mapInArrow(run, f"{schema}, restored string")
