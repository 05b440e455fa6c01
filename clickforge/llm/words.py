"""Per-word results reused across the texts of a task.

Tokenizers and character models treat the words of a text independently, and a corpus repeats
its words. ``WordCache`` splits whole Arrow batches at spaces, evaluates each distinct word
once and puts the values of every text together with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part stay near ``most_bytes``; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every row, one row after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class WordCache:
    """Values of words, each a run of ``dtype`` entries, evaluated by ``evaluate(words)``.

    ``evaluate`` returns the values of all given words in one flat array and the number of
    values of each. At most ``limit`` words are remembered, which bounds memory; later words
    are evaluated once per batch.
    """

    def __init__(self, evaluate: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 700_000,
                 dtype=np.uint32):
        self.evaluate, self.limit = evaluate, limit
        self.rows: dict[str, int] = {}
        self.flat, self.used = np.empty(1 << 16, dtype), 0
        self.lengths, self.starts, self.known = np.empty(1 << 14, np.int32), np.empty(1 << 14, np.int64), 0

    def _lookup(self, words: list[str]) -> np.ndarray:
        """Rows of the words; those of words beyond the limit hold until the next call."""
        get = self.rows.get
        rows = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        if not len(missing):
            return rows
        new = [words[i] for i in missing.tolist()]
        values, lengths = self.evaluate(new)
        used, known = self.used + len(values), self.known + len(new)
        if used > len(self.flat):
            self.flat = np.concatenate([self.flat[:self.used], np.empty(used - self.used + len(self.flat) // 4, self.flat.dtype)])
        if known > len(self.lengths):
            more = known - self.known + len(self.lengths) // 4
            self.lengths = np.concatenate([self.lengths[:self.known], np.empty(more, np.int32)])
            self.starts = np.concatenate([self.starts[:self.known], np.empty(more, np.int64)])
        rows[missing] = np.arange(self.known, known)
        self.flat[self.used:used] = values
        self.lengths[self.known:known] = lengths
        self.starts[self.known:known] = self.used + np.cumsum(lengths, dtype=np.int64) - lengths
        if keep := min(self.limit - self.known, len(new)):
            self.rows.update(zip(new[:keep], range(self.known, self.known + keep)))
            self.known += keep
            self.used = int(self.starts[self.known - 1] + self.lengths[self.known - 1])
        return rows

    def texts(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Values of all texts in one flat array, and the number of values of each text."""
        offsets = np.asarray(words.offsets, dtype=np.int64)
        coded = words.flatten().dictionary_encode()
        rows = self._lookup(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        per_word = self.lengths[rows].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(per_word)])
        flat = self.flat[ragged(self.starts[rows], per_word)]
        first = offsets - offsets[0]
        return flat, ends[first[1:]] - ends[first[:-1]]
