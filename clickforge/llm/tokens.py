"""Token ids of whole texts with the tokenizers library, encoding each distinct word once per task."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickforge.llm.words import WordCache

#: White space before a space or line end, or the mark that splits words: such texts are encoded whole.
UNSPLIT = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}][ \n]|\x01"

#: A plain word: Latin letters and at most a line end before and a sign after them. Every pre-tokenizer keeps the
#: letters together and the sign apart, so the model can be asked for them directly.
LETTERS = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100)) if chr(c) not in "×÷"]
PLAIN = re.compile(f"(\\n?)( ?[{''.join(LETTERS)}]+)([.,]?)")


class TextTokenizer:
    """Encodes Arrow string arrays exactly as ``Tokenizer.encode_batch(texts, add_special_tokens=False)``.

    As there, the string of a special token in a text gives that token. Byte-level vocabularies split a text before any single space or line end; those with
    ``drops_space`` also ignore white space, so all spaces are borders. Null counts as empty.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.drops_space = not len(self.model.encode(" \n ", add_special_tokens=False).ids)
        normalize = self.model.normalizer.normalize_str if self.model.normalizer else str
        self.letters = str.maketrans({c: "".join(x for x, _ in self.model.pre_tokenizer.pre_tokenize_str(normalize(c)))
                                      for c in [" ", *LETTERS]})
        self.signs = {c: self.model.encode(c, add_special_tokens=False).ids for c in ("", "\n", ".", ",")}
        self.cache = WordCache(self._words)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words; plain ones skip the costly set-up of a whole encoding."""
        tokenize, letters, signs, plain = self.model.model.tokenize, self.letters, self.signs, PLAIN.fullmatch
        rows: list = [None] * len(words)
        rest, space = [], self.letters[32]
        for i, word in enumerate(words):
            if found := plain(word):
                letter = found[2]
                if not letter.isascii():
                    letter = letter.translate(letters)
                elif self.drops_space:
                    letter = letter.lower()
                elif letter[0] == " ":
                    letter = space + letter[1:]
                ids = [t.id for t in tokenize(letter)]
                rows[i] = signs[found[1]] + ids + signs[found[3]] if found[1] or found[3] else ids
            else:
                rest.append(i)
        flat, lengths = self._encode([words[i] for i in rest])
        for i, ids in zip(rest, np.split(flat, np.cumsum(lengths)[:-1])):
            rows[i] = ids.tolist()
        return np.fromiter(chain.from_iterable(rows), np.uint32), np.fromiter(map(len, rows), np.int64, len(rows))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, lengths = [], []
        for i in range(0, len(texts), 4096):
            ids = [e.ids for e in self.model.encode_batch_fast(texts[i:i + 4096], add_special_tokens=False)]
            lengths += map(len, ids)
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        return np.concatenate(flat) if flat else np.empty(0, np.uint32), np.array(lengths, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one flat array, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        if self.drops_space:
            return self.cache.texts(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
        whole = np.asarray(pc.match_substring_regex(texts, UNSPLIT))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x01 "), "\n", "\x01\n")
        flat, lengths = self.cache.texts(pc.split_pattern(pc.if_else(pa.array(whole), "", marked), "\x01"))
        if not whole.any():
            return flat, lengths
        more, own = self._encode(texts.filter(pa.array(whole)).to_pylist())
        parts = np.split(flat, np.cumsum(lengths)[:-1])
        for i, ids in zip(np.flatnonzero(whole).tolist(), np.split(more, np.cumsum(own)[:-1])):
            parts[i] = ids
        return np.concatenate(parts), np.array([len(x) for x in parts], np.int64)


@lru_cache(maxsize=1)
def tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of this Python worker; tasks that follow each other share its words."""
    return TextTokenizer(path)


def with_end(flat: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text."""
    return np.insert(flat, np.cumsum(lengths), end_id), lengths + 1
