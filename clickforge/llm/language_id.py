"""Language identification with a Kneser-Ney character model per language.

Each model gives the probability of a letter after up to four others of its word, interpolated
over all shorter contexts. Its n-grams are 64-bit hashes in sorted arrays, found by binary
search. A text gets the language whose model needs the fewest nats per letter; texts that no
model predicts about as well as its own language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.sampling import stratified_sample
from clickforge.llm.scratch import written
from clickforge.llm.words import WordCache, slices

#: Documents of each language that its model is fitted on, as a bound in expectation.
ROWS_PER_LANGUAGE = 400
ORDER, DISCOUNT = 5, 0.75
#: Codes of a word's border, the size of the alphabet behind the shortest context, and the hash base.
START, END, ALPHABET, BASE = 2, 3, 2000.0, np.uint64(0x9E3779B97F4A7C15)


def _ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the 0- to ``ORDER``-grams that end at each letter or word end (a row for each length), its word, and its first letters' mask."""
    text = "".join("\x02" * (ORDER - 1) + w + "\x03" for w in words)
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    single = (code + np.uint64(1)) * BASE
    single ^= single >> np.uint64(29)
    rows = [np.zeros(len(code), np.uint64)]
    for _ in range(ORDER):
        before = np.concatenate([np.zeros(1, np.uint64), rows[-1][:-1]])
        rows.append(before * BASE + single)
    lengths = np.array([len(w) + ORDER for w in words])
    word = np.repeat(np.arange(len(words)), lengths)
    return np.stack(rows), word, code != START


@dataclass
class CharacterModel:
    """For each length n: sorted n-gram hashes with their discounted shares, and context hashes with the share left to shorter contexts."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, words: list[str], counts: np.ndarray) -> CharacterModel:
        rows, word, real = _ngrams(words)
        grams, contexts = [], []
        weight = counts[word].astype(float)
        for n in range(ORDER, 0, -1):
            ctx = np.concatenate([np.zeros(1, np.uint64), rows[n - 1][:-1]])[real]
            keys, first, which = np.unique(rows[n][real], return_index=True, return_inverse=True)
            if n == ORDER:
                seen = np.bincount(which, weight[real])
            else:  # how many different letters stand before it
                longer, at = np.unique(rows[n + 1][real], return_index=True)
                seen = np.bincount(which[at], minlength=len(keys)).astype(float)
            heads, head_of = np.unique(ctx[first], return_inverse=True)
            total = np.bincount(head_of, seen)
            grams.insert(0, (keys, (np.maximum(seen - DISCOUNT, 0) / total[head_of])))
            contexts.insert(0, (heads, DISCOUNT * np.bincount(head_of) / total))
        return cls(grams, contexts)

    def nats(self, rows: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Negative log-probability of each letter."""
        def find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
            at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
            return np.where(table[0][at] == keys, table[1][at], missing)

        p = np.full(int(real.sum()), 1 / ALPHABET)
        for n in range(1, ORDER + 1):
            ctx = np.concatenate([np.zeros(1, np.uint64), rows[n - 1][:-1]])[real]
            p = find(self.grams[n - 1], rows[n][real], 0.0) + find(self.contexts[n - 1], ctx, 1.0) * p
        return -np.log(p)


@dataclass
class LanguageModel:
    languages: list[str]
    models: list[CharacterModel]
    #: Most nats per letter that a language's own texts take, and their spread per letter.
    most: np.ndarray | None = None
    spread: float = 2.0

    def costs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats of each word in each language, then its letters with the word end (0 for words without letters)."""
        width = len(self.languages) + 1
        bare = ["".join(filter(str.isalpha, w)).lower() for w in words]
        out = np.zeros((len(words), width), np.float32)
        some = [i for i, w in enumerate(bare) if w]
        for at in range(0, len(some), 50_000):
            part = some[at:at + 50_000]
            rows, word, real = _ngrams([bare[i] for i in part])
            for k, model in enumerate(self.models):
                out[part, k] = np.bincount(word[real], model.nats(rows, real), len(part))
            out[part, -1] = np.bincount(word[real], minlength=len(part))
        return out.ravel(), np.full(len(words), width)


#: Bytes of text that are held as words at once.
SLICE = 2 << 20


def _word_costs(model: LanguageModel) -> WordCache:
    return WordCache(model.costs, limit=400_000, dtype=np.float32)


def _judged(texts: pa.Array, cache: WordCache, model: LanguageModel) -> list[pa.Array]:
    """Predicted language, score, nats per letter and acceptance of each whole text."""
    width, names = len(model.languages) + 1, np.array([*model.languages, "und"], object)
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    flat, lengths = cache.texts(pc.split_pattern(texts, " "))
    total = np.concatenate([np.zeros((1, width)), np.cumsum(flat.reshape(-1, width), axis=0, dtype=float)])
    ends = np.cumsum(lengths // width)
    sums = total[ends] - total[ends - lengths // width]
    letters = np.round(sums[:, -1])
    found = letters > 0
    each = sums[:, :-1] / np.maximum(letters, 1)[:, None]
    best = each.argmin(1) if width > 1 else np.zeros(len(each), int)
    low = each.min(1, initial=np.inf)
    # how sure 20 letters of the text would be
    score = 1 / np.exp(-20 * (each - low[:, None])).sum(1) if width > 1 else np.zeros(len(each))
    best = np.where(found, best, len(names) - 1)
    accepted = found.copy()
    if model.most is not None and width > 1:
        accepted &= low <= model.most[np.minimum(best, width - 2)] + 4 * model.spread / np.sqrt(np.maximum(letters, 1))
    return [pa.array(names[best], pa.string()), pa.array(np.where(found, score, 0.0)), pa.array(np.where(found, low, 0.0)), pa.array(accepted)]


def is_known_language(text: Column, model: LanguageModel) -> Column:
    """Whether a text column is accepted, for filters that keep a row's other columns out of Python."""
    @F.arrow_udf("boolean")
    def accepted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _word_costs(model)
        for batch in batches:
            found = [_judged(part.column(0), cache, model)[3] for part in slices(pa.record_batch([batch], ["text"]), "text", SLICE)]
            yield pa.concat_arrays([pa.array([], pa.bool_()), *found])

    return accepted(text.cast("string"))


def _text_costs(docs: DataFrame, model: LanguageModel, keep: str) -> DataFrame:
    """``keep``, ``lang_pred``, ``score``, ``nats`` (per letter) and ``accepted`` of each whole text."""
    kind = docs.schema[keep].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_costs(model)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                yield pa.RecordBatch.from_arrays([part.column(keep), *_judged(part.column("text"), cache, model)],
                                                 names=[keep, "lang_pred", "score", "nats", "accepted"])

    return (docs.select(keep, F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"`{keep}` {kind}, lang_pred string, score double, nats double, accepted boolean"))


def fit_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model for each non-null ``lang`` of ``docs`` on a bounded sample of whole texts.

    A fifth of the sample calibrates the rejection. Without labelled texts no language is known
    and every text is ``und``.
    """
    sample = written(stratified_sample(docs.select("doc_id", "text", "lang").where("text IS NOT NULL"), "doc_id", F.col("lang"), rows_per_language)
                     .withColumn("check", F.pmod(F.xxhash64("doc_id", F.lit("check")), F.lit(5)) == 0), "languages")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    counts = sample.where("NOT check").select("lang", words.alias("word")).groupBy("lang", "word").count().toPandas()
    languages = sorted(counts["lang"].unique())
    by = dict(iter(counts.groupby("lang")))
    model = LanguageModel(languages, [CharacterModel.fit(by[x]["word"].tolist(), by[x]["count"].to_numpy()) for x in languages])
    checked = (_text_costs(sample.where("check"), model, "lang").where("lang = lang_pred").groupBy("lang")
               .agg(F.avg("nats").alias("mean"), F.stddev_pop("nats").alias("dev")).collect())
    most = {r["lang"]: r["mean"] + max(1.0, 8 * r["dev"]) for r in checked}
    model.most = np.array([most.get(x, np.inf) for x in languages])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``nats`` per letter and ``accepted`` of every row.

    Null texts and those without a letter are ``und`` with score 0 and not accepted. A tie goes to
    the first language by name.
    """
    return _text_costs(docs, model, "doc_id")
