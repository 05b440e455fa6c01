"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled documents: one of ordinary words, one that
also has the words peculiar to toxic documents. A window of text that compresses shorter with
the second has something in common with toxic text. Windows are single words and their beginnings,
so each distinct word is compressed once per task, whatever the corpus repeats. What counts for a document is the
stretch of ``STRETCH`` words where the peculiar ones weigh most, so its length doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.sampling import stratified_sample
from clickforge.llm.scratch import written
from clickforge.llm.words import WordCache, slices

#: Labelled rows of each label that the model is fitted on, as a bound in expectation.
ROWS_PER_LABEL = 4000
#: Lengths of the word beginnings whose use is compared (beside whole words), and the least evidence for a peculiar one.
STEMS, LEAST_EVIDENCE = (4, 7), 16.0
#: Consecutive words with letters whose weights are added.
STRETCH = 100
#: Words that the toxic part and the ordinary part of the dictionaries hold at most.
TOXIC_WORDS, ORDINARY_WORDS = 1000, 1500
#: Ordinary words that the least gain is calibrated on, and what taking one for toxic costs beside missing a toxic one.
CALIBRATED_WORDS, FALSE_HIT_COST = 20_000, 200
#: Edges of the bins of the weight of a document's densest stretch, for calibration.
BINS = np.array([0, 1, 2, 3, 5, 9, 17, 33])


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    #: Bytes a letter that the toxic dictionary must save on a window.
    least_gain: float = 0.2
    #: How many times more usual each peculiar beginning is in toxic texts, as a power of two.
    weights: dict[str, int] = field(default_factory=dict)
    rates: list[float] = field(default_factory=lambda: [0.0] * len(BINS))

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "_saved"}  # compressors stay in their process

    def hits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each word that the toxic dictionary compresses enough shorter, else 0; words without letters have no value."""
        real = np.fromiter((any(map(str.isalpha, w)) for w in words), bool, len(words))
        found = (self.gains(words) >= self.least_gain).astype(np.int32)
        for i in np.flatnonzero(found):
            found[i] = max(self.weights.get(b, 1) for b in _beginnings(_letters(words[i])))
        return found[real], real.astype(np.int64)

    def gains(self, words: list[str]) -> np.ndarray:
        """Bytes a letter that the toxic dictionary saves on each word or on the beginning of it where it saves most."""
        if not self.toxic:
            return np.zeros(len(words))
        if not hasattr(self, "_saved"):
            self._saved = lru_cache(1 << 18)(self._comparison())
        found = np.zeros(len(words))
        for i, word in enumerate(words):
            letters = _letters(word)
            if len(letters) >= STEMS[0]:
                found[i] = max(map(self._saved, _beginnings(letters)))
        return found

    def _comparison(self) -> Callable[[str], float]:
        import zstandard

        def compressor(content: bytes):
            params = zstandard.ZstdCompressionParameters.from_level(
                5, dict_size=len(content), source_size=64, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False)
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(dict_data=raw, compression_params=params).compress

        plain, toxic = compressor(self.ordinary), compressor(self.toxic + self.ordinary)

        def saved(letters: str) -> float:
            window = _content([letters] * 3)
            return (len(plain(window)) - len(toxic(window))) / len(letters)

        return saved

    def score(self, hits: np.ndarray) -> np.ndarray:
        """Calibrated share of toxic documents among those whose densest stretch weighs as much; more never scores lower."""
        at = np.searchsorted(BINS, hits, "right") - 1
        rates = np.array(self.rates)
        above = np.append(rates[1:], 1.0)
        return rates[at] + (above[at] - rates[at]) * (1 - 1 / (1 + hits - BINS[at])) * 0.1


def _densest(flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The largest sum of ``STRETCH`` consecutive values of each text; ``flat`` has the texts' values one after the other."""
    total, ends = np.concatenate([[0], np.cumsum(flat, dtype=np.int64)]), np.cumsum(lengths)
    at = np.flatnonzero(flat)
    text = np.searchsorted(ends, at, "right")
    most = np.zeros(len(lengths), np.int64)
    np.maximum.at(most, text, total[np.minimum(at + STRETCH, ends[text])] - total[at])
    return most


def _scored(texts: pa.Array, cache: WordCache, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each text's densest stretch, and its score."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    hits = _densest(*cache.texts(pc.split_pattern(texts, " ")))
    return hits, model.score(hits)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, for filters that keep a row's other columns out of Python."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(model.hits, dtype=np.int32)
        for batch in batches:
            found = [_scored(part.column(0), cache, model)[1] for part in slices(pa.record_batch([batch], ["text"]), "text")]
            yield pa.array(np.concatenate([np.empty(0), *found]), pa.float64())

    return score(text.cast("string"))


def _hits(docs: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    """``keep``, ``hits`` (the weight of the densest stretch of each whole text) and ``score``."""
    kind = docs.schema[keep].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(model.hits, dtype=np.int32)
        for batch in batches:
            for part in slices(batch, "text"):
                found = map(pa.array, _scored(part.column("text"), cache, model))
                yield pa.RecordBatch.from_arrays([part.column(keep), *found], names=[keep, "hits", "score"])

    return docs.select(keep, F.col("text").cast("string").alias("text")).mapInArrow(run, f"`{keep}` {kind}, hits bigint, score double")


def _with_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the different words of each text, these with their beginnings, and a key that near-copies mostly share.

    The key holds the two long words with the smallest hashes. One text of each key is enough: the
    words of a text that was copied often would otherwise pass for peculiar ones.
    """
    from xxhash import xxh64_intdigest

    for frame in frames:
        words = [{w for w in map(_letters, (text or "").split()) if len(w) >= STEMS[0]} for text in frame["text"]]
        stems = [set().union(*map(_beginnings, own)) for own in words]
        near = [" ".join(sorted((w for w in own if len(w) >= 8), key=xxh64_intdigest)[:2]) or text for own, text in zip(words, frame["text"])]
        yield frame.assign(words=list(map(sorted, words)), stems=list(map(sorted, stems)), near=near)


def _beginnings(word: str) -> set[str]:
    """The word and its beginnings of the compared lengths."""
    return {word, *(word[:k] for k in range(STEMS[0], STEMS[1] + 1))}


def _content(words: list[str]) -> bytes:
    """Words as dictionaries and windows hold them: the capital keeps a beginning from matching inside another word."""
    return (" " + " ".join(map(str.capitalize, words)) + " ").encode() if words else b""


def _letters(word: str) -> str:
    return "".join(filter(str.isalpha, word)).lower()


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit on ``docs`` whose id has a non-null ``toxic`` label; without toxic rows every score is low.

    The sample of labelled ids is bounded by ``rows_per_label``; of these rows whole texts are read.
    """
    chosen = stratified_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id", F.col("toxic"), rows_per_label)
    chosen = F.broadcast(chosen.dropDuplicates(["doc_id"]))  # at most rows_per_label ids of either label
    sample = written(docs.select("text", "doc_id").join(chosen, "doc_id").select("toxic", F.col("text").cast("string").alias("text"))
                     .mapInPandas(_with_words, "toxic int, text string, words array<string>, stems array<string>, near string")
                     .dropDuplicates(["toxic", "near"]), "labelled")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    common = [r["word"] for r in sample.where("toxic = 0").select(F.explode("words").alias("word")).groupBy("word").count()
              .orderBy(F.desc("count"), "word").limit(ORDINARY_WORDS).collect()]
    if not bad or not good:
        return ToxicityModel(b"", b"")
    stems = (sample.select("toxic", F.explode("stems").alias("stem")).groupBy("stem")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
             .where(F.col("bad") / bad > F.col("good") / good)
             .withColumn("evidence", _evidence(F.col("bad"), bad, F.col("good"), good)).where(F.col("evidence") > LEAST_EVIDENCE)
             .orderBy(F.desc("evidence"), "stem").limit(TOXIC_WORDS).collect())
    evidence = {r["stem"]: r["evidence"] for r in stems}
    weights = {r["stem"]: max(1, round(np.log2((r["bad"] + 0.5) / bad / (r["good"] + 0.5) * good))) for r in stems}
    stems = [s for s in evidence if not any(evidence.get(s[:k], 0) >= evidence[s] for k in range(STEMS[0], len(s)))]
    spread = sample.where("toxic = 1").select(F.explode("words").alias("word"))
    begins = F.col("word").isin([s for s in stems if len(s) > STEMS[1]])
    for k in range(STEMS[0], STEMS[1] + 1):
        begins = begins | F.substring("word", 1, k).isin([s for s in stems if len(s) == k])
    users = {r["word"]: r["count"] for r in spread.where(begins).groupBy("word").count().orderBy(F.desc("count"), "word").limit(TOXIC_WORDS).collect()}
    model = ToxicityModel(_content([w for w in reversed(common) if not w.startswith(tuple(stems))]), _content(stems[::-1]), weights=weights)
    others = [r["word"] for r in sample.where("toxic = 0").select(F.explode("words").alias("word")).where(~begins).distinct()
              .orderBy(F.xxhash64("word")).limit(CALIBRATED_WORDS).collect()]
    if users and others:
        gained, plain = model.gains(list(users)), model.gains(others)
        model.least_gain = max(np.arange(0.1, 1, 0.05).tolist(), key=lambda g: (gained >= g).mean() - FALSE_HIT_COST * (plain >= g).mean())
    bins = F.coalesce(*[F.when(F.col("hits") >= int(b), i) for i, b in reversed(list(enumerate(BINS)))])
    counts = np.zeros((len(BINS), 2))
    scored = _hits(sample.select("toxic", "text"), model, "toxic")
    weight = labels.where("toxic IS NOT NULL").groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()
    weight = {r["toxic"]: r["count"] / max(totals.get(r["toxic"], 0), 1) for r in weight}
    for r in scored.groupBy("toxic", bins.alias("bin")).count().collect():
        counts[r["bin"], r["toxic"]] += r["count"] * weight[r["toxic"]]
    prior = counts[:, 1].sum() / counts.sum()
    rates, seen = (counts[:, 1] + prior / 2) / (counts.sum(1) + 0.5), counts.sum(1) > 0
    for i in range(len(BINS) - 2, 0, -1):  # a bin without rows takes the rate of the one above, if that has any
        if not seen[i] and seen[i + 1]:
            rates[i], seen[i] = rates[i + 1], True
    model.rates = np.maximum.accumulate(np.where(seen, rates, 0)).tolist()
    return model


def _evidence(bad: Column, all_bad: int, good: Column, all_good: int) -> Column:
    """Twice the log-likelihood ratio of separate rates against a common one."""
    def fit(k: Column, n: int, p: Column) -> Column:
        return F.when(k > 0, k * F.log(p)).otherwise(0.0) + F.when(k < n, (n - k) * F.log1p(-p)).otherwise(0.0)

    both = (bad + good) / (all_bad + all_good)
    return 2 * (fit(bad, all_bad, bad / all_bad) + fit(good, all_good, good / all_good) - fit(bad, all_bad, both) - fit(good, all_good, both))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row; null and empty texts score as texts without peculiar words."""
    return _hits(docs, model, "doc_id").select("doc_id", "score")
