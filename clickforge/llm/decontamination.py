"""Benchmark passages in training documents, found by winnowing.

Of every window of neighbouring word runs only the one with the smallest hash is kept, in documents
and benchmark items alike. Two texts that share a passage of the guaranteed length therefore keep
the same run of it. Kept runs are joined by hash, and each hit is extended to both sides, which
confirms it word by word. Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.exact_dedup import LOWER, UPPER
from clickforge.llm.scratch import written

#: Everything but digits, lower-case letters and characters beyond ASCII divides words.
BORDER = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Words of a run.
RUN = 5
#: Benchmark runs that are sent to every task (about 200 bytes each); more are joined by a shuffle.
BROADCAST_RUNS = 200_000
#: Keys that stand for the documents themselves in the join, so that rows without hits stay and share no single key.
OWN_KEYS = 1024


def word_hashes(text: Column) -> Column:
    """XXH64 of each word, with A to Z lower-cased; null has no words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.transform(F.split(lower, BORDER), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))  # a border at either end leaves an empty word


def _winnowed(texts: DataFrame, run: int, window: int, out: str) -> DataFrame:
    """Add to ``texts`` (with ``words``) the kept runs of ``run`` words: of each ``window`` neighbours the smallest.

    The upper half of a kept number is a hash of the run, the lower half is its position.
    """
    h, order = F.col("words"), F.col("_order")

    def packed(_: Column, i: Column) -> Column:
        return F.shiftleft(F.shiftright(F.xxhash64(*[F.get(h, i + k) for k in range(run)]), 32), 32).bitwiseOR(i.cast("long"))

    def begins(values: Column, length: int) -> Column:
        """The elements that ``length`` neighbours begin with."""
        return F.slice(values, 1, F.greatest(F.size(values) - (length - 1), F.lit(0)))

    texts = texts.withColumn("_order", F.transform(begins(h, run), packed))
    least = F.transform(begins(order, window), lambda x, i: F.least(x, *[F.get(order, i + k) for k in range(1, window)])) if window > 1 else order
    return texts.withColumn(out, F.array_distinct(least)).drop("_order")


def _hash_and_place(kept: str) -> list[Column]:
    return [F.shiftright(kept, 32).cast("int").alias("run"), F.shiftright(F.shiftleft(kept, 32), 32).cast("int").alias("at")]


def _agreeing(steps: range) -> Column:
    """How many words in a row are the same in the document and the item, walking ``steps`` from the run's first word."""
    same = F.transform(F.array(*map(F.lit, steps)), lambda i: F.get("words", F.col("place") + i).eqNullSafe(F.get("item_words", F.col("item_place") + i))
                       & F.get("words", F.col("place") + i).isNotNull())
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def _covered(spans: Column) -> Column:
    """Words inside any of the spans (structs of ``first`` and ``end``)."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.struct(
        (done["total"] + F.greatest(s["end"] - F.greatest(s["first"], done["reach"]), F.lit(0))).alias("total"),
        F.greatest(done["reach"], s["end"]).alias("reach")), lambda done: done["total"])


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, broadcast_runs: int = BROADCAST_RUNS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` (sorted ids as strings) of each row of ``docs``.

    A word is hit if it lies in a passage of ``window`` words that an item of ``items`` (``item_id``,
    ``text``) has too; an item with fewer words counts as one passage. Null texts have no words.
    Rows that repeat an id are judged each for itself. An item without an id marks words but isn't listed.
    """
    tests = written(items.select(F.col("item_id").cast("string").alias("item"), word_hashes(F.col("text")).alias("words"))
                    .where(F.size("words") > 0).withColumn("need", F.least(F.size("words"), F.lit(window))), "benchmark-words")
    needs = sorted(r["need"] for r in tests.select("need").distinct().collect())  # at most ``window`` numbers
    # Runs of RUN words serve all passages of at least that length; each shorter length takes a run of its own.
    plans = [(n, 1, [n]) for n in needs if n < RUN]
    if long := [n for n in needs if n >= RUN]:
        plans.append((RUN, long[0] - RUN + 1, long))
    rows = docs.select("doc_id", word_hashes(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("row"))
    runs, known = [F.array(F.shiftleft(F.pmod("row", F.lit(OWN_KEYS)), 32).bitwiseOR(F.lit(0xFFFFFFFF)))], []  # at place -1
    for i, (run, spread, lengths) in enumerate(plans):
        rows = _winnowed(rows, run, spread, f"_kept{i}")
        runs.append(F.col(f"_kept{i}"))
        own = _winnowed(tests.where(F.col("need").isin(lengths)), run, spread, "_kept").select("item", "need", "words", F.explode("_kept").alias("_kept"))
        known.append(own.select("item", "need", "words", F.lit(run).alias("length"), *_hash_and_place("_kept")))
    rows = rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "words", F.explode(F.concat(*runs)).alias("_kept"))
    rows = rows.select("row", "doc_id", "n_words", "words", *_hash_and_place("_kept"))
    if not known:
        return rows.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    def surrounded(of: DataFrame) -> DataFrame:
        """Only the words that a passage through the run can hold."""
        return of.withColumns({"words": F.slice("words", F.greatest(F.col("at") - window, F.lit(0)) + 1, 2 * window), "place": F.least("at", F.lit(window))})

    # Items that share a run and what surrounds it are one row.
    known = written(surrounded(reduce(DataFrame.unionByName, known))
                    .groupBy("run", "length", "need", F.col("words").alias("item_words"), F.col("place").alias("item_place"))
                    .agg(F.collect_set("item").alias("items")), "benchmark-runs")
    how = "broadcast" if known.count() <= broadcast_runs else "merge"
    own = docs.sparkSession.range(OWN_KEYS).select(F.col("id").cast("int").alias("run"), F.lit(0).alias("length"), F.lit(0).alias("need"))
    known = known.unionByName(own, allowMissingColumns=True)
    met = surrounded(rows).join(known.hint(how), "run")
    met = met.withColumns({"left": _agreeing(range(-1, -window, -1)), "right": _agreeing(range(window))})
    # Not a filter: Spark would move it into the join, where it runs for every run of every document.
    hit = F.expr("at >= 0 AND need > 0 AND right >= length AND left + right >= need")
    span = F.struct((F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("end"))
    return (met.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.collect_set(F.when(hit, span)).alias("spans"),
                                   F.collect_set(F.when(hit, F.col("items"))).alias("lists"))
            .select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("lists"))).alias("items")))
