import random
import re

import pytest

from clickforge.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    found = []
    for doc_id, text in docs:
        own, hit, met = words(text), set(), set()
        for item_id, item in items:
            test = words(item)
            size = min(len(test), 10)
            windows = {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    met |= {str(item_id)} - {"None"}
        found.append((doc_id, len(own), len(hit), sorted(met)))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def cases():
    """Made-up documents that share passages of many lengths with made-up benchmark items, some of a few words only."""
    rng = random.Random(3)
    vocabulary = ["aa", "b1", "Cc", "über", "日本", "d", "e", "f"] + [f"w{i}" for i in range(60)]
    talk = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    tests = [talk(n) for n in (3, 7, 9, 10, 11, 25, 40, 60)] + [["a"] * 14, ["x", "y"]]
    tests += [tests[5], tests[5][:20] + talk(9)]
    items = [(i, " ".join(t)) for i, t in enumerate(tests)] + [(None, "of no id " + " ".join(talk(12))), (90, None), (91, " . "), (92, "")]
    docs = [(1, None), (2, ""), (3, "a " * 9), (4, "A, " * 30), (4, "x;y"), (None, items[5][1]), (5, items[-4][1])]
    for i in range(300):
        parts = []
        for _ in range(rng.randint(1, 4)):
            test = rng.choice(tests)
            at = rng.randrange(len(test))
            parts += talk(rng.randint(0, 15)) + test[at:at + rng.randint(1, 30)]
        docs.append((10 + i, rng.choice([" ", ", ", "\n"]).join(parts).title()))
    docs.append((900, " ".join(talk(30_000) + tests[7])))
    return docs, items


@pytest.mark.parametrize("kept, broadcast", [(lambda i: True, 10 ** 6), (lambda i: True, 0), (lambda i: len(words(i[1])) >= 10, 10 ** 6)])
def test_equals_brute_force(spark, cases, kept, broadcast):
    docs, items = cases[0], [i for i in cases[1] if kept(i)]
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS words", "2 AS row", "3 AS runs"),
                          spark.createDataFrame(items, "item_id long, text string"), broadcast_runs=broadcast)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(docs, items)


def test_without_items_or_documents(spark, cases):
    docs = spark.createDataFrame(cases[0], "doc_id long, text string")
    items = spark.createDataFrame(cases[1], "item_id long, text string")
    assert contamination(docs, items.where("false")).where("n_hit = 0 AND size(items) = 0").count() == len(cases[0])
    assert contamination(docs.where("false"), items).count() == 0
