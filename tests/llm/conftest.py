import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Odd documents, invented for the tests: null, empty, white space, repeated rows, a very long text, other scripts."""
    long_text = " ".join(f"word{i % 977} and" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, "  two  spaces \n\n end "), (4, "Same Text here, twice."), (5, "same text HERE, twice."),
            (5, "same text HERE, twice."), (6, long_text), (7, "<|endoftext|> is ordinary text"), (8, "Äpfel, É, 日本 and ﬁ\ttabs\x1cend"),
            (9, "a▁b"), (10, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS digest", "1 AS part", "2 AS row", "3 AS length")
