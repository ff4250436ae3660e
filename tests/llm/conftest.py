import random

import pytest

from tests.conftest import scratch, spark


def invented_texts(seed: int, count: int, words: int = 60, vocabulary: int = 400) -> list[str]:
    """Made-up texts of random syllables for the tests."""
    rng = random.Random(seed)
    pool = ["".join(rng.choice(["an", "be", "tiö", "ou", "ré", "st"]) for _ in range(rng.randint(1, 4)))
            for _ in range(vocabulary)]
    return [" ".join(rng.choice(pool) for _ in range(rng.randint(1, 2 * words))) for _ in range(count)]


@pytest.fixture()
def odd_documents(spark):
    """Made-up rows with nulls, empty texts, a long text, repeated rows and columns named like results."""
    texts = [None, "", "   \n\t", "One", "one TWO three", *invented_texts(3, 30), " ".join(invented_texts(4, 60)),
             "a\x00b  é  x\r\ny"]
    rows = [(i, t, "x", 7, "r") for i, t in enumerate(texts)] + [(None, "one two", "x", None, "r")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, row string")
