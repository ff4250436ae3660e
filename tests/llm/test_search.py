import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlens.llm.search import best_documents
from tests.llm.conftest import invented_texts


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(documents, items, k):
    """Every query scored against every document."""
    counts = [(d, Counter(terms_of(t))) for d, t in documents]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 10 + 90 * c.total() * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms_of(text)) if c[t])
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item, i, d, -score) for i, (score, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("query_bytes", [1 << 20, 700])
def test_rankings_equal_scoring_everything(spark, odd_documents, query_bytes):
    texts = invented_texts(8, 300, words=25, vocabulary=80)
    rows = [(100 + i, t, "x", 1, "r") for i, t in enumerate([*texts, *texts[:40], *[texts[7]] * 60])]
    documents = odd_documents.union(spark.createDataFrame(rows, odd_documents.schema))
    items = [(str(i), t) for i, t in enumerate([*texts[::25], *invented_texts(9, 12, words=8, vocabulary=80), None, "", "!?", "nowhere found"])]
    got = best_documents(documents, spark.createDataFrame(items, "item_id string, text string"), query_bytes=query_bytes)
    want = expected([(r.doc_id, r.text) for r in documents.collect()], items, 10)
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_empty_tables(spark, odd_documents):
    queries = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert best_documents(odd_documents.where(F.lit(False)), queries).count() == 0
    assert best_documents(odd_documents, queries.where(F.lit(False))).count() == 0
