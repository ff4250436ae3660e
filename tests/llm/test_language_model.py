import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm.language_model import pack, score_texts, unpack
from tests.llm.conftest import invented_texts


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


class Plain:
    """The same model, looked up word by word in dictionaries."""

    def __init__(self, texts, order, prior):
        self.order, self.prior, self.counts = order, prior, Counter()
        for text in texts:
            t = tokens_of(text)
            self.counts.update(tuple(t[i:i + k]) for k in range(1, order + 1) for i in range(len(t) - k + 1))
        self.tokens = sum(c for g, c in self.counts.items() if len(g) == 1)
        self.distinct = sum(len(g) == 1 for g in self.counts)

    def chance(self, context, word):
        if not context:
            return (self.counts[(word,)] + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        shorter = self.chance(context[1:], word)
        return (self.counts[(*context, word)] + self.prior * shorter) / (self.counts[context] + self.prior)

    def score(self, text):
        t = tokens_of(text)
        return sum(math.log10(self.chance(tuple(t[max(0, i - self.order + 1):i]), w)) for i, w in enumerate(t))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_plain_counting(spark, odd_documents, order):
    texts = invented_texts(5, 120, vocabulary=30)
    more = spark.createDataFrame([(100 + i, t, "x", 1, "r") for i, t in enumerate(texts)], odd_documents.schema)
    documents = odd_documents.union(more)
    trained = F.col("doc_id") % 3 != 1
    learnt = [r.text for r in documents.where(trained).collect()]
    plain = Plain(learnt, order, 4.0)
    scores = score_texts(documents, trained, documents.columns, order=order, prior=4.0, chunk_bytes=3000)
    rows = scores.rows.collect()
    assert (scores.train_tokens, scores.distinct_tokens) == (plain.tokens, plain.distinct)
    assert len(rows) == documents.count()
    for row in rows:
        t = tokens_of(row.row.text)
        assert (row.n_tokens, row.n_known) == (len(t), sum(plain.counts[(w,)] > 0 for w in t))
        assert row.base_score == pytest.approx(sum(math.log10(plain.chance((), w)) for w in t))
        assert row.score == pytest.approx(plain.score(row.row.text)), row.row.doc_id


def test_probabilities_of_all_next_words_add_up():
    plain = Plain(invented_texts(6, 20, vocabulary=10), 3, 4.0)
    words = [g[0] for g in plain.counts if len(g) == 1]
    context = next(g for g in plain.counts if len(g) == 2 and g[1] is not None)
    assert sum(plain.chance(context, w) for w in words) + plain.chance(context, "never seen") == pytest.approx(1)


def test_held_out_texts_of_the_same_kind_are_more_likely_than_by_single_words(spark):
    rows = [(i, f"the {a} sat on the {b} and then the {a} left") for i, (a, b) in enumerate(
        (f"animal{i % 7}", f"thing{i % 5}") for i in range(200))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(documents, F.col("doc_id") >= 40, ["doc_id"]).rows.where("row.doc_id < 40").collect()
    assert all(r.score > r.base_score + 3 for r in got)


def test_empty_tables_and_nothing_to_learn_from(spark, odd_documents):
    assert score_texts(odd_documents.where(F.lit(False)), F.lit(True), ["doc_id"]).rows.count() == 0
    got = score_texts(odd_documents, F.lit(False), ["doc_id"])
    assert got.train_tokens == 0
    assert all(r.score == 0 and r.n_known == 0 for r in got.rows.collect())


def test_numbers_survive_packing():
    for values in ([], [0], [0, 255, 256], [2 ** 64 - 1, 7]):
        assert unpack(pack(np.array(values, np.uint64))).tolist() == values
