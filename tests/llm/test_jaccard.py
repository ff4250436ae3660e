import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditlens.llm.components import components
from creditlens.llm.jaccard import Sets, keep_one_of_each, similar_documents
from tests.llm.conftest import invented_texts


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(1, len(words))))}


def groups(sets, percent):
    """The least position that each set reaches over links."""
    label = list(range(len(sets)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return [root(i) for i in range(len(sets))]


def texts():
    rng, base = random.Random(5), invented_texts(6, 12, 70)
    for text in base[:]:
        for edits in (1, 1, 1, 2, 2, 3, 6, 12):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(["new", "other", "DIFFERENT"])
            base.append(" ".join(words))
    return base + base[:5] + ["A b", "a B", "a b c d", "one", "One"]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, odd_documents, size, percent):
    more = [(100 + i, t, "x", 0, "r") for i, t in enumerate(texts())]
    documents = odd_documents.where("doc_id is not null").union(spark.createDataFrame(more, odd_documents.schema))
    rows = sorted(similar_documents(documents, documents.columns, size, percent, 4000).collect(),
                  key=lambda r: r.row.doc_id)
    sets = [shingles(r.row.text, size) for r in rows]
    assert len(rows) == documents.count() and [r["size"] for r in rows] == [len(s) for s in sets]
    least = {}
    for i, row in enumerate(rows):
        least.setdefault(row.component, i)
    got = [i if row.component is None else least[row.component] for i, row in enumerate(rows)]
    assert got == groups(sets, percent)
    kept = {r.doc_id for r in keep_one_of_each(documents, percent, size).collect()}
    assert kept == {rows[i].row.doc_id for i in set(got)}


def test_odd_rows(spark, odd_documents):
    assert keep_one_of_each(odd_documents).count() == odd_documents.count() - 1
    assert similar_documents(odd_documents.where(F.lit(False)), ["doc_id"]).count() == 0


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def leaves_by_text(texts, percent):
    leaves, owner = Sets(pa.array(texts), 1).leaves(percent)
    found = [set() for _ in texts]
    for leaf, document in zip(leaves.tolist(), owner.tolist()):
        found[document].add(leaf)
    return found


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_sets_at_the_least_similarity_share_a_leaf(percent):
    for shared in (5, 8, 9, 12, 18, 20, 40, 63, 64, 150, 900):
        apart = shared * (100 - percent) // percent
        for left in {0, apart // 2, apart}:  # words that only the first of the two has
            words = [[f"w{pair}_{i}" for i in range(shared + apart)] for pair in range(60000 // shared)]
            texts = [" ".join(part) for w in words for part in (w[:shared + left], w[:shared] + w[shared + left:])]
            found = leaves_by_text(texts, percent)
            assert all(x & y for x, y in zip(found[::2], found[1::2]))


def test_long_texts_of_unequal_size(spark):
    words = [f"w{i}" for i in range(2600)]
    texts = [words[:2040], words[:2060], words[:1640], words[300:2340], words[:1000] + words[2000:2600], words[:1310]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = sorted(similar_documents(rows, ["doc_id"], 3, 80).collect(), key=lambda r: r.row.doc_id)
    label = [r.component for r in found]
    assert [label.index(c) for c in label] == groups([shingles(" ".join(t), 3) for t in texts], 80) == [0, 0, 0, 3, 4, 5]


def test_unrelated_sets_share_no_leaf():
    found = leaves_by_text([" ".join(f"w{text}_{i}" for i in range(12 + text % 90)) for text in range(2000)], 80)
    assert sum(map(len, found)) == len(set().union(*found))
