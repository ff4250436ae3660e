import re

import pytest
from pyspark.sql import functions as F

from creditlens.llm.decontamination import benchmark_hits, remove_benchmark
from tests.llm.conftest import invented_texts


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(10, len(item))
        passages = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in passages:
                hit |= set(range(i, i + size))
                found |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("table_bytes", [64 << 20, 900])
def test_hits_equal_plain_search(spark, odd_documents, table_bytes):
    passages = invented_texts(9, 6)
    items = [(i, t) for i, t in enumerate(passages)] + [(20, "Short item"), (3, "short ITEM"), (None, "no name here"),
                                                        (21, None), (22, ""), (23, "..."), (3, "short ITEM")]
    texts = [f"{a}, {b.upper()}! {a}" for a, b in zip(invented_texts(5, 6), passages)] + [
        "a short, item. and no name here", "short", "item short item short item", " ".join(passages[0].split()[3:14])]
    more = spark.createDataFrame([(100 + i, t, "x", 0, "r") for i, t in enumerate(texts)], odd_documents.schema)
    documents = odd_documents.union(more)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(documents, benchmark, documents.columns, table_bytes=table_bytes).select(
        "row.text", "n_words", "hits", "items").collect()
    assert len(got) == documents.count()
    for row in got:
        n_hit = sum(h["last"] - h["first"] for h in row.hits)
        assert (row.n_words, n_hit, row["items"]) == expected(row.text, items), row.text


def test_removal_keeps_the_rest(spark):
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"Before, {item}. After"), (2, item), (3, "clean"), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.text for r in remove_benchmark(documents, benchmark).collect()}
    assert got == {1: "Before, . After", 3: "clean", 4: None}
    nothing = benchmark.where(F.lit(False))
    assert remove_benchmark(documents, nothing).count() == 4
    assert remove_benchmark(documents.where(F.lit(False)), benchmark).count() == 0
