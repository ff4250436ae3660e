import re
from collections import Counter

from creditlens.llm.quality import RULES, ablation, keep_good, passes, quality_ledger
from pyspark.sql import functions as F


def counted(text):
    """The measurements, computed word by word and line by line."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated), len(re.findall("[A-Za-z]", text)),
            len(re.findall("[A-Z]", text)))


def test_measurements_equal_plain_counts(spark, odd_documents):
    more = [(100, "a b c\na b c\n\n a b c\nx# |y*\nA B C D\n" * 3, "x", 0, "r"), (101, "b b b b", "x", 0, "r"),
            (102, "no end of line", "x", 0, "r"), (103, "\nno end of line", "x", 0, "r")]
    documents = odd_documents.union(spark.createDataFrame(more, odd_documents.schema))
    got = quality_ledger(documents, documents.columns).select("row.doc_id", "row.text", *[
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals"])
    rows = got.collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert tuple(row)[2:] == counted(row.text), row.doc_id


def test_verdicts_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good), (2, "too short"), (3, "same words here " * 30), (4, good + " ***" * 60), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = quality_ledger(documents, ["doc_id"])
    assert {r.doc_id for r in ledger.where(passes("2")).select("row.doc_id").collect()} == {1}
    assert {r.doc_id for r in keep_good(documents, "1").collect()} == {1, 4}
    table = {r.rule: (r.failing, r.failing_only_this) for r in ablation(ledger, "2").collect()}
    assert table["short"] == (2, 2) and table["symbols"] == (1, 1) and table["repeated_words"] == (1, 1)
    assert set(table) == set(RULES)


def test_empty_table(spark, odd_documents):
    assert quality_ledger(odd_documents.where(F.lit(False)), ["doc_id"]).count() == 0
