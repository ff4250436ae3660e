"""The registered jobs over the small test tables, against plain computations on the same rows."""

import hashlib
import os

from creditlens.llm import decontamination, jaccard, quality
from tests.llm import test_decontamination, test_quality
from tests.llm.test_jaccard import groups, shingles

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts(spark, table="documents"):
    return {row[0]: row.text for row in spark.read.parquet(f"{ROOT}/{table}.parquet").collect()}


def test_quality_query(spark):
    want = texts(spark)
    got = quality.document_quality(spark, ROOT).collect()
    assert len(got) == len(want)
    for row in got:
        words, chars, symbols, _, copies, repeated, *_ = test_quality.counted(want[row.doc_id])
        assert tuple(row)[1:7] == (words, chars, symbols, copies, repeated, words < 50 or 2 * repeated > words)
        assert not (row.base_failed and row.kept)


def test_contamination_query(spark):
    want, items = texts(spark), list(texts(spark, "benchmark").items())
    got = decontamination.benchmark_contamination(spark, ROOT).collect()
    assert len(got) == len(want) and any(row.contaminated for row in got)
    for row in got:
        n_words, n_hit, found = test_decontamination.expected(want[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert row.items_sha256 == digest(",".join(found))


def test_similarity_query(spark):
    rows = spark.read.parquet(f"{ROOT}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    sets = [shingles(r.text, 3) for r in rows]
    want = {r.doc_id: (len(s), rows[g].doc_id) for r, s, g in zip(rows, sets, groups(sets, 90))}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similarity_components(spark, ROOT).collect()}
    assert got == want
