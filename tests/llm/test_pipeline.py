import os

import corpus_pipeline

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_columns_and_take_effect(spark):
    documents = spark.read.parquet(f"{ROOT}/documents.parquet")
    sizes = [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, ROOT)
        assert kept.dtypes == documents.dtypes
        documents = kept
        sizes.append(documents.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, documents, ROOT)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
