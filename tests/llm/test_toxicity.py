import os

from pyspark.sql import functions as F

from creditlens.llm.toxicity import fit_chain, training_sample

ROOT = os.environ["TEST_DATA_DIR"]


def test_held_out_accuracy(spark):
    documents, labels = (spark.read.parquet(f"{ROOT}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    categories = {"poor": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    labelled = training_sample(documents, labels, categories)
    chain = fit_chain(labelled.where(~held_out), ["poor", "toxic"])
    rows = chain.score(labelled.where(held_out)).select("row.toxic", "p_toxic").collect()
    hit = sum(r.toxic == 1 and r.p_toxic >= chain.thresholds[1] for r in rows)
    assert hit >= 0.9 * sum(r.toxic == 1 for r in rows)
    assert hit >= 0.9 * sum(r.p_toxic >= chain.thresholds[1] for r in rows)


def test_odd_rows(spark, odd_documents):
    rows = [(t, int("bad" in t), int("vile" in t)) for t in ("a good text", "a bad one", "vile bad words", "fine", "b c") * 20]
    chain = fit_chain(spark.createDataFrame(rows, "text string, poor int, toxic int"), ["poor", "toxic"])
    got = chain.score(odd_documents)
    assert got.count() == odd_documents.count() and got.where("p_toxic is null").count() == 0
    assert chain.score(odd_documents.where(F.lit(False))).count() == 0
