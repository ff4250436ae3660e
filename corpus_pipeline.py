"""A collection of documents made ready for training: filtered, deduplicated, cleaned and packed.

Each stage is a function of (spark, documents, root) that works on what the
stage before it kept. Results between stages are Parquet tables in the shared
checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm import decontamination, jaccard, packing, quality, secrets
from creditlens.session import limit_batches, materialize


def drop_poor_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep documents that pass the quality policy; limits the batches of the session, which later stages share."""
    limit_batches(spark)
    return quality.keep_good(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group that shares most of its five-word shingles."""
    return jaccard.keep_one_of_each(documents)


def cut_benchmark_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontamination.remove_benchmark(documents, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact(documents, secrets.new_ledger(spark))


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences; one row per piece with its token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(documents, ["doc_id"], vocabulary).select(
        "sequence_id", "offset", "row.doc_id", "start", "length", "doc_tokens", "ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents table."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        documents = materialize(stage(spark, documents, root))
    return STAGES[-1][1](spark, documents, root)
