"""Removal of long word passages that occur more than once.

Every document is cut into fixed blocks of words that form the index; every
rolling window of the same size is looked up in it, and hits are extended to
the maximal exact repeats around them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text as tx
from creditlens.llm.repeats import CHUNK_BYTES, Scheme, remove_repeats


def _words(column: pa.Array) -> tuple[tx.Words, np.ndarray, np.ndarray]:
    words = tx.find_words(column, tx.SPACED)
    return words, words.fingerprints(), words.first


def _join_kept(words: tx.Words, removed: np.ndarray) -> list[bytes]:
    """The words not removed, joined by one space."""
    data, kept = words.data.tobytes(), []
    before = np.concatenate([[0], np.cumsum(removed)])
    for d, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
        if before[high] == before[low]:
            kept.append(b" ".join(data[words.offsets[d]:words.offsets[d + 1]].split()))
        else:
            left = np.flatnonzero(~removed[low:high]) + low
            kept.append(b" ".join([data[a:b] for a, b in zip(words.start[left].tolist(), words.end[left].tolist())]))
    return kept


def block_anchors(length: int) -> Scheme:
    """Repeats of ``length`` words: any run that long holds a whole block of half its length."""
    block = (length + 1) // 2
    return Scheme(length, block, np.arange(block) == 0, False, _words, _join_kept)


def remove_passages(documents: DataFrame, carry: list[str], length: int = 35,
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove words covered by ``length`` consecutive words that also start elsewhere (see :func:`remove_repeats`)."""
    return remove_repeats(documents, block_anchors(length), carry, chunk_bytes)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of 35 words found more than once, and a digest of the rest."""
    found = remove_passages(spark.read.parquet(f"{root}/documents.parquet"), ["doc_id"])
    return found.select("row.doc_id", F.col("n_units").alias("n_words"), "n_removed",
                        F.sha2("kept", 256).alias("kept_sha256"))
