"""Removal of repeated byte strings through a difference cover of the suffixes.

Only suffixes that start at the residues of a difference cover are named and
sorted: for any two positions some distance below the modulus leads both to
sampled suffixes. Names cover prefixes of bounded length, so they are
fingerprints instead of ranks and need no recursion over the whole
collection. Suffixes between the samples are merged in where a sampled
neighbour has an equal prefix elsewhere, and adjacent prefixes of full
length then decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text as tx
from creditlens.llm.repeats import CHUNK_BYTES, Scheme, remove_repeats


def difference_cover(prime: int) -> tuple[int, list[int]]:
    """A modulus and ``prime + 1`` residues whose differences give every residue exactly once.

    The residues are the exponents at which the powers of a generator of the
    field of ``prime ** 3`` elements fall into a plane.
    """
    modulus, order = prime * prime + prime + 1, prime ** 3 - 1
    factors = [p for p in range(2, order + 1) if order % p == 0 and all(p % q for q in range(2, int(p ** 0.5) + 1))]

    def times(a: tuple, b: tuple, poly: tuple) -> tuple:
        c = [0] * 5
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                c[i + j] += x * y
        for k in (4, 3):
            for i in range(3):
                c[k - 3 + i] -= c[k] * poly[i]
        return tuple(x % prime for x in c[:3])

    def power(n: int, poly: tuple) -> tuple:
        out, base = (1, 0, 0), (0, 1, 0)
        while n:
            out, base, n = times(out, base, poly) if n & 1 else out, times(base, base, poly), n >> 1
        return out

    for poly in ((a, b, c) for a in range(1, prime) for b in range(prime) for c in range(prime)):
        if power(order, poly) == (1, 0, 0) and all(power(order // p, poly) != (1, 0, 0) for p in factors):
            element, residues = (1, 0, 0), []
            for i in range(modulus):
                if element[2] == 0:
                    residues.append(i)
                element = times(element, (0, 1, 0), poly)
            return modulus, residues
    raise ValueError(f"{prime} is not a prime")


def _bytes(column: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    data, offsets = tx.text_bytes(column)
    return (data, offsets), tx.BYTE_CODES[data], offsets


def _kept_bytes(units: tuple[np.ndarray, np.ndarray], removed: np.ndarray) -> list[bytes]:
    data, offsets = units
    kept = data[~removed].tobytes()
    at = np.concatenate([[0], np.cumsum(~removed)])[offsets].tolist()
    return [kept[a:b] for a, b in zip(at[:-1], at[1:])]


def sampled_suffixes(length: int) -> Scheme:
    """Repeats of ``length`` bytes, sampled by the largest cover whose modulus is at most a third of that."""
    prime = max(p for p in (2, 3, 5, 7, 11) if 3 * (p * p + p + 1) <= length or p == 2)
    modulus, residues = difference_cover(prime)
    return Scheme(length, length - modulus + 1, np.isin(np.arange(modulus), residues), True, _bytes, _kept_bytes)


def remove_strings(documents: DataFrame, carry: list[str], length: int = 200,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove bytes covered by ``length`` bytes that also start elsewhere (see :func:`remove_repeats`)."""
    return remove_repeats(documents, sampled_suffixes(length), carry, chunk_bytes)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that lie in a string of 200 bytes found more than once, and a digest of the rest."""
    found = remove_strings(spark.read.parquet(f"{root}/documents.parquet"), ["doc_id"])
    return found.select("row.doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
