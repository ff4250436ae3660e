import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlens.llm.substrings import remove_passages
from creditlens.llm.suffixes import difference_cover, remove_strings
from tests.llm.conftest import invented_texts


def expected(documents, length):
    """Units left of each document, their number before, units removed and removed runs."""
    places = Counter(tuple(d[i:i + length]) for d in documents for i in range(len(d) - length + 1))
    for units in documents:
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            if places[tuple(units[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield [u for u, g in zip(units, gone) if not g], len(units), sum(gone), spans


def texts():
    rng, base = random.Random(8), invented_texts(8, 20, 80)
    for _ in range(20):
        a, b = rng.choice(base).split(), rng.choice(base).split()
        i = rng.randrange(len(b))
        base.append(" ".join(a[:rng.randrange(len(a) + 1)] + b[i:i + rng.randint(1, 60)] + a[:rng.randint(0, 9)]))
    return base + base[:4] + ["same " * 90, "x " * 36, "é" * 150]


@pytest.mark.parametrize("chunk_bytes", [8 << 20, 2000])
def test_repeats_equal_plain_search(spark, odd_documents, chunk_bytes):
    more = [(100 + i, t, "x", 0, "r") for i, t in enumerate(texts())]
    documents = odd_documents.union(spark.createDataFrame(more, odd_documents.schema))
    rows = documents.collect()
    split = [re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode()) for r in rows]
    got = remove_passages(documents, documents.columns, 35, chunk_bytes).collect()
    assert sorted((str(r.row), r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(
        (str(r), n, gone, spans, b" ".join(kept)) for r, (kept, n, gone, spans) in zip(rows, expected(split, 35)))
    split = [(r.text or "").encode() for r in rows]
    got = remove_strings(documents, documents.columns, 200, chunk_bytes).collect()
    assert sorted((str(r.row), r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(
        (str(r), n, gone, spans, bytes(kept)) for r, (kept, n, gone, spans) in zip(rows, expected(split, 200)))


def test_empty_table(spark, odd_documents):
    assert remove_strings(odd_documents.where(F.lit(False)), ["doc_id"]).count() == 0


@pytest.mark.parametrize("prime", [2, 3, 5, 7, 11])
def test_differences_reach_every_residue(prime):
    modulus, residues = difference_cover(prime)
    assert len(residues) == prime + 1
    assert {(a - b) % modulus for a in residues for b in residues} == set(range(modulus))
