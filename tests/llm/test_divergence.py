import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from creditlens.llm.divergence import source_divergence
from tests.llm.conftest import invented_texts


def expected(rows, least, top):
    """All results by plain loops over (lang, source, text)."""
    rows = [tuple(x or "" for x in r) for r in rows]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t)) for _, _, t in rows]
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for (lang, source, _), found in zip(rows, terms):
        groups[lang, source].update(found)
        held[lang].update(set(found))
    out = []
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= least)
        counts = {s: c for (at, s), c in groups.items() if at == lang}
        counts[None] = sum(counts.values(), Counter())
        p = {}
        for s, c in counts.items():
            total = sum(c[t] for t in kept) + 2 * len(kept)
            p[s] = {t: 1 + 10 ** 9 * (c[t] + 2) // total for t in kept}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in counts.keys() - {None}:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in counts.keys() - {None, s}]
            apart = [(f(p[s][t], p[None][t]), t) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", apart, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(16, 50_000), (2, 7), (1, 1000)])
def test_equals_plain_loops(spark, blocks):
    texts = invented_texts(7, 160, words=20, vocabulary=60)
    rows = [(["en", "fr", None][i % 3], [None, "", "a", "b", "ç", "d", "A"][i * i % 7], t) for i, t in enumerate(texts)]
    rows += [("de", "a", "solo"), ("de", "b", None), ("en", "quiet", None), ("en", "quiet", "123 ..."), *rows[:9]]
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term long, p long")
    got = source_divergence(documents, least_documents=4, group_block=blocks[0], term_block=blocks[1])
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, 10)


def test_empty_table(spark, odd_documents):
    nothing = odd_documents.withColumn("lang", F.lit("x")).where(F.lit(False))
    assert source_divergence(nothing).count() == 0
