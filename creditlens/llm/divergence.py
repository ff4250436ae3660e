"""How far the sources of a language differ in the terms they use.

Every group, which is one source of one language, is a distribution over the
language's common terms. Comparing all groups of a language is work in three
dimensions: one group, the other group, and the terms. A task owns one cell of
that cube, a block of groups against a block of groups over a block of terms;
the slices of the distributions go to every cell that needs them, and the
partial divergences of the cells are added up along the terms.

Probabilities are whole billionths and all sums are sums of whole numbers, so
results do not depend on how the work was divided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm import text as tx
from creditlens.llm.terms import LETTERS, find_terms
from creditlens.session import materialize

#: Groups and terms along the edges of a cell.
GROUP_BLOCK, TERM_BLOCK = 16, 50_000
#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 10
#: Text bytes whose terms are counted together before they are shuffled.
COUNT_BYTES = 4 << 20
_GROUP = ["lang", "source"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.text_slices(batch, 2, COUNT_BYTES):
            terms, first = find_terms(part.column(2), LETTERS)
            coded = terms.dictionary_encode()
            size = max(len(coded.dictionary), 1)
            groups = pa.StructArray.from_arrays([part.column(0), part.column(1)], _GROUP)
            names, group = np.unique([f"{g['lang']}\0{g['source']}" for g in groups.to_pylist()], return_inverse=True)
            example = np.zeros(len(names), np.int64)
            example[group] = np.arange(len(group))
            document = np.repeat(np.arange(len(part)), np.diff(first))
            pairs, times = np.unique(document * size + coded.indices.to_numpy(), return_counts=True)
            keys, where = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True)
            row = pa.array(example[keys // size])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(row), part.column(1).take(row), coded.dictionary.take(pa.array(keys % size)).cast(pa.string()),
                 pa.array(np.bincount(where, times, len(keys)).astype(np.int64)), pa.array(np.bincount(where, minlength=len(keys)))],
                names=[*_GROUP, "term", "n", "documents"])


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term per group, and the group's ``documents`` that hold it."""
    return documents.select(*_GROUP, "text").mapInArrow(
        _count, "lang string, source string, term string, n long, documents long").groupBy(*_GROUP, "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's probability in billionths after adding two occurrences of each of the language's terms."""
    return (F.lit(1) + F.call_function("div", F.lit(10 ** 9).cast("decimal(20,0)") * (n + 2).cast("decimal(18,0)"),
                                       (total + 2 * terms).cast("decimal(20,0)"))).cast("long")


def difference(p, q):
    """The part of a divergence that one term contributes."""
    return (p - q) * (p - q) // (p + q)


def _cell(key: tuple, table: pa.Table) -> pa.Table:
    """Partial divergences of one cell of the cube, and how many terms they cover.

    Rows hold a group's probability of a term, or, without a term, that of every term it lacks.
    """
    lang, left, right = (key[i].as_py() for i in range(3))
    sources = table.column("source").combine_chunks().dictionary_encode()
    terms = table.column("term").combine_chunks().dictionary_encode()
    source, term = sources.indices.to_numpy(), terms.indices.fill_null(-1).to_numpy()
    p, block = table.column("p").to_numpy(), np.zeros(len(sources.dictionary), np.int64)
    block[source] = table.column("block").to_numpy()
    grid = np.empty((len(block), len(terms.dictionary)), np.int64)
    grid[source[term < 0]] = p[term < 0, None]
    grid[source[term >= 0], term[term >= 0]] = p[term >= 0]
    names, out = sources.dictionary.to_pylist(), []
    others = np.flatnonzero(block == right)
    for a in np.flatnonzero(block == left):
        later = others[others > a] if left == right else others
        for b, value in zip(later, difference(grid[a], grid[later]).sum(axis=1).tolist()):
            out += [(lang, names[a], names[b], value, grid.shape[1]), (lang, names[b], names[a], value, grid.shape[1])]
    columns = list(zip(*out)) or [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["lang", "source", "item", "value", "covered"])


def source_divergence(documents: DataFrame, *, least_documents: int = LEAST_DOCUMENTS, top_terms: int = 10,
                      group_block: int = GROUP_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """Compare the term distributions of all groups of a language with one another and with the whole language.

    ``documents`` holds ``lang``, ``source`` and ``text``; nulls are read as
    empty. Terms are runs of letters, A-Z in lower case, that at least
    ``least_documents`` of the language's documents hold. Returns per group:
    as part ``pair`` every other source of its language with their divergence,
    the greatest first, and as part ``term`` the terms that set the group
    apart from its language most. A group without common terms takes part with
    equal probabilities; a language with none has divergences of 0. Repeated
    rows count each time. The counts of common terms are computed once, when
    this function is called.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    in_language = Window.partitionBy("lang", "term")
    common = materialize(term_counts(texts).withColumn("everywhere", F.sum("documents").over(in_language)).where(
        F.col("everywhere") >= least_documents).withColumn("n_lang", F.sum("n").over(in_language)).select(*_GROUP, "term", "n", "n_lang"))
    by_term = common.groupBy("lang", "term").agg(F.first("n_lang").alias("n"))
    languages = by_term.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("n").alias("n_all"))
    totals = common.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    found = texts.select(*_GROUP).distinct()
    sizes = found.groupBy("lang").agg(F.count("source").alias("sources"))
    groups = found.join(sizes, "lang").join(languages, "lang", "left").join(totals, _GROUP, "left").na.fill(0).withColumn(
        "block", F.pmod(F.xxhash64("source"), F.ceil(F.col("sources") / group_block)))
    known = common.join(groups, _GROUP).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    # The slices of the cube: a group's terms in each block of terms, and its probability of absent terms for all blocks.
    blocks = F.ceil(F.col("terms") / term_block)
    absent = groups.where("terms > 0").withColumn("p", share(F.lit(0), F.col("total"), F.col("terms")))
    slices = known.select(*_GROUP, "sources", "block", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("terms_block")).unionByName(
        absent.select(*_GROUP, "sources", "block", F.lit(None).cast("string").alias("term"), "p",
                      F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("terms_block")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("sources") / group_block) - 1))
    cells = slices.withColumn("other", other).select(
        "lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "terms_block",
        "source", "block", "term", "p")
    partial = cells.groupBy("lang", "left", "right", "terms_block").applyInArrow(
        _cell, "lang string, source string, item string, value long, covered long")
    summed = partial.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"), F.sum("covered").alias("covered"))

    # Terms that no group of a cell holds add the same difference each.
    mine = groups.select(*_GROUP, "total", "terms")
    theirs = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"))
    p, q = (share(F.lit(0), F.col(t), F.col("terms")) for t in ("total", "other_total"))
    rest = (F.col("terms") - F.coalesce("covered", F.lit(0))) * F.call_function("div", (p - q) * (p - q), p + q)
    pairs = mine.join(theirs, "lang").where("source <> item").join(summed, [*_GROUP, "item"], "left").select(
        *_GROUP, F.lit("pair").alias("part"), "item",
        F.when(F.col("terms") > 0, F.coalesce("value", F.lit(0)) + rest).otherwise(0).cast("long").alias("value"))

    q = share(F.col("n_lang"), F.col("n_all"), F.col("terms"))
    apart = known.withColumn("q", q).where("p > q").select(
        *_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    ranked = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).unionByName(apart.withColumn("rank", ranked).where(F.col("rank") <= top_terms))


def divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far each source differs from the other sources of its language, and by which terms."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
