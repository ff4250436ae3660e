"""The documents that match a set of query texts best, by BM25 over all documents.

Documents are reduced to the terms that occur in queries, written in order of
frequency with the rarest first. Sorted by these vectors, documents that begin
with the same terms lie next to each other and form the subtrees of a trie.
Each node of the trie knows the greatest count of every term below it and the
least length; they bound the score of any document in the subtree. A query
walks the tree depth first and leaves out subtrees that cannot enter its
ranking.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm import text as tx
from creditlens.llm.terms import find_terms
from creditlens.session import materialize

#: Query text worked on in one pass over the documents, in bytes.
QUERY_BYTES = 128 << 10
#: Documents below which a subtree is not split further, and documents of one tree.
LEAF, TREE = 16, 4096
#: Sorted documents that one task searches.
TASK_ROWS = 50_000
#: Groups of tasks whose hits are merged first.
MERGED = 256


def _restrict(vocabulary: pa.Array) -> Callable[[pa.Array], list[pa.Array]]:
    """Number of terms of each text, and its query terms with their counts."""
    def restrict(column: pa.Array) -> list[pa.Array]:
        terms, first = find_terms(column, tx.ALPHANUMERIC)
        place = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
        size = max(len(vocabulary), 1)
        document = np.repeat(np.arange(len(column)), np.diff(first))[place >= 0]
        keys, times = np.unique(document * size + place[place >= 0], return_counts=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(len(column) + 1) * size).astype(np.int32))
        return [pa.array(np.diff(first)), pa.ListArray.from_arrays(offsets, pa.array((keys % size).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))]
    return restrict


def saturated(tf, m):
    """What a term's count is worth in a document of relative length ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


@dataclass
class Tree:
    """Documents in the order of their term vectors, with the subtrees over them.

    Node ``i`` covers the documents ``low[i]:high[i]``; its children are
    ``children[i]``, none for a leaf. ``bound[i]`` holds the most that each
    term can be worth in any of them.
    """

    low: list[int]
    high: list[int]
    children: list[list[int]]
    bound: np.ndarray
    term: np.ndarray
    worth: np.ndarray
    first: np.ndarray

    @classmethod
    def build(cls, terms: pa.ListArray, tf: pa.ListArray, m: np.ndarray, vocabulary: int) -> Tree:
        first = terms.offsets.to_numpy().astype(np.int64)
        first = first - first[0]
        term, count = terms.flatten().to_numpy(), tf.flatten().to_numpy()
        shared = _shared_prefix(term, first)
        low, high, children, todo = [0], [len(m)], [[]], [0]
        while todo:
            node = todo.pop()
            a, b = low[node], high[node]
            if b - a > LEAF:
                # Cut where neighbours share least, as near to the middle as that allows.
                inner = shared[a + 1:b]
                cuts = np.flatnonzero(inner == inner.min()) + a + 1
                cut = int(cuts[np.argmin(np.abs(2 * cuts - a - b))])
                children[node] = [len(low), len(low) + 1]
                todo += children[node]
                low += [a, cut]
                high += [cut, b]
                children += [[], []]
        tf_max, m_min = np.zeros((len(low), vocabulary), np.int64), np.zeros(len(low), np.int64)
        for node in reversed(range(len(low))):
            below = children[node]
            if below:
                tf_max[node], m_min[node] = tf_max[below].max(axis=0), m_min[below].min()
            else:
                part = slice(first[low[node]], first[high[node]])
                np.maximum.at(tf_max[node], term[part], count[part])
                m_min[node] = m[low[node]:high[node]].min()
        return cls(low, high, children, saturated(tf_max, m_min[:, None]), term,
                   saturated(count, np.repeat(m, np.diff(first))), first)

    def search(self, terms: np.ndarray, weight: np.ndarray, ids: list, best: list, k: int) -> None:
        """Add the documents that belong to the ``k`` best to the heap ``best`` of (score, later id first)."""
        most = (self.bound[:, terms] * weight[terms]).sum(axis=1).tolist()
        stack = [0]
        while stack:
            node = stack.pop()
            least = best[0][0] if len(best) == k else 1
            if most[node] < least:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=most.__getitem__)
                continue
            a, b = self.low[node], self.high[node]
            start, end = self.first[a], self.first[b]
            scores = np.add.reduceat(weight[self.term[start:end]] * self.worth[start:end], self.first[a:b] - start)
            for i in np.flatnonzero(scores >= least).tolist():
                entry = (int(scores[i]), -ids[a + i])
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _shared_prefix(term: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many leading terms each document shares with the one before it."""
    shared, length = np.zeros(len(first) - 1, np.int64), np.diff(first)
    left = np.arange(1, len(first) - 1)
    while len(left):
        at = shared[left]
        left = left[(at < length[left]) & (at < length[left - 1])]
        at = shared[left]
        left = left[term[first[left] + at] == term[first[left - 1] + at]]
        shared[left] += 1
    return shared


def _search(queries: list[np.ndarray], weight: np.ndarray, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, own = [[] for _ in queries], np.zeros(len(weight), np.int64)
        for batch in batches:
            for start in range(0, len(batch), TREE):
                part = batch.slice(start, TREE)
                tree = Tree.build(part.column(1), part.column(2), part.column(3).to_numpy(), len(weight))
                ids = part.column(0).to_pylist()
                for terms, heap in zip(queries, best):
                    own[terms] = weight[terms]
                    tree.search(terms, own, ids, heap, k)
                    own[terms] = 0
        rows = [(q, -i, score) for q, heap in enumerate(best) for score, i in heap]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "document", "score"])
    return search


def _query_parts(queries: DataFrame, query_bytes: int) -> Iterator[DataFrame]:
    volume = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + volume // query_bytes
    for part in range(parts):
        yield queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)


def _best_of_part(documents: DataFrame, rows: pa.Table, id_column: str, k: int) -> DataFrame:
    spark = documents.sparkSession
    terms, first = find_terms(rows.column("text").combine_chunks(), tx.ALPHANUMERIC)
    coded = terms.dictionary_encode()
    vocabulary, code = coded.dictionary, coded.indices.to_numpy()
    found = materialize(tx.annotate(documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), "text"), _restrict(vocabulary),
                                    "n long, terms array<int>, tf array<long>", ["id"]).select("row.id", "n", "terms", "tf"))
    size = found.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("length")).first()
    held = {r.term: r.df for r in found.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df")).collect()}
    df = np.array([held.get(i, 0) for i in range(len(vocabulary))], np.int64)
    order = np.argsort(df, kind="stable")
    rank = np.argsort(order)
    weight = np.floor(1000 * np.log((2 * size.documents + 2) / (2 * df[order] + 1))).astype(np.int64)

    # Terms are renumbered by frequency, so the vectors sort into the order of the trie.
    def renumber(terms: pa.Array, tf: pa.Array) -> pa.Array:
        new = rank[terms.flatten().to_numpy()]
        row = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
        sort = np.lexsort((new, row))
        offsets = pa.array((terms.offsets.to_numpy() - terms.offsets[0].as_py()).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(new[sort].astype(np.int32))),
                                           pa.ListArray.from_arrays(offsets, tf.flatten().take(pa.array(sort)))], ["terms", "tf"])

    m = F.lit(10) + F.call_function("div", F.lit(90).cast("long") * F.col("n") * F.lit(size.documents), F.lit(size.length or 1))
    vectors = found.where((F.size("terms") > 0) & F.col("id").isNotNull()).select(
        "id", F.arrow_udf(renumber, "terms array<int>, tf array<long>")("terms", "tf").alias("v"), m.alias("m"))
    queries = [np.unique(rank[code[a:b]]) for a, b in zip(first[:-1], first[1:])]
    tasks = 1 + (size.documents or 0) // TASK_ROWS
    # Ranges are cut by leading terms; the id parts documents with equal ones, so copies spread over tasks.
    ordered = vectors.select("id", "v.terms", "v.tf", "m").repartitionByRange(
        max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), F.slice("terms", 1, 8), "id").sortWithinPartitions("terms", "id")
    hits = ordered.mapInArrow(_search(queries, weight, k), "query long, document long, score long").withColumn(
        "group", F.spark_partition_id() % MERGED)
    # Every task has its own best; they are merged in two steps, so a query never gathers the hits of all tasks at once.
    for keys in (["query", "group"], ["query"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "document"))
        hits = hits.withColumn("rank", place).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(rows.column("item_id").to_pylist())), "query long, item_id string")
    return hits.join(names, "query").select("item_id", "rank", F.col("document").alias(id_column), "score")


def best_documents(documents: DataFrame, queries: DataFrame, *, k: int = 10, id_column: str = "doc_id",
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, the document's id and its score;
    equal scores rank by id. Terms are runs of ASCII letters, digits and
    non-ASCII characters with A-Z in lower case, each counted once per query.
    Null or empty texts match nothing, and a query without matches has no
    rows. Documents need whole-number ids; those without one are left out of
    rankings but counted in the statistics. Queries are worked through in
    parts of ``query_bytes``, each in a pass over all documents that starts
    when this function is called.
    """
    found = None
    named = queries.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for part in _query_parts(named, query_bytes):
        one = _best_of_part(documents, part.toArrow(), id_column, k)
        found = one if found is None else found.unionByName(one)
    return found


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    documents, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return best_documents(documents, benchmark)
