"""Removal of benchmark passages from training documents.

The windows of the benchmark are hashed into sorted tables that every task
gets; documents are scanned once, without a shuffle, and each hit is checked
word by word. A benchmark too large for one table is worked through in parts
of bounded size, and the marks of the parts are joined per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text as tx

#: Benchmark text sent to every task at once, in bytes.
TABLE_BYTES = 64 << 20
MARKS = "n_words long, hits array<struct<first: long, last: long>>, items array<string>"


def _words_of(words: tx.Words, start: int, end: int) -> bytes:
    data = tx.LOWER[words.data[words.start[start]:words.end[end - 1]]]
    keep = tx.ALPHANUMERIC[data]
    data = np.where(keep, data, 32).astype(np.uint8)
    return b" ".join(data.tobytes().split())


def benchmark_windows(items: pa.Table, size: int) -> dict[int, tuple[np.ndarray, list[dict[bytes, set[str]]]]]:
    """Per window length: sorted fingerprints and, for each, its word sequences with the items that hold them."""
    words = tx.find_words(items.column("text").combine_chunks(), tx.ALPHANUMERIC)
    prints, names = words.fingerprints(lower=True), items.column("item_id").to_pylist()
    found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    counts = words.counts()
    for length in np.unique(np.minimum(counts[counts > 0], size)):
        chosen = np.repeat(np.minimum(counts, size) == length, counts)
        document = words.document()
        start, codes = tx.windows(prints, words.first, int(length))
        for i, code in zip(start[chosen[start]], codes[chosen[start]]):
            name = names[document[i]]
            found[int(length)][int(code)][_words_of(words, i, i + length)] |= {name} - {None}
    return {length: (np.array(sorted(table), np.uint64), [dict(table[code]) for code in sorted(table)])
            for length, table in found.items()}


def _mark(table: Callable[[], dict]) -> Callable[[pa.Array], list[pa.Array]]:
    def mark(column: pa.Array) -> list[pa.Array]:
        words = tx.find_words(column, tx.ALPHANUMERIC)
        prints, document = words.fingerprints(lower=True), words.document()
        hit, items = np.zeros(len(prints) + 1, np.int64), defaultdict(set)
        for length, (codes, sequences) in table().items():
            start, found = tx.windows(prints, words.first, length)
            place = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
            for i, k in zip(*(x[codes[place] == found] for x in (start, place))):
                names = sequences[k].get(_words_of(words, i, i + length))
                if names is not None:
                    hit[i] += 1
                    hit[i + length] -= 1
                    items[document[i]] |= names
        start, end = tx.runs(np.cumsum(hit[:-1]) > 0, words.first)
        base = words.first[document[start]]
        spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["first", "last"])
        offsets = np.searchsorted(start, words.first).astype(np.int32)
        return [pa.array(words.counts()), pa.ListArray.from_arrays(pa.array(offsets), spans),
                pa.array([sorted(items.get(d, ())) for d in range(len(column))], pa.list_(pa.string()))]
    return mark


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, carry: list[str], size: int = 10,
                   table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a passage of the benchmark.

    ``benchmark`` holds ``item_id`` and ``text``. A passage is a run of
    ``size`` words of an item, or the whole of an item with fewer; words are
    compared without case and punctuation. Returns ``row`` (the columns in
    ``carry``), ``n_words``, ``hits`` (runs of marked words, ``last``
    excluded) and ``items`` (ids of the items found, sorted as text). Texts
    that are null or have no words have no hits, as has everything if the
    benchmark is empty; an item without an id marks words but is not listed.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    volume = items.agg(F.sum(F.octet_length("text")).alias("b")).first().b or 0
    parts = 1 + volume // table_bytes
    marked = []
    for part in range(parts):
        rows = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        table = spark.sparkContext.broadcast(benchmark_windows(rows.toArrow(), size))
        marked.append((lambda shared: _mark(lambda: shared.value))(table))
    if parts == 1:
        return tx.annotate(documents, marked[0], MARKS, carry)
    # Each part marks the rows once more; the marks meet in one group per row.
    keyed = documents.select(F.struct(*carry).alias("kept"), "text", F.xxhash64(*carry, "text").alias("key"))
    marks = None
    for mark in marked:
        one = tx.annotate(keyed, mark, MARKS, ["key"]).where(F.size("hits") > 0).select("row.key", "hits", "items")
        marks = one if marks is None else marks.union(one)
    marks = marks.groupBy("key").agg(F.flatten(F.collect_set("hits")).alias("hits"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    counted = tx.annotate(keyed, _mark(dict), MARKS, ["kept", "key"]).select("row.*", "n_words")
    return counted.join(marks, "key", "left").select(
        F.col("kept").alias("row"), "n_words", _merged(F.coalesce("hits", F.array().cast(_HITS))).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


_HITS = "array<struct<first: long, last: long>>"


def _merged(hits):
    """Join overlapping runs."""
    def add(done, hit):
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], hit["last"]).alias("last"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= hit["first"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(hit)))
    return F.aggregate(F.array_sort(hits), F.array().cast(_HITS), add)


def cut_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Texts without the given runs of words; what stands between two kept words stays."""
    out = []
    for text, spans in zip(texts.to_pylist(), hits.to_pylist()):
        if spans:
            words = tx.find_words(pa.array([text]), tx.ALPHANUMERIC)
            data, at = words.data.tobytes(), 0
            kept = []
            for span in spans:
                kept.append(data[at:words.start[span["first"]]])
                at = words.end[span["last"] - 1]
            text = b"".join([*kept, data[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents without benchmark passages; a document made of nothing else goes."""
    marked = benchmark_hits(documents, benchmark, documents.columns, size)
    cut = F.arrow_udf(cut_words, "string")
    left = F.col("n_words") - F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    columns = [F.when(F.size("hits") > 0, cut("row.text", "hits")).otherwise(F.col("row.text")).alias("text")
               if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]
    return marked.where((F.size("hits") == 0) | (left > 0)).select(*columns)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document come from benchmark items, and from which."""
    documents, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    hits = benchmark_hits(documents, benchmark, ["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    return hits.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       (F.size("hits") > 0).alias("contaminated"))
