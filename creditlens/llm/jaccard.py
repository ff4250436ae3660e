"""Join of documents whose sets of word n-grams have a high Jaccard similarity.

A document is a point: its n-grams are hashed into groups and the counts per
group are its coordinates. The points are indexed by a tree whose upper level
splits them by size and whose nodes below each pin one block of coordinates
to one value. A node overlaps others, as in any R-tree, so a point lies in
one leaf per block that holds any of its n-grams. Two similar sets differ in
fewer n-grams than there are blocks, hence they agree in all coordinates of at
least one block and meet in its leaf. Pairs in a leaf are bounded by the sum of
the lesser coordinates and the survivors are compared set by set.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm import repeats
from creditlens.llm import text as tx
from creditlens.llm.components import components
from creditlens.session import materialize

POINT = "size long, point long, parity array<long>, fine array<long>, leaves array<long>, ngrams array<long>"


def _summed(ngrams: np.ndarray, cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the n-grams that fall into each cell, and whether there are any."""
    order = np.argsort(cell, kind="stable")
    start = np.flatnonzero(np.diff(cell[order], prepend=-1))
    sums, filled = np.zeros(cells, np.uint64), np.zeros(cells, bool)
    if len(start):
        sums[cell[order][start]] = np.add.reduceat(tx.mix(ngrams)[order], start)
        filled[cell[order][start]] = True
    return tx.mix(sums), filled


class Sets:
    """Distinct n-grams of a column of texts: ``ngrams[first[d]:first[d + 1]]`` are those of document ``d``, sorted."""

    def __init__(self, column: pa.Array, words_per_gram: int):
        words = tx.find_words(column, tx.SPACED)
        codes, counts = words.fingerprints(lower=True), words.counts()
        start, grams = tx.windows(codes, words.first, words_per_gram)
        document = words.document()[start]
        for length in range(1, words_per_gram):
            short, prints = tx.windows(codes, words.first, length)
            whole = counts[words.document()[short]] == length
            grams = np.concatenate([grams, prints[whole]])
            document = np.concatenate([document, words.document()[short[whole]]])
        order = np.lexsort((grams, document))
        grams, document = grams[order], document[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
        self.ngrams, self.document = grams[new], document[new]
        self.first = np.searchsorted(self.document, np.arange(len(column) + 1))
        self.size = np.diff(self.first)

    def summed(self) -> np.ndarray:
        """A fingerprint of each document's whole set."""
        return _summed(self.ngrams, self.document, len(self.size))[0]

    def leaves(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """The leaves in which each document lies, and the document of each.

        Blocks without n-grams make no leaf: unrelated documents would meet
        there. There are more blocks than similar sets can differ in, by
        about as many as are usually empty. A set with more empty blocks than
        that could agree with a similar one in empty blocks alone; it also gets
        leaves for its least n-grams, see :meth:`_sparse_leaves`.
        """
        bounds = [0, 1]
        while bounds[-1] <= self.size.max(initial=0) + 1:
            bounds.append(bounds[-1] * 100 // percent + 1)
        bounds = np.array([*bounds, bounds[-1] * 100 // percent + 1, bounds[-1] * 10000 // percent ** 2 + 2])
        place = (tx.mix(self.ngrams) >> np.uint64(33)).astype(np.int64)
        found, owner = [], []
        for step in (0, 1):  # similar sets lie in one band of sizes or in two adjacent ones
            band = np.searchsorted(bounds, self.size, side="right") - 1 + step
            most = bounds[band + 1] - 1
            blocks = 2 * most * (100 - percent) // (100 + percent) + 1
            empty = blocks * np.exp(-percent / (100 - percent))
            blocks = np.where(self.size > 0, blocks + (empty + 3 * np.sqrt(empty)).astype(np.int64), 0)
            base = np.concatenate([[0], np.cumsum(blocks)])
            sums, filled = _summed(self.ngrams, base[self.document] + place % blocks[self.document], base[-1])
            document = np.repeat(np.arange(len(blocks)), blocks)
            node = ((np.arange(base[-1]) - base[document]) << 12 | band[document]).astype(np.uint64)
            found.append(tx.mix(sums + tx.mix(node))[filled])
            owner.append(document[filled])
            # A similar set is at most 100 / percent times as large, which bounds the blocks in which the two differ.
            apart = np.minimum(2 * most, self.size + self.size * 100 // percent) * (100 - percent) // (100 + percent)
            alone = np.bincount(document[~filled], minlength=len(blocks)) - (blocks - apart) + 1
            for d in np.flatnonzero((alone > 0) & (self.size > 0)):
                free = node[base[d]:base[d + 1]][~filled[base[d]:base[d + 1]]][:alone[d]]
                found.append(self._sparse_leaves(d, free, percent))
                owner.append(np.full(len(found[-1]), d))
        return np.concatenate(found), np.concatenate(owner)

    def _sparse_leaves(self, document: int, free: np.ndarray, percent: int) -> np.ndarray:
        """A leaf for each of the least n-grams of a set together with each of the empty blocks ``free``.

        Two sets that agree in empty blocks alone share the first of these, and
        similar sets share one of their least n-grams.
        """
        size = self.size[document]
        least = self.ngrams[self.first[document]:][:size - -(-size * percent // 100) + 1]
        return tx.mix(tx.mix(least)[:, None] + tx.mix(~free)).reshape(-1)

    def parity(self) -> np.ndarray:
        """Whether each of 256 group counts is odd, as four words of 64 bits per document."""
        group = (self.ngrams & np.uint64(255)).astype(np.int64)
        odd = np.bincount(self.document * 256 + group, minlength=256 * len(self.size)).astype(np.uint8) & 1
        return np.packbits(odd).view(np.int64).reshape(-1, 4)

    def fine_parity(self, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for about as many groups as a set has n-grams, and the number of words per document; only for ``kept`` ones.

        The number of groups is a power of two, so that those of a larger set
        fold onto those of a smaller one.
        """
        words = np.where(kept, 1 << np.ceil(np.log2(np.maximum(self.size, 64) / 64)).astype(np.int64), 0)
        first = np.concatenate([[0], np.cumsum(words)])
        of = self.document[kept[self.document]]
        group = (self.ngrams[kept[self.document]] & (64 * words[of] - 1).astype(np.uint64)).astype(np.int64)
        odd = np.bincount(64 * first[of] + group, minlength=64 * first[-1]).astype(np.uint8) & 1
        return np.packbits(odd).view(np.int64), words


def _least_ngram(words_per_gram: int) -> Callable[[pa.Array], list[pa.Array]]:
    def least(column: pa.Array) -> list[pa.Array]:
        sets = Sets(column, words_per_gram)
        near = np.arange(len(column))
        filled = sets.size > 0
        near[filled] = sets.ngrams[sets.first[:-1][filled]].view(np.int64)
        return [pa.array(near), pa.array(np.diff(tx.text_bytes(column)[1]))]
    return least


def _ask(words_per_gram: int, percent: int, shards: int) -> Callable:
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        found, seen = [np.zeros(0, np.uint64)], set()
        for part in repeats.slices(table):
            sets = Sets(part.column("text"), words_per_gram)
            leaves, owner = sets.leaves(percent)
            points = sets.summed()
            first = np.array([p not in seen and not seen.add(p) for p in points.tolist()], bool)
            shard, short = repeats.split(leaves[first[owner]], shards)
            found.append(shard << np.uint64(32) | short | np.uint64(2))
        keys = repeats.fold(np.concatenate(found), 2)
        return pa.Table.from_batches([repeats.send(key[0].as_py(), 1, (keys >> np.uint64(32)).astype(np.int64),
                                                   keys.astype(np.uint32))])
    return ask


def _points(words_per_gram: int, percent: int, shards: int) -> Callable:
    """Every document's point, with its shared leaves and its n-grams where it has any."""
    def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))

    def points(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        hits, out = repeats.hit_table(answers), []
        for part in repeats.slices(table):
            sets = Sets(part.column("text"), words_per_gram)
            leaves, owner = sets.leaves(percent)
            shard, short = repeats.split(leaves, shards)
            shared = repeats.among(shard << np.uint64(32) | short, hits)
            leaves, owner = leaves[shared], owner[shared]
            order = np.argsort(owner, kind="stable")
            per_document = np.bincount(owner, minlength=len(sets.size))
            kept = per_document > 0
            parity = sets.parity()
            out.append(pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(sets.size), pa.array(sets.summed().view(np.int64)),
                 lists(parity.reshape(-1), np.full(len(parity), 4)), lists(*sets.fine_parity(kept)),
                 lists(leaves[order], per_document),
                 lists(sets.ngrams[kept[sets.document]], np.where(kept, sets.size, 0))],
                names=["row", "size", "point", "parity", "fine", "leaves", "ngrams"]))
        return pa.Table.from_batches(out)
    return points


def _may_link(percent: int) -> Column:
    """Whether the sum of the lesser coordinates of points x and y leaves room for the similarity asked for.

    That sum is half of both sizes less the differences of the coordinates,
    and two counts differ by at least the difference of their parities.
    """
    apart = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(1, 4)),
                F.bit_count(F.col("x.parity")[0].bitwiseXOR(F.col("y.parity")[0])))
    both = F.col("x.size") + F.col("y.size")
    return (both - apart) * (100 + percent) >= 2 * percent * both


def _apart() -> Column:
    """The least number of n-grams in which points a and b can differ, by their fine coordinates."""
    groups = F.least(F.size("fine_a"), F.size("fine_b"))

    def folded(fine: str, group: Column) -> Column:
        return F.aggregate(F.sequence(group, F.size(fine) - 1, groups), F.lit(0).cast("long"),
                           lambda odd, i: odd.bitwiseXOR(F.col(fine)[i]))
    return F.aggregate(F.sequence(F.lit(0), groups - 1), F.lit(0), lambda total, group: total + F.bit_count(
        folded("fine_a", group).bitwiseXOR(folded("fine_b", group))))


def _verified(pairs: DataFrame, points: DataFrame, every: DataFrame, percent: int) -> DataFrame:
    """The pairs of points whose sets are as similar as asked for.

    Sets are only moved for pairs that their fine coordinates, a small part of
    the size, leave open. What is joined is written first: the joins then know
    how little they are about, and can split a point that many pairs share.
    """
    x, y = (points.select(F.col("point").alias(c), F.col("size").alias(f"size_{c}"), F.col("fine").alias(f"fine_{c}"))
            for c in "ab")
    both = F.col("size_a") + F.col("size_b")
    pairs = materialize(materialize(pairs).join(x, "a").join(y, "b").where(
        (both - _apart()) * (100 + percent) >= 2 * percent * both).select("a", "b"))
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("point")).distinct())
    sets = materialize(every.where(F.size("ngrams") > 0).select("point", "ngrams").join(wanted, "point", "left_semi")
                       .dropDuplicates(["point"]))
    x, y = (sets.select(F.col("point").alias(c), F.col("ngrams").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(x, "a").join(y, "b").where(
        shared * (100 + percent) >= percent * (F.size("of_a") + F.size("of_b"))).select("a", "b")


def similar_documents(documents: DataFrame, carry: list[str], words_per_gram: int = 3, percent: int = 90,
                      chunk_bytes: int = repeats.CHUNK_BYTES) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of ``percent`` hundredths or more.

    Words are compared with A-Z in lower case; a text with fewer words than an
    n-gram has its whole sequence as its only one. Returns ``row`` (the
    columns in ``carry``), ``size`` of the set, ``point`` (equal for equal
    sets) and ``component`` (equal for all documents connected by links). Null
    and wordless texts have size 0 and a null component: they link to nothing.
    """
    dealt, shards = repeats.deal(documents, _least_ngram(words_per_gram), carry, chunk_bytes)
    asked = dealt.groupBy("chunk").applyInArrow(_ask(words_per_gram, percent, shards), repeats.MESSAGES)
    hits = asked.groupBy("shard").applyInArrow(repeats.answer_keys(2, np.uint32, True), repeats.MESSAGES)
    schema = T.StructType([dealt.schema["row"], *T.StructType.fromDDL(POINT)])
    every = materialize(dealt.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(
        _points(words_per_gram, percent, shards), schema))
    points = materialize(every.where(F.size("leaves") > 0).select("point", "size", "parity", "fine", "leaves").dropDuplicates(["point"]))
    # First link every point of a leaf to the one there that shares the most leaves. In a group of near copies that is
    # the text the others were made from, and it mostly joins up the group already.
    leaves = points.select("point", F.size("leaves").alias("shared"), F.explode("leaves").alias("leaf"))
    centre = leaves.groupBy("leaf").agg(F.min(F.struct(-F.col("shared"), "point")).alias("centre"))
    pairs = leaves.join(centre.select("leaf", F.col("centre.point").alias("b")), "leaf").where("point <> b").select(F.col("point").alias("a"), "b").distinct()
    slim = points.select("point", "size", "parity")
    pairs = pairs.join(slim.alias("x"), F.col("a") == F.col("x.point")).join(
        slim.alias("y"), F.col("b") == F.col("y.point")).where(_may_link(percent)).select("a", "b")
    links = materialize(_verified(pairs, points, every, percent))
    joined = components(links)
    # Then compare what still lies in one leaf without being connected.
    placed = materialize(points.join(joined, F.col("point") == F.col("node"), "left").select(
        "point", "size", "parity", F.coalesce("component", "point").alias("component"), F.explode("leaves").alias("leaf")))
    mixed = placed.groupBy("leaf").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low <> high").select("leaf")
    open_ = placed.join(mixed, "leaf")
    more = open_.alias("x").join(open_.alias("y"), (F.col("x.leaf") == F.col("y.leaf")) & (
        F.col("x.point") < F.col("y.point")) & (F.col("x.component") != F.col("y.component")) & _may_link(percent)).select(
        F.col("x.point").alias("a"), F.col("y.point").alias("b")).distinct()
    joined = components(links.union(_verified(more, points, every, percent)))
    return every.join(joined, F.col("point") == F.col("node"), "left").select(
        "row", "size", "point", F.when(F.col("size") > 0, F.coalesce("component", "point")).alias("component"))


def keep_one_of_each(documents: DataFrame, percent: int = 80, words_per_gram: int = 5) -> DataFrame:
    """The documents with one left of every group of similar ones: that with the least id, then the least text digest.

    Rows that repeat in id and text count as one. Texts travel once to be
    compared and once to be kept; only ids and digests do in between.
    """
    key = F.xxhash64("doc_id", "text")
    every = similar_documents(documents.select("doc_id", "text", key.alias("key")), ["doc_id", "key"], words_per_gram, percent)
    found = every.where("component is not null").select("component", F.struct(F.col("row.doc_id").isNull().alias("last"), "row.doc_id", "row.key").alias("order"))
    # Written first, so that the join can split a component that holds a large share of the documents.
    first = materialize(found.groupBy("component").agg(F.min("order").alias("first")))
    others = materialize(found.join(first, "component").where(F.col("order") != F.col("first")).select("order.key").distinct())
    repeated = materialize(every.groupBy("row.key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"))
    # Whole rows move only to meet the keys that go; the few that repeat are reduced apart from the rest.
    once = rows.join(others.union(repeated), "key", "left_anti")
    again = rows.join(repeated, "key", "left_semi").join(others, "key", "left_anti").dropDuplicates(["key"])
    return once.unionByName(again).select("row.*")


def similarity_components(spark: SparkSession, root: str) -> DataFrame:
    """The size of every document's set of three-word shingles and the least id among the documents it is linked to."""
    found = similar_documents(spark.read.parquet(f"{root}/documents.parquet"), ["doc_id"]).select(
        "row.doc_id", F.col("size").alias("n_shingles"), "component")
    # Written first, so that the join can split a component that holds a large share of the documents.
    least = materialize(found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least")))
    return found.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
