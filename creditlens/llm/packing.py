"""Packing of tokenised documents into training sequences of related text.

Documents look for related ones in the whole collection: two meet wherever they
share a pair of their weightiest BM25 terms, and follow the document they meet
most often. In the order this gives, they are cut into shards of bounded size,
each with an inverted index of its own whose term weights come from the whole
collection. A sequence starts with the longest piece left and takes the pieces
most like it by BM25 until it is full; the last piece is cut to fit and its
rest goes back into the pool, so only the last sequence of a shard needs
padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm import text as tx
from creditlens.llm.repeats import among
from creditlens.session import limit_batches, materialize

#: Tokens a shard holds on average.
SHARD_TOKENS = 400_000
#: Weightiest terms of a document; any two of them are a pair under which it meets others.
LEADING = 6
#: Distinct pieces of words whose tokens a worker process remembers.
REMEMBERED = 1_000_000
#: Saturation of repeated terms and weight of a piece's length in BM25.
K1, B = 1.2, 0.75
#: Stands between pieces that are encoded together; those that hold it themselves are encoded one by one.
BAR = "|"
#: The part of a word to which an ASCII character belongs: 1 letters, 2 a digit, 3 other signs; 0 for white space, controls and all other bytes.
KIND = np.zeros(256, np.uint8)
KIND[0x21:0x7F] = 3
KIND[ord("0"):ord("9") + 1] = 2
KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1


def find_pieces(column: pa.Array, lower: bool) -> tuple[tx.Words, np.ndarray]:
    """The words of each text, cut between ASCII characters of different parts, and which pieces are a single such part.

    Words with signs of suffixes and special tokens stay whole and as they
    are; elsewhere ``lower`` turns A-Z into lower case.
    """
    words = tx.find_words(column, tx.SPACED)
    kind, size = KIND[words.data], len(words.data)
    awkward = np.flatnonzero((words.data == ord("'")) | (words.data == ord("<")))
    if len(awkward):
        whole = np.unique(np.searchsorted(words.start, awkward, side="right") - 1)
        kind[tx.cover(words.start[whole], words.end[whole], size)] = 0
    start = np.zeros(size + 1, bool)
    start[1:size] = (kind[1:] > 0) & (kind[:-1] > 0) & ((kind[1:] != kind[:-1]) | (kind[1:] == 2))
    end = start.copy()
    start[words.start], end[words.end] = True, True
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    unknown = np.concatenate([[0], np.cumsum(kind == 0)])
    data = np.where(kind == 1, tx.LOWER[words.data], words.data) if lower else words.data
    return (tx.Words(data, words.offsets, start, end, np.searchsorted(start, words.offsets)),
            unknown[start] == unknown[end])


class Tokenizer:
    """Token ids of texts for a vocabulary that drops white space and marks word ends; a piece of a word is encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer as File
        self.file = File.from_file(path)
        upper, lower, bar = self._encoded(["A", "a", BAR])
        self.lower = np.array_equal(upper, lower)
        self.bar = bar[0] if len(bar) == 1 else None
        # How the vocabulary writes signs that it handles one at a time: ASCII, and Latin letters that don't combine with others.
        known = [chr(i) for i in range(0x21, 0x250) if i < 0x7F or chr(i).isalpha()]
        written = [self.file.pre_tokenizer.pre_tokenize_str(self.file.normalizer.normalize_str(c)) for c in known]
        self.written = {ord(c): parts[0][0] for c, parts in zip(known, written) if len(parts) == 1}
        self.letters = {chr(i) for i in self.written if chr(i).isalpha()}
        self.forget()

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.file.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, parts: list[str]) -> list[list[int]]:
        """The ids of single parts, each a run of letters, a digit or a run of other signs: only their merges are left to do."""
        merge, number = self.file.model.tokenize, attrgetter("id")
        return [list(map(number, merge(part))) for part in " ".join(parts).translate(self.written).split(" ")]

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of pieces encoded as one text with bars between, and how many each has; None where the bars don't add up."""
        ids = self._encoded([f" {BAR} ".join(words)])[0]
        bars = ids == self.bar
        sizes = np.diff(np.flatnonzero(bars), prepend=-1, append=len(ids)) - 1
        return (ids[~bars], sizes) if len(sizes) == len(words) else None

    def learn(self, prints: np.ndarray, words: list[bytes], simple: np.ndarray) -> None:
        """Encode new pieces, given with their fingerprints in order and whether each is a single part.

        Single parts need no more than their merges. Most others go many to a
        text; those that hold a bar are encoded by themselves.
        """
        texts = [word.decode() for word in words]
        kind = np.array([0 if part or self.letters.issuperset(text) else 1 + (self.bar is None or BAR in text)
                         for part, text in zip(simple.tolist(), texts)])
        order, found, sizes = np.argsort(kind, kind="stable"), [], []
        for k, of in enumerate(np.split(order, np.searchsorted(kind[order], [1, 2]))):
            for low in range(0, len(of), 1024):
                some = [texts[w] for w in of[low:low + 1024].tolist()]
                together = self._together(some) if k == 1 else None
                if together is None:
                    single = self._merged(some) if k == 0 else self._encoded(some)
                    together = (np.fromiter(chain.from_iterable(single), np.uint32), np.array(list(map(len, single)), np.int64))
                found.append(together[0])
                sizes.append(together[1])
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words)) + len(self.known)
        at = np.searchsorted(self.known, prints)
        self.place = np.insert(self.place, at, place)
        self.known = np.insert(self.known, at, prints)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each text start."""
        words, simple = find_pieces(column, self.lower)
        found = pa.array(words.fingerprints()).dictionary_encode()
        prints, back = found.dictionary.to_numpy(), found.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~among(prints, self.known))
        if len(new):
            new = new[np.argsort(prints[new])]
            place = np.empty(len(prints), np.int64)
            place[back] = np.arange(len(back))
            data, place = words.data.tobytes(), place[new]
            self.learn(prints[new], [data[a:b] for a, b in zip(words.start[place].tolist(), words.end[place].tolist())], simple[place])
        word = self.place[np.searchsorted(self.known, prints)][back]
        size = self.bounds[word + 1] - self.bounds[word]
        end = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(end[-1]) + np.repeat(self.bounds[word] - end[:-1], size)
        return self.ids[at], end[words.first]


@lru_cache(maxsize=1)
def loaded(vocabulary: str) -> Tokenizer:
    """The tokenizer of this worker process, which later tasks find with the words it has learnt."""
    return Tokenizer(vocabulary)


def folded(ids: np.ndarray) -> bytes:
    """Token ids with all their low halves before all high ones, which are mostly zero and compress to nothing."""
    return ids.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def unfolded(column: pa.Array) -> list[np.ndarray]:
    """The token ids of each row of a folded column."""
    halves = [np.frombuffer(v.as_buffer(), "<u2").reshape(2, -1) for v in column]
    return [low | high.astype("<u4") << 16 for low, high in halves]


def squeeze(rank: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compress the folded ids of each row, behind their size in bytes; this takes less than Spark's own compression.

    ``rank`` holds a number for each id, lowest for those that occur most, so
    that most of the numbers' upper bytes are alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = (planes(rank()[v]) for v in unfolded(batch.column("ids")))
            ids = [len(v).to_bytes(4, "little") + pa.compress(v, "zstd", asbytes=True) for v in numbers]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))
    return run


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with the lowest bytes of all before the next ones."""
    return numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def unsqueezed(column: pa.Array, rank: np.ndarray) -> list[np.ndarray]:
    """The token ids of each row of a squeezed column."""
    ids = np.empty(len(rank), "<u4")
    ids[rank] = np.arange(len(rank))
    whole = (pa.decompress(v[4:], int.from_bytes(v[:4], "little"), "zstd", asbytes=True) for v in column.to_pylist())
    return [ids[np.frombuffer(v, "u1").reshape(4, -1).T.copy().view("<u4")[:, 0]] for v in whole]


def tokenised(documents: DataFrame, carry: list[str], vocabulary: str, end_id: int) -> DataFrame:
    """The token ids of every text followed by ``end_id``, folded, in ``ids``."""
    def encode(column: pa.Array) -> list[pa.Array]:
        ids, first = loaded(vocabulary).encode(column)
        data = np.insert(ids, first[1:], end_id)
        bounds = (first + np.arange(len(first))).tolist()
        return [pa.array([folded(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())]
    return tx.annotate(documents, encode, "ids binary", carry)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token ids with the number of this task's documents that hold them."""
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids in unfolded(batch.column("ids")):
            if ids.max() >= len(total):
                total = np.pad(total, (0, int(ids.max())))
            total[ids] += 1  # once for each distinct id
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["token", "holders"])


def _meetings(weight: Callable[[], np.ndarray], mean: float) -> Callable:
    """Each document's ``place`` in an order by its two weightiest terms, and the ``pairs`` of its leading terms."""
    first, second = np.triu_indices(LEADING, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
            pieces = unfolded(batch.column("ids"))
            length = np.array([len(p) for p in pieces])
            owned, often = np.unique(np.repeat(np.arange(len(pieces)), length) << 32 | np.concatenate(pieces), return_counts=True)
            owner, term = owned >> 32, owned & 0xFFFFFFFF
            score = weight()[term] * often / (often + K1 * (1 - B + B * length[owner] / mean))
            order = np.lexsort((-score, owner))  # stable: equal scores stay in the order of their terms
            order = order[score[order] > 0]
            owner, term = owner[order], term[order]
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            leading = np.full((len(pieces), LEADING), -1)
            leading[owner[rank < LEADING], rank[rank < LEADING]] = term[rank < LEADING]
            place = (leading[:, 0] & 0xFFFFF) << 43 | (leading[:, 1] & 0xFFFFF) << 23 | batch.column("content").to_numpy() & 0x7FFFFF
            a, b = leading[:, first], leading[:, second]
            known = np.minimum(a, b) >= 0
            pairs = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(known.sum(1))]), pa.int32()),
                pa.array((np.minimum(a, b) << 32 | np.maximum(a, b))[known]))
            yield pa.RecordBatch.from_arrays([batch.column("order"), pa.array(place), pairs], names=["order", "place", "pairs"])
    return run


def related_shards(tokens: DataFrame, weight: Callable[[], np.ndarray], mean: float, most: int) -> DataFrame:
    """The ``shard`` of every document, known by its ``order``, such that related ones share it.

    A shard has ``most`` documents or fewer.

    ``weight`` holds the weight of every token, 0 for those that only one
    document holds. Under each pair of leading terms the document that comes
    first by place leads; every document goes to the one that leads it under
    most pairs. A group too large for a shard is cut by its members' places.
    """
    met = materialize(tokens.select("order", F.xxhash64("ids").alias("content"), "ids").mapInArrow(
        _meetings(weight, mean), "order long, place long, pairs array<long>"))
    pairs = met.select("place", F.explode("pairs").alias("pair"))
    leaders = pairs.groupBy("pair").agg(F.min("place").alias("leader"), F.max("place").alias("last")).where("leader < last")
    chosen = pairs.join(leaders, "pair").groupBy("place", "leader").agg(F.count(F.lit(1)).alias("often")).groupBy(
        "place").agg(F.max_by("leader", F.struct("often", -F.col("leader"))).alias("leader"))
    near = met.select("order", "place").distinct().join(chosen, "place", "left").select(
        "order", "place", F.coalesce("leader", "place").alias("leader"))
    # The number of a row has the partition's number above 33 bits for the place in it.
    row = F.monotonically_increasing_id()
    return materialize(near.repartitionByRange("leader", "place", "order").sortWithinPartitions("leader", "place", "order").select(
        "order", row.alias("row")).select("order", (F.shiftright("row", 33) * (1 << 20) + F.expr(
            f"(row & {(1 << 33) - 1}) div {most}")).alias("shard")))


class Index:
    """Inverted index of the pieces of one shard."""

    def __init__(self, pieces: list[np.ndarray], weight: np.ndarray):
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        pairs, often = np.unique(np.concatenate(pieces).astype(np.int64) << 32 | owner, return_counts=True)
        self.term, self.piece = pairs >> 32, pairs & 0xFFFFFFFF
        length = np.bincount(owner, minlength=len(pieces))
        norm = K1 * (1 - B + B * length / length.mean())
        self.score = weight[self.term] * often * (K1 + 1) / (often + norm[self.piece])
        self.size = len(pieces)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.term))])

    def like(self, ids: np.ndarray) -> np.ndarray:
        """BM25 score of every piece for the distinct terms of ``ids``."""
        terms = np.unique(ids)
        low = self.first[terms]
        size = self.first[terms + 1] - low
        at = np.arange(size.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        return np.bincount(self.piece[at], self.score[at], self.size)


def pack(pieces: list[np.ndarray], weight: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, length) that hold every token of ``pieces`` once."""
    start = np.array([len(p) // window * window for p in pieces])
    sequences = [[(i, at, window)] for i, whole in enumerate(start) for at in range(0, whole, window)]
    left = np.array([len(p) for p in pieces]) - start
    index = Index([p[s:] if len(p) > s else p[:1] for p, s in zip(pieces, start)], weight)
    while left.any():
        seed = int(np.argmax(left))
        order = np.argsort(-index.like(pieces[seed][start[seed]:]), kind="stable")
        order = np.concatenate([[seed], order[(left[order] > 0) & (order != seed)]])
        before = np.cumsum(left[order]) - left[order]
        order, before = order[before < window], before[before < window]
        size = np.minimum(left[order], window - before)
        sequence = list(zip(order.tolist(), start[order].tolist(), size.tolist()))
        start[order] += size
        left[order] -= size
        sequences.append(sequence)
    return sequences


def _pack_shard(weight: Callable[[], np.ndarray], rank: Callable[[], np.ndarray], window: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        pieces = unsqueezed(table.column("ids"), rank())
        order = np.lexsort((np.array([len(p) for p in pieces]), table.column("order").to_numpy()))
        table, pieces = table.select(["row"]).take(pa.array(order)), [pieces[i] for i in order]
        rows = [(i, start, size, number, offset)
                for number, sequence in enumerate(pack(pieces, weight(), window))
                for (i, start, size), offset in zip(sequence, np.cumsum([0, *(s for _, _, s in sequence)]).tolist())]
        document, start, size, number, offset = (np.array(c, np.int64) for c in zip(*rows))
        ids = [pieces[i][a:a + n].tobytes() for i, a, n in zip(document, start, size)]
        return pa.table({
            "row": table.column("row").take(pa.array(document)), "start": start, "length": size,
            "doc_tokens": np.array([len(p) for p in pieces])[document],
            "sequence_id": (key[0].as_py() << 24) + number, "offset": offset, "ids": pa.array(ids, pa.binary())})
    return run


def pack_documents(documents: DataFrame, carry: list[str], vocabulary: str, end_id: int = 1, window: int = 2048,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: ``row`` (the columns in ``carry``), ``start``
    (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian
    32-bit). Null and empty texts consist of ``end_id`` alone; repeated rows
    are packed as often as they occur.
    """
    spark = documents.sparkSession
    tokens = materialize(tokenised(documents, carry, vocabulary, end_id).withColumns(
        {"order": F.xxhash64("row", "ids"), "length": F.octet_length("ids") / 4}), "zstd")
    total = tokens.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("tokens")).first()
    held = tokens.select("ids").mapInArrow(_holders, "token long, holders long").groupBy("token").agg(
        F.sum("holders").alias("holders")).toArrow()  # as many rows as the vocabulary has tokens, at most
    holders = np.zeros(max(held.column("token").to_pylist(), default=0) + 1)
    holders[held.column("token").to_numpy()] = held.column("holders").to_numpy()
    weight = spark.sparkContext.broadcast(np.log1p((total.n - holders + 0.5) / (holders + 0.5)))
    common = spark.sparkContext.broadcast(np.where(holders > 1, weight.value, 0))
    shards = 1 + int((total.tokens or 0) // shard_tokens)
    tokens = tokens.drop("length")
    rank = spark.sparkContext.broadcast(np.argsort(np.argsort(-holders, kind="stable")).astype(np.uint32))
    squeezed = tokens.mapInArrow(squeeze(lambda: rank.value), tokens.schema)
    if shards > 1:
        tokens = squeezed.join(related_shards(
            tokens, lambda: common.value, total.tokens / total.n, -(-total.n // shards)), "order")
    else:
        tokens = squeezed.withColumn("shard", F.lit(0))
    schema = T.StructType([tokens.schema["row"], *T.StructType.fromDDL(
        "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")])
    return tokens.groupBy("shard").applyInArrow(
        _pack_shard(lambda: weight.value, lambda: rank.value, window), schema)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    limit_batches(spark)
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), ["doc_id"], vocabulary)
    return packed.select("row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
