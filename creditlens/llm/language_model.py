"""Log-probabilities of texts under an n-gram model learnt from the whole collection.

The model is a weighted automaton. Its states are the contexts seen in
training. An arc reads one word and carries the smoothed log-probability of
the n-gram that it completes; a state without an arc for the next word is left
through its failure arc, which carries the price of backing off to the context
without its first word. A text is read once from left to right.

No task needs the whole automaton. Texts are dealt into chunks; a chunk asks
for the counts of the n-grams that it shares with others, builds the part of the automaton
that its texts can reach, and reads them. Counts are kept in shards of bounded
size that grow in number with the collection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm import text as tx

#: Text bytes of a chunk, which one task holds at a time.
CHUNK_BYTES = 4 << 20
#: Words of the longest n-grams.
ORDER = 3
#: How many observations the shorter context's prediction is worth.
PRIOR = 500.0
#: Words that one lane of the traversal reads.
LANE = 256
QUESTIONS = "shard long, chunk long, size int, keys binary, counts binary"
ANSWERS = "shard long, chunk long, size int, n long, shared binary, counts binary"
#: Bits that tell the n-grams of a shard apart. A shard holds a few million, so two of them clash as rarely at any size.
KEY_BITS = 48
_END = np.uint64(0x5851F42D4C957F2D)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as their low bytes first, then the next ones, without bytes that are zero throughout."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<u8").ravel()


class Grams:
    """The n-grams of a chunk of texts, size by size.

    ``keys[k]`` are the distinct fingerprints of those with ``k`` tokens, in
    order, and ``at[k][i]`` is the one that starts at token ``i`` (-1 where the
    text ends before). ``first`` bounds the tokens of each text, its end token
    included. ``counts`` hold occurrences in training and ``shared`` whether
    another chunk holds an n-gram too, once :meth:`learn` has been told.
    """

    def __init__(self, table: pa.Table, shards: int):
        codes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for batch in table.select(["text"]).to_batches():
            for part in tx.text_slices(batch, 0):
                words = tx.find_words(part.column(0), tx.SPACED)
                codes.append(np.insert(words.fingerprints(lower=True), words.first[1:], _END))
                sizes.append(words.counts() + 1)
        self.codes, self.first = np.concatenate(codes), np.cumsum(np.concatenate(sizes))
        self.dropped = np.uint64(max(0, 64 - KEY_BITS - shards.bit_length()))
        self.trained = np.repeat(table.column("trained").to_numpy(zero_copy_only=False), np.diff(self.first))
        self.keys, self.at, self.counts, self.shared, self.asked = ({} for _ in range(5))

    def add(self, size: int) -> None:
        """Find the n-grams of ``size`` tokens, and those whose counts must be asked for.

        What no other chunk holds is not part of anything that another chunk holds, so
        the counts of longer n-grams around it are known here.
        """
        start, prints = tx.windows(self.codes, self.first, size)
        self.keys[size], place, where = np.unique(prints >> self.dropped << self.dropped, return_index=True, return_inverse=True)
        self.at[size] = np.full(len(self.codes), -1, np.int32)
        self.at[size][start] = where
        self.counts[size] = np.bincount(where, self.trained[start], len(place)).astype(np.int64)
        self.shared[size] = np.zeros(len(place), bool)
        self.asked[size] = np.arange(len(place))
        if size > 2:
            shared, shorter, start = self.shared[size - 1], self.at[size - 1], start[place]
            self.asked[size] = np.flatnonzero(shared[shorter[start]] & shared[shorter[start + 1]])

    def learn(self, size: int, answers: pa.Table) -> None:
        """Take over what the shards know, with or without the counts of the whole collection."""
        answers = answers.filter(pc.equal(answers.column("size"), size)).sort_by("shard")
        self.shared[size][self.asked[size]] = np.concatenate([np.zeros(0, bool), *(
            np.unpackbits(np.frombuffer(c.as_buffer(), np.uint8), count=n) for c, n in zip(answers.column("shared"), answers.column("n").to_pylist()))])
        if "counts" in answers.column_names:
            self.counts[size][self.asked[size]] = np.concatenate(
                [np.zeros(0, np.uint64), *(unpack(c.as_buffer()) for c in answers.column("counts"))])


@dataclass
class Automaton:
    """States are n-grams, numbered from the shortest; the last state is the empty context.

    ``arc`` holds, in order, state times the number of states plus word.
    """

    arc: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    failure: np.ndarray
    failure_weight: np.ndarray
    memory: int

    @classmethod
    def build(cls, grams: Grams, tokens: int, distinct: int, prior: float) -> Automaton:
        """Smoothed weights of the n-grams with a count: observations plus ``prior`` times the shorter context's prediction."""
        sizes, base = list(grams.keys), np.cumsum([0, *map(len, grams.keys.values())])
        root, floor = int(base[-1]), tokens + 0.5 * (distinct + 1)
        failure, back_off = np.full(root + 1, root), np.full(root + 1, 0.5 / floor)
        arcs, weights, targets, shorter_chance = [], [], [], None
        for size, offset in zip(sizes, base):
            at, counts = grams.at[size], grams.counts[size]
            start = np.zeros(len(counts), np.int64)
            start[at[at >= 0]] = np.flatnonzero(at >= 0)
            if size == 1:
                state, chance = np.full(len(counts), root), (counts + 0.5) / floor
            else:
                before, after = grams.at[size - 1][start], grams.at[size - 1][start + 1]
                chance = (counts + prior * shorter_chance[after]) / (grams.counts[size - 1][before] + prior)
                state = before + base[size - 2]
                failure[offset:offset + len(counts)] = after + base[size - 2]
            back_off[offset:offset + len(counts)] = prior / (counts + prior)
            seen = np.flatnonzero(counts)
            arcs.append(state[seen] * (root + 1) + grams.at[1][start[seen] + size - 1])
            weights.append(np.log10(chance[seen]))
            targets.append(seen + offset if size < sizes[-1] else failure[seen + offset])
            shorter_chance = chance
        arcs = np.concatenate(arcs)
        order = np.argsort(arcs)
        return cls(arcs[order], np.concatenate(weights)[order], np.concatenate(targets)[order], failure,
                   np.log10(back_off), len(sizes) - 1)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in every state: the next states and the log-probabilities of the words."""
        state, gain, root = state.copy(), np.zeros(len(state)), len(self.failure) - 1
        left = np.arange(len(state))
        while len(left):
            now = state[left]
            wanted = now * (root + 1) + word[left]
            arc = np.minimum(np.searchsorted(self.arc, wanted), len(self.arc) - 1) if len(self.arc) else None
            found = self.arc[arc] == wanted if len(self.arc) else np.zeros(len(left), bool)
            gain[left] += self.failure_weight[now]
            state[left] = self.failure[now]
            if found.any():
                gain[left[found]] += self.weight[arc[found]] - self.failure_weight[now[found]]
                state[left[found]] = self.target[arc[found]]
            left = left[~found & (now != root)]
        return state, gain

    def read(self, word: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log-probability of each text.

        Many lanes read at the same time. Each starts in the empty context, a few words
        before the first that it scores, which is all that a state remembers.
        """
        lanes = -(-np.diff(first) // LANE)
        text = np.repeat(np.arange(len(lanes)), lanes)
        begin = first[text] + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        end = np.minimum(begin + LANE, first[text + 1])
        now = np.maximum(begin - self.memory, first[text])
        state, total = np.full(len(text), len(self.failure) - 1), np.zeros(len(text))
        lane = np.flatnonzero(now < end)
        while len(lane):
            state[lane], gain = self.step(state[lane], word[now[lane]])
            total[lane] += np.where(now[lane] >= begin[lane], gain, 0)
            now[lane] += 1
            lane = lane[now[lane] < end[lane]]
        return np.bincount(text, total, len(lanes))


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's stretch of the sorted fingerprints starts and ends."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))


def _questions(grams: Grams, sizes: list[int], chunk: int, shards: int) -> pa.Table:
    rows = []
    for size in sizes:
        keys, counts = (x[grams.asked[size]] for x in (grams.keys[size], grams.counts[size]))
        bounds = shard_bounds(keys, shards).tolist()
        rows += [(shard, chunk, size, pack(np.diff(keys[a:b] >> grams.dropped, prepend=np.uint64(0))), pack(counts[a:b]))
                 for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
    columns = list(zip(*rows)) or [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["shard", "chunk", "size", "keys", "counts"])


def _ask_short(order: int, shards: int) -> Callable:
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """A chunk's words and pairs, with their counts in it."""
        grams, sizes = Grams(table, shards), list(range(1, min(order, 2) + 1))
        for size in sizes:
            grams.add(size)
        return _questions(grams, sizes, key[0].as_py(), shards)
    return ask


def _ask_longer(size: int, shards: int) -> Callable:
    def ask(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """A chunk's n-grams of one size that other chunks may hold."""
        grams = Grams(table, shards)
        for shorter in range(2, size):
            grams.add(shorter)
            grams.learn(shorter, answers)
        grams.add(size)
        return _questions(grams, [size], key[0].as_py(), shards)
    return ask


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """For each chunk that asked: the counts of its n-grams over all chunks, and flags for those another chunk holds."""
    keys = [np.cumsum(unpack(k.as_buffer())) for k in table.column("keys")]
    counts = np.concatenate([unpack(c.as_buffer()) for c in table.column("counts")])
    where = np.unique(np.concatenate(keys), return_inverse=True)[1]
    bounds = np.cumsum([len(k) for k in keys])[:-1]
    told = np.split(np.bincount(where, counts).astype(np.int64)[where], bounds)
    shared = np.split((np.bincount(where) > 1)[where], bounds)
    return pa.table({
        **{c: table.column(c) for c in ("shard", "chunk", "size")}, "n": pa.array([len(k) for k in keys], pa.int64()),
        "shared": pa.array([np.packbits(x).tobytes() for x in shared], pa.binary()), "counts": pa.array(map(pack, told), pa.binary())})


def _score(order: int, shards: int, tokens: int, distinct: int, prior: float) -> Callable:
    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(table, shards)
        for size in range(1, order + 1):
            grams.add(size)
            grams.learn(size, answers)
        seen, text = grams.counts[1][grams.at[1]], np.repeat(np.arange(len(table)), np.diff(grams.first))
        base = np.log10((seen + 0.5) / (tokens + 0.5 * (distinct + 1)))
        found = Automaton.build(grams, tokens, distinct, prior).read(grams.at[1], grams.first)
        return pa.table({"row": table.column("row"), "n_tokens": np.diff(grams.first),
                         "n_known": np.bincount(text, seen > 0, len(table)).astype(np.int64),
                         "base_score": np.bincount(text, base, len(table)), "score": found})
    return score


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.text_slices(batch, 0, CHUNK_BYTES):
            words = tx.find_words(part.column(0), tx.SPACED)
            word, times = np.unique(words.fingerprints(lower=True), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(word, _END).view(np.int64)),
                                              pa.array(np.append(times, len(part)))], names=["word", "times"])


@dataclass(frozen=True)
class Scores:
    """Scored rows, and how many tokens and distinct tokens the model learnt from."""

    rows: DataFrame
    train_tokens: int
    distinct_tokens: int


def score_texts(documents: DataFrame, trained: Column, carry: list[str], *, text: str = "text", order: int = ORDER,
                prior: float = PRIOR, chunk_bytes: int = CHUNK_BYTES) -> Scores:
    """Log10-probabilities of all texts under a model of those for which ``trained`` holds.

    Tokens are the words of a text (A-Z in lower case) and one end. Rows hold
    ``row`` (the columns in ``carry``), ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` (of single tokens) and ``score`` (of the
    automaton). Null and empty texts consist of their end alone; rows where
    ``trained`` is null are not learnt from; repeated rows count each time. Runs
    one job for the size of the vocabulary.
    """
    frame = documents.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                             F.col(f"`{text}`").cast("string").alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    size = frame.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    learnt = frame.where("trained").select("text").mapInArrow(_vocabulary, "word long, times long").agg(
        F.sum("times").alias("tokens"), F.count_distinct("word").alias("distinct")).first()
    tokens, distinct = learnt.tokens or 0, learnt.distinct
    chunks = 1 + size // chunk_bytes
    dealt = frame.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)))
    shards = 1 + chunks // 2
    answers = dealt.groupBy("chunk").applyInArrow(_ask_short(order, shards), QUESTIONS).groupBy("shard").applyInArrow(_answer, ANSWERS)
    for size in range(3, order + 1):
        shared = answers.where("size > 1").drop("counts")
        asked = dealt.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(_ask_longer(size, shards), QUESTIONS)
        answers = answers.union(asked.groupBy("shard").applyInArrow(_answer, ANSWERS))
    schema = T.StructType([dealt.schema["row"], *T.StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double")])
    rows = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(order, shards, tokens, distinct, prior), schema)
    return Scores(rows, tokens, distinct)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out of training by a hash of the id."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(documents, ~held_out, ["doc_id"])
    return scores.rows.select("row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 5 == 1, F.lit(False)).alias("held_out"),
                              "n_tokens", "n_known", F.lit(scores.train_tokens).cast("long").alias("train_tokens"),
                              "base_score", "score")
