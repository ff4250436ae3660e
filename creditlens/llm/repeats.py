"""Exact repeats of a fixed length across a whole collection, found in three exchanges of fingerprints.

Documents are dealt into chunks that a task can hold, with similar documents
together. Chunks and shards then talk to each other:

1. every chunk sends short fingerprints of its probes to the shard that owns
   each fingerprint; the shard answers which were seen in two places;
2. around those hits, the chunk sends long fingerprints of every window that
   could be a repeat; the shard answers which windows were seen only once;
3. the windows left over are the repeats, and the chunk cuts them out.

A chunk sends each fingerprint once however often it holds it, so a passage
found in every document costs one entry per chunk and no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm import text as tx

#: Text bytes of a chunk, which one task holds at a time.
CHUNK_BYTES = 8 << 20
MESSAGES = "shard long, chunk long, phase int, keys binary"


@dataclass(frozen=True)
class Scheme:
    """What a repeat is made of, and which of its parts are compared first.

    ``length`` units make a repeat and ``probe`` units a probe. ``anchor``
    flags, for a position modulo its length, where probes are indexed; with
    ``sparse`` only those are looked up as well, otherwise every position is.
    ``parse`` gives the unit codes and document bounds of a column of texts,
    and ``cut`` what is left of each text without the flagged units. The
    anchors must be such that two equal runs of ``length`` units hold equal
    probes at the same distance from their starts, at least one an anchor.
    """

    length: int
    probe: int
    anchor: np.ndarray
    sparse: bool
    parse: Callable[[pa.Array], tuple[object, np.ndarray, np.ndarray]]
    cut: Callable[[object, np.ndarray], list[bytes]]

    def probes(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start, prints = tx.windows(codes, first, self.probe)
        base = np.repeat(first[:-1], np.diff(first))
        anchor = self.anchor[(start - base[start]) % len(self.anchor)]
        return (start[anchor], prints[anchor], anchor[anchor]) if self.sparse else (start, prints, anchor)


def split(prints: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each fingerprint, and the 30 other bits that are compared first."""
    return (prints >> np.uint64(32)) % np.uint64(shards), (prints & np.uint64((1 << 30) - 1)) << np.uint64(2)


def send(chunk: int, phase: int, shard: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shard, kind="stable")
    shard, keys = shard[order], keys[order]
    cuts = np.flatnonzero(np.diff(shard, prepend=-1)) if len(shard) else np.zeros(0, int)
    rows = [part.tobytes() for part in np.split(keys, cuts[1:])] if len(cuts) else []
    n = len(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[cuts].astype(np.int64)), pa.array(np.full(n, chunk, np.int64)),
         pa.array(np.full(n, phase, np.int32)), pa.array(rows, pa.binary())], names=["shard", "chunk", "phase", "keys"])


def fold(keys: np.ndarray, flag_bits: int) -> np.ndarray:
    """Distinct keys with the flags of their copies joined; the lowest flag is set on keys held more than once."""
    if not len(keys):
        return keys
    keys = np.sort(keys)
    plain = keys >> keys.dtype.type(flag_bits)
    start = np.flatnonzero(np.concatenate([[True], plain[1:] != plain[:-1]]))
    folded = np.bitwise_or.reduceat(keys, start)
    folded[np.diff(start, append=len(keys)) > 1] |= keys.dtype.type(1)
    return folded


def slices(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in table.to_batches():
        yield from tx.text_slices(batch, batch.schema.get_field_index("text"))


def _ask_probes(scheme: Scheme, shards: int) -> Callable:
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        found = []
        for part in slices(table):
            _, codes, first = scheme.parse(part.column("text"))
            _, prints, anchor = scheme.probes(codes, first)
            shard, short = split(prints, shards)
            found.append(shard << np.uint64(32) | short | anchor.astype(np.uint64) << np.uint64(1))
        keys = fold(np.concatenate(found) if found else np.zeros(0, np.uint64), 2)
        return pa.Table.from_batches([send(key[0].as_py(), 1, (keys >> np.uint64(32)).astype(np.int64),
                                            keys.astype(np.uint32))])
    return ask


def answer_keys(flag_bits: int, dtype: type, reply_repeated: bool) -> Callable:
    """A shard's answer to each chunk: the keys it sent that lie in two places, or those that do not."""
    def answer(key: tuple, table: pa.Table) -> pa.Table:
        chunks = table.column("chunk").to_numpy()
        parts = [np.frombuffer(k.as_buffer(), dtype) for k in table.column("keys")]
        owner, keys = np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        plain = keys >> dtype(flag_bits)
        start = np.flatnonzero(np.concatenate([[True], plain[1:] != plain[:-1]]))
        size = np.diff(start, append=len(keys))
        joined = np.bitwise_or.reduceat(keys, start)
        repeated = (size > 1) | (joined & dtype(1) > 0)
        if flag_bits > 1:
            repeated &= joined & dtype(2) > 0
        chosen = np.repeat(repeated == reply_repeated, size)
        owner, plain = owner[chosen], plain[chosen] << dtype(flag_bits)
        shard = key[0].as_py()
        order = np.argsort(owner, kind="stable")
        owner, plain = owner[order], plain[order]
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        rows = [part.tobytes() for part in np.split(plain, cuts[1:])] if len(cuts) else []
        n = len(rows)
        return pa.table({"shard": np.full(n, shard, np.int64), "chunk": chunks[owner[cuts]].astype(np.int64),
                         "phase": np.full(n, 1 if reply_repeated else 2, np.int32), "keys": pa.array(rows, pa.binary())})
    return answer


def _candidates(scheme: Scheme, shards: int, codes: np.ndarray, first: np.ndarray,
                hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of all windows that hold a probe seen in two places."""
    start, prints, _ = scheme.probes(codes, first)
    shard, short = split(prints, shards)
    probe = start[among(shard << np.uint64(32) | short, hits)]
    near = tx.cover(np.maximum(probe - (scheme.length - scheme.probe), 0), probe + 1, len(codes))
    start, prints = tx.windows(codes, first, scheme.length)
    return start[near[start]], prints[near[start]]


def among(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(keys), bool)
    return table[np.minimum(np.searchsorted(table, keys), len(table) - 1)] == keys


def hit_table(answers: pa.Table) -> np.ndarray:
    """The answers of the first phase as one sorted table of shard and key."""
    found = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(shard << 32) for shard, phase, k in zip(
        *(answers.column(c).to_pylist() for c in ("shard", "phase", "keys"))) if phase == 1]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _ask_windows(scheme: Scheme, shards: int) -> Callable:
    def ask(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        hits, found = hit_table(answers), [np.zeros(0, np.uint64)]
        for part in slices(table) if len(hits) else ():
            _, codes, first = scheme.parse(part.column("text"))
            found.append(_candidates(scheme, shards, codes, first, hits)[1] & ~np.uint64(1))
        keys = fold(np.concatenate(found), 1)
        return pa.Table.from_batches([send(key[0].as_py(), 2, (keys >> np.uint64(32)) % np.uint64(shards), keys)])
    return ask


def _cut(scheme: Scheme, shards: int) -> Callable:
    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        hits = hit_table(answers)
        single = [np.frombuffer(k, np.uint64) for phase, k in zip(
            answers.column("phase").to_pylist(), answers.column("keys").to_pylist()) if phase == 2]
        single = np.sort(np.concatenate(single)) if single else np.zeros(0, np.uint64)
        out = []
        for part in slices(table):
            units, codes, first = scheme.parse(part.column("text"))
            start, prints = _candidates(scheme, shards, codes, first, hits)
            start = start[~among(prints & ~np.uint64(1), single)]
            removed = tx.cover(start, start + scheme.length, len(codes))
            spans = np.searchsorted(tx.runs(removed, first)[0], first)
            total = np.concatenate([[0], np.cumsum(removed)])[first]
            out.append(pa.RecordBatch.from_arrays(
                [part.column("row"), *(pa.array(np.diff(x).astype(np.int64)) for x in (first, total, spans)),
                 pa.array(scheme.cut(units, removed), pa.binary())], names=["row", "n_units", "n_removed", "n_spans", "kept"]))
        return pa.Table.from_batches(out)
    return cut


def _least_probe(scheme: Scheme) -> Callable[[pa.Array], list[pa.Array]]:
    """The least fingerprint of each text's probes, which similar texts mostly share, and the text's size."""
    def least(column: pa.Array) -> list[pa.Array]:
        _, codes, first = scheme.parse(column)
        start, prints = tx.windows(codes, first, scheme.probe)
        document = np.searchsorted(first, start, side="right") - 1
        bounds = np.searchsorted(document, np.arange(len(column)))
        out = np.arange(len(column), dtype=np.uint64)
        filled = np.diff(bounds, append=len(start)) > 0
        if filled.any():
            out[filled] = np.minimum.reduceat(prints, bounds[filled])
        return [pa.array(out.view(np.int64)), pa.array(np.diff(tx.text_bytes(column)[1]))]
    return least


def deal(documents: DataFrame, similarity: Callable[[pa.Array], list[pa.Array]], carry: list[str],
         chunk_bytes: int) -> tuple[DataFrame, int]:
    """Deal documents into chunks: similar ones together, groups too large for a chunk over several.

    ``similarity`` gives each text a number that similar texts mostly share,
    and its size. Returns the rows with their chunk, and the number of chunks.
    """
    spark = documents.sparkSession
    keyed = tx.annotate(documents.select(F.struct(*carry).alias("row"), F.col("text").cast("string")),
                        similarity, "near long, bytes long", ["row", "text"])
    groups = keyed.groupBy("near").agg(F.sum("bytes").alias("bytes"))
    size = groups.agg(F.sum("bytes").alias("b")).first().b or 0
    chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // chunk_bytes)
    # At most one group per chunk can hold more than a chunk's share, which bounds the broadcast table.
    share = max(1, size // chunks)
    large = groups.where(F.col("bytes") > share).select("near", F.ceil(F.col("bytes") / share).alias("parts"))
    part = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1)))
    dealt = keyed.join(F.broadcast(large), "near", "left").select(
        F.pmod(F.xxhash64("near", part), F.lit(chunks)).alias("chunk"), "row.row", "row.text")
    return dealt, chunks


def remove_repeats(documents: DataFrame, scheme: Scheme, carry: list[str], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut every unit covered by a run of ``scheme.length`` units that also starts elsewhere.

    Elsewhere may be the same document; runs never cross documents and are
    judged on the input. Returns ``row`` (the columns in ``carry``),
    ``n_units``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining UTF-8 bytes), one row per input row. Null and
    empty texts have no units; repeated rows are copies of one another.
    """
    dealt, shards = deal(documents, _least_probe(scheme), carry, chunk_bytes)
    asked = dealt.groupBy("chunk").applyInArrow(_ask_probes(scheme, shards), MESSAGES)
    hits = asked.groupBy("shard").applyInArrow(answer_keys(2, np.uint32, True), MESSAGES)
    asked = dealt.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(_ask_windows(scheme, shards), MESSAGES)
    single = asked.groupBy("shard").applyInArrow(answer_keys(1, np.uint64, False), MESSAGES)
    answers = hits.union(single)
    schema = T.StructType([dealt.schema["row"], *T.StructType.fromDDL(
        "n_units long, n_removed long, n_spans long, kept binary")])
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _cut(scheme, shards), schema)
