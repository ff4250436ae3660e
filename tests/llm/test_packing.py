import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm.packing import Index, Tokenizer as Encoder, folded, pack_documents, squeeze, unsqueezed

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("window,shard_tokens", [(2048, 400_000), (64, 500)])
def test_every_token_is_packed_once(spark, odd_documents, window, shard_tokens):
    more = [(90, "don't <|endoftext|> stop here\x1c now", "x", 0, "r"), (92, "odd<|startoftext|>word <|startoftext|>", "x", 0, "r"),
            (91, "é 日本語 ΣΑΣ", "x", 0, "r")]
    documents = odd_documents.union(spark.createDataFrame(more, odd_documents.schema))
    rows = pack_documents(documents, ["doc_id", "text"], VOCABULARY, 1, window, shard_tokens).collect()
    plain, found, sequences = Tokenizer.from_file(VOCABULARY), defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        found[row.row].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for text, pieces in ((k.text, sorted(v)) for k, v in found.items() if k.doc_id is not None):
        ids = [i for _, piece, _ in pieces for i in piece]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(total == len(ids) for *_, total in pieces)
    assert sum(len(v) for k, v in found.items() if k.doc_id is None) >= 2
    assert len(found) == documents.distinct().count()
    for parts in sequences.values():
        ends = np.cumsum([0] + [size for _, size in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= window


def test_parts_of_words_are_encoded_once():
    # Made-up texts: signs, digits and capitals make new words of parts that are already known.
    rng = random.Random(2)
    signs = [*"aZb09.,-!'<>|é日\u0301²ΣςSs\x1c\x85\xa0 \n_", "'s", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    encoder, plain = Encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    ids, first = encoder.encode(pa.array(texts))
    for text, low, high in zip(texts, first[:-1], first[1:]):
        assert ids[low:high].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    encoder.forget()
    encoder.encode(pa.array(["word, Word. (word) 12 21 word12", "wOrd-word; 2112"]))
    assert len(encoder.known) == len({"word", ",", ".", "(", ")", "1", "2", "-", ";"})


def test_ids_take_less_room_when_moved():
    rng = np.random.default_rng(3)
    ids = [rng.zipf(1.3, 3000).clip(max=49_000).astype(np.uint32), np.array([1], np.uint32)]
    batch = pa.RecordBatch.from_pydict({"ids": pa.array([folded(i) for i in ids], pa.binary())})
    rank = np.arange(50_000, dtype=np.uint32)[::-1]
    moved = next(squeeze(lambda: rank)(iter([batch]))).column("ids")
    assert all(np.array_equal(a, b) for a, b in zip(unsqueezed(moved, rank), ids, strict=True))
    rank = np.arange(50_000, dtype=np.uint32)
    moved = next(squeeze(lambda: rank)(iter([batch]))).column("ids")
    assert len(moved[0].as_py()) < 0.9 * len(pa.compress(folded(ids[0]), "lz4_raw", asbytes=True))


def test_common_ids_take_least_room_wherever_they_stand_in_the_vocabulary():
    rng = np.random.default_rng(4)
    place = rng.permutation(50_000).astype(np.uint32)
    ids = place[rng.zipf(1.3, 3000).clip(max=49_000)]
    batch = pa.RecordBatch.from_pydict({"ids": pa.array([folded(ids)], pa.binary())})
    rank = np.argsort(place).astype(np.uint32)
    moved = next(squeeze(lambda: rank)(iter([batch]))).column("ids")
    assert np.array_equal(unsqueezed(moved, rank)[0], ids)
    assert len(moved[0].as_py()) < 0.9 * len(pa.compress(folded(ids), "zstd", asbytes=True))


def test_like_pieces_score_highest():
    pieces = [np.array(p, np.uint32) for p in ([1, 2, 3, 4], [1, 2, 3, 5], [6, 7, 8, 9], [1, 6, 7, 7])]
    scores = Index(pieces, np.ones(10)).like(pieces[0])
    assert scores.argsort()[::-1].tolist()[:3] == [0, 1, 3] and scores[2] == 0


def test_related_documents_meet_across_many_shards(spark):
    # Made-up texts: the two of a pair share a few words of their own among words that all texts use.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7))
    everyday, texts = [word() for _ in range(300)], []
    for pair in range(300):
        topic = [word() for _ in range(12)]
        for _ in range(2):
            words = rng.sample(topic, 9) * 2 + rng.choices(everyday, k=40)
            rng.shuffle(words)
            texts.append((pair, " ".join(words)))
    documents = spark.createDataFrame(texts, "topic long, text string")
    sequences = defaultdict(list)
    rows = pack_documents(documents, ["topic", "text"], VOCABULARY, 1, 256, 4000).collect()
    assert len({row.sequence_id >> 24 for row in rows}) > 20
    for row in rows:
        sequences[row.row.topic, row.row.text].append(row.sequence_id)
    met = defaultdict(list)
    for (topic, _), found in sequences.items():
        met[topic].append(set(found))
    assert sum(bool(a & b) for a, b in met.values()) >= 260


def test_empty_table(spark, odd_documents):
    assert pack_documents(odd_documents.where(F.lit(False)), ["doc_id"], VOCABULARY).count() == 0
