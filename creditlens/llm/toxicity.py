"""Toxicity scores from a chain of linear classifiers.

Categories are predicted one after the other. Each model sees the words of a
text and the probabilities that the models before it gave. In training these
probabilities come from models fitted without the text at hand, so a later
model learns to rely on them only as far as they hold on new texts.

Models are fitted on a bounded sample of labelled texts, each in a task of its
own; the whole chain then scores every document in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text as tx

#: Labelled texts used for training, at most about this many.
TRAINING_ROWS = 12_000
#: Hashed words that a model has weights for.
FEATURES = 1 << 18
FOLDS = 3
#: Lengths of the starts of words that stand for their inflected and compound forms.
STEM_BYTES = (4, 6, 8)
#: Passes over the sample, and the price of a weight, which leaves most words without one.
PASSES, PENALTY = 120, 3e-4


@dataclass
class WordSets:
    """The distinct hashed words and word stems of some texts: ``word[first[d]:first[d + 1]]`` are those of text ``d``."""

    word: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> WordSets:
        words = tx.find_words(column, tx.ALPHANUMERIC)
        sums = tx.prefix_sums(tx.BYTE_CODES[tx.LOWER][words.data])
        ends = [words.end, *(np.minimum(words.end, words.start + size) for size in STEM_BYTES)]
        prints = [tx.between(sums, words.start, end) for end in ends]
        hashed = (np.concatenate(prints) % np.uint64(FEATURES)).astype(np.int64)
        pairs = np.unique(np.tile(words.document(), len(ends)) * FEATURES + hashed)
        return cls(pairs % FEATURES, np.searchsorted(pairs, np.arange(len(column) + 1) * FEATURES))

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        """The summed weights of each text's words."""
        return np.diff(np.concatenate([[0.0], np.cumsum(weights[self.word])])[self.first])

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """The summed values of the texts that hold each word."""
        return np.bincount(self.word, np.repeat(values, np.diff(self.first)), FEATURES)


def probability(weights: np.ndarray, texts: WordSets, earlier: np.ndarray) -> np.ndarray:
    """Predictions of a model: a weight per hashed word, one per earlier category, and a constant."""
    total = texts.per_text(weights[:FEATURES]) + earlier @ weights[FEATURES:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(texts: WordSets, earlier: np.ndarray, label: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with an L1 penalty on the texts flagged in ``used``.

    Accelerated proximal gradient steps, whose length per weight follows from how much input shares it.
    """
    def gather(values: np.ndarray) -> np.ndarray:
        return np.concatenate([texts.per_word(values), values @ earlier, [values.sum()]])

    share = used / max(used.sum(), 1)
    step = 4 / np.maximum(gather(share * (np.diff(texts.first) + earlier.sum(axis=1) + 1)), 1e-9)
    price = step * PENALTY
    price[-1] = 0
    weights = ahead = np.zeros(FEATURES + earlier.shape[1] + 1)
    pace = 1.0
    for _ in range(PASSES):
        moved = ahead - step * gather(share * (probability(ahead, texts, earlier) - label))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - price, 0)
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    return weights


def _best_threshold(found: np.ndarray, label: np.ndarray) -> float:
    """The probability, in hundredths, with the best F1 score on texts that the model had not seen."""
    best = (0.0, 0.5)
    for threshold in np.arange(1, 100) / 100:
        chosen = found >= threshold
        best = max(best, (2 * label[chosen].sum() / max(label.sum() + chosen.sum(), 1), threshold))
    return float(best[1])


@dataclass
class Chain:
    """Fitted models in the order of their categories, with the probability from which each category applies."""

    categories: list[str]
    models: list[np.ndarray]
    thresholds: list[float]

    def score(self, texts: DataFrame, text: str = "text") -> DataFrame:
        """Rows as ``row`` with ``p_<category>`` for every category; null and empty texts are scored as wordless."""
        shared = texts.sparkSession.sparkContext.broadcast(self.models)

        def predict(column: pa.Array) -> list[pa.Array]:
            words, found = WordSets.of(column), np.zeros((len(column), 0))
            for weights in shared.value:
                found = np.column_stack([found, probability(weights, words, found)])
            return [pa.array(p) for p in found.T]
        return tx.annotate(texts, predict, ", ".join(f"p_{c} double" for c in self.categories), texts.columns, text)


def _word_lists(column: pa.Array) -> list[pa.Array]:
    texts = WordSets.of(column)
    return [pa.ListArray.from_arrays(pa.array(texts.first.astype(np.int32)), pa.array(texts.word.astype(np.int32)))]


def fit_chain(labelled: DataFrame, categories: list[str]) -> Chain:
    """Fit one model per category on ``labelled``, a bounded table of ``text`` and a 0/1 column for each category."""
    spark = labelled.sparkSession
    folded = labelled.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
    rows = tx.annotate(folded, _word_lists, "words array<int>", ["fold", *categories]).select(
        "words", "row.*").toArrow().combine_chunks()
    lists = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(c.cast(pa.list_(pa.int32())) for c in rows.column("words").chunks)])
    texts = WordSets(lists.flatten().to_numpy().astype(np.int64), lists.offsets.to_numpy().astype(np.int64))
    fold, earlier = rows.column("fold").to_numpy(), np.zeros((rows.num_rows, 0))
    models, thresholds = [], []
    for category in categories:
        label = rows.column(category).to_numpy().astype(float)
        sample = spark.sparkContext.broadcast((texts, earlier, label, fold))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, earlier, label, fold = sample.value
            for batch in batches:
                for left_out in batch.column("id").to_pylist():
                    weights = fit(texts, earlier, label, fold != left_out)
                    yield pa.RecordBatch.from_pydict({"id": [left_out], "weights": [weights.tobytes()]})
        # One model without each fold, and one on all texts: no fold has the last number.
        fitted = spark.range(0, FOLDS + 1, 1, FOLDS + 1).mapInArrow(run, "id long, weights binary").collect()
        fitted = {r.id: np.frombuffer(r.weights) for r in fitted}
        unseen = np.zeros(rows.num_rows)
        for f in range(FOLDS):
            unseen = np.where(fold == f, probability(fitted[f], texts, earlier), unseen)
        models.append(fitted[FOLDS])
        thresholds.append(_best_threshold(unseen, label))
        earlier = np.column_stack([earlier, unseen])
    return Chain(categories, models, thresholds)


def training_sample(documents: DataFrame, labels: DataFrame, categories: dict[str, Column],
                    most: int = TRAINING_ROWS) -> DataFrame:
    """About ``most`` labelled texts, chosen by a hash of their id, with a 0/1 column for each category."""
    labels = labels.where("doc_id is not null").select("doc_id", *[c.cast("int").alias(n) for n, c in categories.items()]).dropna()
    share = 1 + labels.count() // most
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).dropDuplicates(["doc_id"])
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability and verdict of toxicity for every document, given how likely its text is of poor quality."""
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    documents = documents.select("doc_id", "text")
    chain = fit_chain(training_sample(documents, labels, {"poor": F.col("quality") == 0, "toxic": F.col("toxic") == 1}),
                      ["poor", "toxic"])
    return chain.score(documents).select("row.doc_id", "p_poor", "p_toxic",
                                         (F.col("p_toxic") >= chain.thresholds[1]).alias("toxic"))
