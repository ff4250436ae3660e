"""Quality rules evaluated once per document and kept as a ledger of failure bits.

Measuring a text is the expensive part, so every rule is evaluated in one pass
and its outcome stored as a bit beside the measurements. A policy is only a
mask over these bits: changing it, or asking what one rule alone removes,
never reads the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text as tx

#: Rule name and the condition on the measurements under which a document fails it. Bit i belongs to the i-th rule.
RULES = {
    "short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 2 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
#: Rules that count in each version of the policy.
POLICIES = {
    "1": ["short", "repeated_words"],
    "2": ["short", "repeated_words", "symbols", "repeated_lines", "capitals", "word_length"],
}
MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long,"
            " n_letters long, n_capitals long")

_SYMBOLS = ~tx.separators(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_CAPITALS = ~tx.separators((ord("A"), ord("Z")))
_LETTERS = _CAPITALS | ~tx.separators((ord("a"), ord("z")))


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated_lines(words: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and how many of them equal an earlier line of their document."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == ord("\n"))
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.append(start, len(data))[1:]
    document = np.searchsorted(offsets, start, side="right") - 1
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    end = end - (data[end - 1] == ord("\n"))
    start, end, document = start[filled], end[filled], document[filled]
    lines = np.bincount(document, minlength=len(offsets) - 1)
    prints = tx.between(tx.prefix_sums(tx.BYTE_CODES[data]), start, end)
    distinct = np.unique(tx.mix(prints + document.astype(np.uint64)), return_index=True)[1]
    return lines, lines - np.bincount(document[distinct], minlength=len(lines))


def _repeated_words(words: tx.Words) -> np.ndarray:
    """Words of each document that lie in a three-word window found twice or more in it."""
    document = words.document()
    start, prints = tx.windows(words.fingerprints(), words.first, 3)
    prints = tx.mix(prints + document[start].astype(np.uint64))
    order = np.argsort(prints, kind="stable")
    same = prints[order][1:] == prints[order][:-1]
    repeated = start[order[np.concatenate([same, [False]])[:len(order)] | np.concatenate([[False], same])[:len(order)]]]
    return _per_document(tx.cover(repeated, repeated + 3, len(document)), words.first)


def measure(column: pa.Array) -> list[pa.Array]:
    """The columns of ``MEASURES`` for a column of texts; a null or empty text measures zero throughout."""
    words = tx.find_words(column, tx.SPACED)
    characters = tx.SPACED[words.data] & ((words.data & 0xC0) != 0x80)
    lines, copies = _repeated_lines(words)
    out = [words.counts(), _per_document(characters, words.offsets),
           _per_document(_SYMBOLS[words.data], words.offsets), lines, copies, _repeated_words(words),
           _per_document(_LETTERS[words.data], words.offsets), _per_document(_CAPITALS[words.data], words.offsets)]
    return [pa.array(x.astype(np.int64)) for x in out]


def mask(rules: list[str]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def quality_ledger(documents: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """Measurements and failure bits of every document.

    Returns ``row`` (a struct of the columns in ``carry``), the measurements
    and ``failures``, whose i-th bit is set where the i-th of ``RULES`` fails.
    One row per input row, repeated rows included; null and empty texts have
    no words and fail the rule on length.
    """
    return with_failures(tx.annotate(documents, measure, MEASURES, carry, text))


def with_failures(measured: DataFrame) -> DataFrame:
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the given policy version."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents kept if the rule alone were dropped."""
    rules = POLICIES[policy]
    failed = F.col("failures").bitwiseAND(F.lit(mask(rules)))
    counts = [F.struct(F.lit(rule).alias("rule"),
                       F.count_if(failed.bitwiseAND(F.lit(mask([rule]))) != 0).alias("failing"),
                       F.count_if(failed == mask([rule])).alias("failing_only_this")) for rule in rules]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def keep_good(documents: DataFrame, policy: str = "2") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    measured = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                                tx.computed(measure, MEASURES)(F.col("text").cast("string")).alias("measures"))
    return with_failures(measured.select("row", "measures.*")).where(passes(policy)).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements and the verdict of the current policy for every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    base = F.col("failures").bitwiseAND(F.lit(mask(POLICIES["1"]))) != 0
    return quality_ledger(documents, ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), passes("2").alias("kept"), "failures")
