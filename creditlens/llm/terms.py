"""The terms of texts as Arrow strings, for work that counts or compares whole terms exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from creditlens.llm import text as tx

#: Runs of ASCII letters and non-ASCII characters.
LETTERS = tx.separators((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def find_terms(column: pa.Array, word_bytes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of a column of texts with A-Z in lower case, and the bounds of each text's terms.

    Terms are runs of the bytes flagged in ``word_bytes``; those of text ``d``
    are ``terms[first[d]:first[d + 1]]``. Null and empty texts have none.
    """
    words = tx.find_words(column, word_bytes)
    offsets = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int64)
    data = tx.LOWER[words.data[word_bytes[words.data]]]
    terms = pa.Array.from_buffers(pa.large_string(), len(words.start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return terms, words.first
