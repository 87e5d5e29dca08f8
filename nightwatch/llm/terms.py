"""Search terms of Arrow text columns, numbered within a slice.

A term is a run of ASCII letters (and digits, if wanted) and of any characters
outside ASCII; A-Z count as a-z.  Separators are single bytes in UTF-8, so
texts are cut without decoding them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nightwatch.llm.words import column_bytes, split_words


def _folded(kept: str) -> np.ndarray:
    """Table that lowers A-Z and turns ASCII characters outside ``kept`` into spaces."""
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    for c in kept:
        table[ord(c)] = table[ord(c.upper())] = ord(c)
    return table


LETTERS = _folded("abcdefghijklmnopqrstuvwxyz")
LETTERS_AND_DIGITS = _folded("abcdefghijklmnopqrstuvwxyz0123456789")


@dataclass
class Terms:
    """Row and number of every term of a slice, and the distinct terms by number."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def cut_terms(texts: pa.Array, table: np.ndarray) -> Terms:
    """The terms of texts, in order; null texts have none."""
    data, offsets = column_bytes(texts)
    words = split_words(table[data], offsets)
    ends = np.zeros(len(words.row) + 1, np.int64)
    np.cumsum(words.end - words.start, out=ends[1:])
    joined = words.data[words.data != 32]
    terms = pa.Array.from_buffers(pa.large_binary(), len(words.row), [None, pa.py_buffer(ends), pa.py_buffer(joined)])
    coded = terms.dictionary_encode()
    return Terms(words.row, coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.large_string()))


def count_by_row(terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences of each distinct term of each row, in that order."""
    width = max(len(terms.vocabulary), 1)
    keys, counts = np.unique(terms.row * width + terms.code, return_counts=True)
    return keys // width, keys % width, counts
