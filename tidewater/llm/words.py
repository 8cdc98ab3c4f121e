"""Words and shingles of whole Arrow batches of texts, as numpy arrays.

Words are runs of anything but ASCII white space; A-Z count as a-z where
``lower`` is set. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers for the words of a shingle, by position, and of the final mix.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into slices of about ``max_bytes``, so that work arrays stay small; yields (start, slice)."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, start = np.cumsum(sizes), 0
    while start < len(column):
        base = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, base + max_bytes, side="right")))
        yield start, column.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts as one dictionary array, and where each text's words start (one more than texts)."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    starts = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    filled = pc.not_equal(flat, "")
    kept = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    words = flat.filter(filled).dictionary_encode()
    return (words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words), kept[starts]


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """The 64-bit hash of each word; only distinct words are hashed."""
    distinct = words.dictionary.to_numpy(zero_copy_only=False).astype(object)
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct, categorize=False)[words.indices.to_numpy()]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, by its first word; runs that would pass the end are left out."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(width):
            factor = factor * _STEP
            total += hashes[k : k + n] * factor
        return mix(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles as sorted hashes.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words, or null, has none.
    """
    for _, part in slices(texts):
        words, starts = split_words(part)
        hashes = word_hashes(words)
        runs = windows(hashes, width)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield windows(hashes[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)
