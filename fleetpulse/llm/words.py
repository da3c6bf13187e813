"""Words and word shingles of whole Arrow text batches as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space and ``\\t``..``\\r``; ``A-Z`` count as ``a-z``. Texts are
read from their UTF-8 buffers, so no Python string is made. Null and empty texts have no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"

_SLICE_BYTES = 1 << 20
_random = np.random.Generator(np.random.PCG64(20260302))
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_FACTORS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITESPACE)] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and each text's start in them (one more entry at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _hash_slice(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of the words of ``data``; a word also ends before each break."""
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] |= inside[breaks]
    places = np.flatnonzero(first)
    if not len(places):
        return np.empty(0, np.uint64), places
    letters = _BYTE_CODES[data[inside]]
    heads = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(heads, len(letters)))
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    letters *= powers[np.arange(len(letters)) - np.repeat(heads, lengths)]
    return mix(np.add.reduceat(letters, heads)), places


def word_counts(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Number of words of every text."""
    data, starts = utf8_bytes(texts)
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    breaks = starts[:-1][starts[:-1] < len(data)]
    first[breaks] = inside[breaks]
    return np.diff(np.concatenate(([0], np.cumsum(first)))[starts])


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the index of each text's first word (one more entry)."""
    data, starts = utf8_bytes(texts)
    hashes, places = [], []
    begin = 0
    while begin < len(data):
        end = min(begin + _SLICE_BYTES, len(data))
        while end < len(data):  # move the cut to the next white space, so that no word is split
            near = np.flatnonzero(_IS_SPACE[data[end : end + 4096]])
            if len(near):
                end += int(near[0])
                break
            end = min(end + 4096, len(data))
        inner = starts[np.searchsorted(starts, begin) : np.searchsorted(starts, end)] - begin
        found, at = _hash_slice(data[begin:end], inner)
        hashes.append(found)
        places.append(at + begin)
        begin = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and each text's first index among them.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(starts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(made)))
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    heads = np.arange(offsets[-1]) + np.repeat(starts[:-1] - offsets[:-1], made)
    left = np.repeat(starts[1:], made) - heads
    total = np.zeros(len(heads), np.uint64)
    for i in range(size):
        total += np.where(left > i, padded[heads + i] * _FACTORS[i], np.uint64(0))
    return mix(total + np.minimum(left, size).astype(np.uint64)), offsets


def distinct_sorted(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, with new offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.concatenate(([0], np.cumsum(np.bincount(owner[fresh], minlength=len(offsets) - 1))))
