"""Hashed words and word runs of whole Arrow columns of text.

Hashing every word in Python is the slow part of most text jobs.  These
helpers treat a column of texts as one byte array and hash all its words with
a few numpy calls.  A word is a run of letters, digits and marks, compared in
lower case; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many characters' bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
#: Words hashed by one numpy call.
WORDS_AT_ONCE = 200_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly, the same for equal input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), dtype=np.int64)
        part = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin.

    The second array has one entry more than there are texts: text i has the
    words from entry i up to entry i + 1.  NULL texts have no words.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    return _hashed(*_bytes(pc.replace_substring_regex(texts, pattern=r"[^\x00-\x7F\pL\pM\pN]+", replacement=" ")))


def ascii_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``words``, but every character outside ASCII belongs to a word, and only A to Z are compared in lower case."""
    data, borders = _bytes(pc.fill_null(texts.cast(pa.large_string()), ""))
    return _hashed(_LOWER[data], borders)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts``, and where each text begins."""
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[borders[0] : borders[-1]]
    return data, borders - borders[0]


def _hashed(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _IN_WORD[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[borders[:-1][borders[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:] & before[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    lengths = ends - starts
    powers = np.cumprod(np.full(lengths.max(initial=0), _FACTOR))
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORDS_AT_ONCE):
        first, size = starts[i], lengths[i : i + WORDS_AT_ONCE]
        region = slice(first, ends[i : i + WORDS_AT_ONCE][-1])
        letters = data[region][inside[region]]
        begins = np.cumsum(size) - size
        places = np.arange(len(letters)) - np.repeat(begins, size)
        hashes[i : i + WORDS_AT_ONCE] = np.add.reduceat(_BYTES[letters] * powers[places], begins)
    return mixed(hashes), np.searchsorted(starts, borders)


def runs(hashes: np.ndarray, borders: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, with borders as in ``words``."""
    count = max(len(hashes) - size + 1, 0)
    joined = np.zeros(count, np.uint64)
    for i in range(size):
        joined = joined * _FACTOR + hashes[i : i + count]
    whole = np.ones(count + 1, dtype=bool)
    for i in range(1, size):
        ends = borders[1:] - i
        whole[ends[(ends >= 0) & (ends < count)]] = False
    sizes = np.maximum(np.diff(borders) - size + 1, 0)
    return mixed(joined[whole[:count]]), np.concatenate([[0], np.cumsum(sizes)])
