"""Hash the words and word shingles of many texts at once, straight from Arrow's string buffer.

A batch of texts is one byte array; numpy finds word boundaries and hashes all words together, so no Python
object is made per word.  Bytes outside ASCII always belong to words, which keeps UTF-8 texts whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240607)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.where(_SEPARATORS, np.uint64(0), _BYTE_VALUES)
_VALUES[65:91] = _VALUES[97:123]  # A-Z hash like a-z

MAX_PIECE = 1 << 22  # bytes of text hashed in one go; a longer text is a piece of its own


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins (one more offset at the end); null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(texts) else np.empty(0, np.uint8)
    return raw, at - at[0]


def word_hashes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, letter case of A-Z ignored, and the index of each text's first word."""
    if not raw.size:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    word = ~_SEPARATORS[raw]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = at[(at > 0) & (at < raw.size)]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    if not starts.size:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    lengths = np.diff(starts, append=raw.size)
    place = np.arange(starts[0], raw.size) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    sums = np.add.reduceat(_VALUES[raw[starts[0] :]] * powers[place], starts - starts[0])
    return mix(sums), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words, but not none, has its whole word sequence as one shingle.
    """
    raw, at = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + MAX_PIECE, side="right")) - 1)
        words, first = word_hashes(raw[at[row] : at[last]], at[row : last + 1] - at[row])
        rolled = np.zeros(max(0, words.size - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * _BASE + words[k : k + rolled.size]
        rolled = mix(rolled)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for k in range(a, b):
                    short = short * _BASE + words[k : k + 1]
                yield mix(short)
            else:
                yield np.empty(0, np.uint64)
        row = last
