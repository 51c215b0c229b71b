"""Hashed features of the distinct words in a batch of texts: the word itself, affixes and inner n-grams.

Words here are runs of ASCII letters (lower-cased) and bytes outside ASCII.  Features are computed once per
distinct word and looked up for every occurrence.  A run too long for its inner n-grams can be cut into pieces
that count as words of their own, so that a text without spaces is read to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlake.llm.text_hashes import MAX_PIECE, mix, text_bytes

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
HEAD = 12  # bytes of a word's beginning in which n-grams are taken
STEP = HEAD - 3  # bytes after which a longer run is cut at the next character, so that no piece exceeds HEAD


@dataclass(frozen=True)
class Shape:
    """Which features a word has, hashed into a table of ``2 ** bits``."""

    prefixes: tuple[int, ...]
    suffixes: tuple[int, ...]
    grams: tuple[int, ...]
    bits: int
    cut: bool = False  # whether runs of more than HEAD bytes are cut into pieces


@dataclass
class Words:
    """Words of some consecutive texts: ``features[word]`` for each word, texts begin at ``first``."""

    features: np.ndarray  # distinct words x features
    word: np.ndarray  # for each occurrence its distinct word
    first: np.ndarray  # for each text its first occurrence, and the end


def _roll(columns: np.ndarray, kind: int) -> np.ndarray:
    out = np.full(len(columns), kind, np.uint64)
    for k in range(columns.shape[1]):
        out = out * _BASE + columns[:, k]
    return out


def _features(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, whole: np.ndarray, shape: Shape) -> np.ndarray:
    place = np.arange(HEAD)
    take = lambda at, ok: np.where(ok, _LOWER[raw[np.clip(at, 0, raw.size - 1)]], 0).astype(np.uint64)
    head = take(starts[:, None] + place, place < lengths[:, None])
    back = max(shape.suffixes, default=0)
    place = np.arange(back) - back
    tail = take((starts + lengths)[:, None] + place, -place <= lengths[:, None])
    found = [whole]
    found += [_roll(head[:, :n], 100 + n) for n in shape.prefixes]
    found += [_roll(tail[:, back - n :], 200 + n) for n in shape.suffixes]
    found += [_roll(head[:, i : i + n], 300 + n) for n in shape.grams for i in range(HEAD - n + 1)]
    return (mix(np.stack(found, axis=1)) >> np.uint64(64 - shape.bits)).astype(np.int32)


def words_of(texts: pa.Array, shape: Shape) -> Iterator[Words]:
    """The words of all texts, a few megabytes of text at a time; every text is in exactly one piece."""
    raw, at = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + MAX_PIECE, side="right")) - 1)
        yield _words(raw[at[row] : at[last]], at[row : last + 1] - at[row], shape)
        row = last


def _cuts(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where new pieces begin inside runs of more than HEAD bytes."""
    starts, lengths = starts[lengths > HEAD], lengths[lengths > HEAD]
    run = np.repeat(np.arange(lengths.size), lengths)
    place = np.arange(run.size) - (np.cumsum(lengths) - lengths)[run]
    at = starts[run] + place
    begins = (raw[at] & 0xC0) != 0x80  # first bytes of characters
    run, place, at = run[begins], place[begins] // STEP, at[begins]
    return at[1:][(run[1:] == run[:-1]) & (place[1:] > place[:-1])]


def _words(raw: np.ndarray, at: np.ndarray, shape: Shape) -> Words:
    letter = _LETTER[raw]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = at[(at > 0) & (at < raw.size)]
    begins[inner] = letter[inner]
    ends[inner - 1] = letter[inner - 1]
    if shape.cut:
        starts = np.flatnonzero(begins)
        cuts = _cuts(raw, starts, np.flatnonzero(ends) + 1 - starts)
        begins[cuts] = ends[cuts - 1] = True
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, at)
    if not starts.size:
        width = 1 + len(shape.prefixes) + len(shape.suffixes) + sum(HEAD - n + 1 for n in shape.grams)
        return Words(np.zeros((0, width), np.int32), np.empty(0, np.int64), first)
    lengths = np.flatnonzero(ends) + 1 - starts
    # Hash whole words: letters at the same place of all words together.
    place = np.arange(starts[0], raw.size) - np.repeat(starts, np.diff(starts, append=raw.size))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    letters = np.where(letter[starts[0] :], mix(_LOWER[raw[starts[0] :]].astype(np.uint64) + np.uint64(1)), np.uint64(0))
    hashes = np.add.reduceat(letters * powers[place], starts - starts[0])
    whole, where, word = np.unique(hashes, return_index=True, return_inverse=True)
    return Words(_features(raw, starts[where], lengths[where], whole, shape), word, first)
