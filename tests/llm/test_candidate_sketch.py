"""Sketches of shingle sets never rule out a pair that is similar enough."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketlake.llm.near_duplicates import _first_shingles, _may_link, _sketch


def _words(shingles):
    return np.frombuffer(_sketch(shingles), np.uint32)[None, :]


def test_sketches_keep_all_links_and_drop_most_others():
    random = np.random.default_rng(5)
    dropped = unlike = 0
    for _ in range(2000):
        shingles = random.integers(0, 2**63, random.integers(1, 400), dtype=np.uint64)
        common, own = np.sort(random.integers(0, shingles.size + 1, 2))
        a, b = shingles[:own], np.concatenate([shingles[:common], shingles[own:]])
        if not a.size or not b.size:
            continue
        similar = 100 * common >= 80 * shingles.size
        may = _may_link(_words(a), _words(b), 80)[0]
        assert may or not similar
        unlike += not similar
        dropped += not may
    assert dropped > 0.9 * unlike


def test_similar_sets_share_one_of_their_first_shingles():
    r = np.random.default_rng(5)
    common, sets = r.integers(0, 2**62, 60), []
    for _ in range(50):  # pairs at similarity 0.8 or a little more, half of each text found in all of them
        one = np.concatenate([common, r.integers(0, 2**62, 60)])
        sets += [one, np.concatenate([one[:-13], r.integers(0, 2**62, 13)])]
    frequent = np.stack([np.sort(common), np.full(60, 100)], axis=1)
    n = np.arange(len(sets))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(n), pa.array(n), pa.array([b""] * len(n)), pa.array([s.tolist() for s in sets], pa.list_(pa.int64()))],
        ["node", "group", "sketch", "shingles"],
    )
    first = [set() for _ in sets]
    for rows in _first_shingles(frequent, 80)([batch]):
        for node, shingle in zip(rows.column(3).to_pylist(), rows.column(0).to_pylist()):
            first[node].add(shingle)
    assert all(len(f) == len(s) // 5 + 1 and not f & set(common.tolist()) for f, s in zip(first, sets))
    assert all(first[i] & first[i + 1] for i in range(0, len(sets), 2))
