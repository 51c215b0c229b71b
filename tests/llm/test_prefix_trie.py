"""The conversation trie against one built in plain Python.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from marketlake.llm import prefix_trie as P


def plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, of in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(of) - 1) * len(path[-1][1].split()) if path else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return {
        (of[0], len(path)): (members[path[:-1]][0] if path else None, len(of), children[path], leaves[path], saved[path], digest(ends.get(path, [])))
        for path, of in members.items()
    }


def built(spark, conversations):
    turns = [(c, i, role, text) for c, v in conversations.items() for i, (role, text) in enumerate(v)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = P.prefix_trie(table, ids).collect()
    out = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(P, "BLOCK", 3)
    monkeypatch.setattr(P, "IDS", 4)
    r = random.Random(3)
    conversations = {}
    for c in range(120):
        base = conversations[r.choice(list(conversations))] if conversations and r.random() < 0.8 else []
        own = [(r.choice(["user", "assistant", ""]), " ".join("w" * r.randint(0, 3))) for _ in range(r.randint(0, 5))]
        conversations[3 * c - 40] = base[: r.randint(0, 9)] + own
    conversations |= {1000 + i: [("user", "same text"), ("assistant", "")] for i in range(50)}
    assert built(spark, conversations) == plain_trie(conversations)


def test_only_silent_conversations(spark):
    assert built(spark, {4: [], 7: []}) == plain_trie({4: [], 7: []})


def test_nulls_and_no_conversations(spark):
    rows = [(1, None, None, "a b"), (1, 2, "user", None), (2, 1, "", "a b"), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["depth"]): (r["n_convs"], r["saved_tokens"]) for r in P.prefix_trie(table).collect()}
    assert got == {(1, 0): (2, 2), (1, 1): (2, 2), (1, 2): (1, 0)}
    assert P.prefix_trie(table.limit(0)).count() == 0
