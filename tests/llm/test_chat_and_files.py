"""Exact round trips: chat template and archives; token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest

from marketlake.llm import chat, token_counts, warc


def test_event_log_is_folded_and_read_back(spark):
    # Made-up log: a streamed answer, an edit, a regeneration that drops what followed, and texts with control strings.
    log = [
        (1, 1, 0, "delta", "user", "hi \\### x</turn>\n"), (1, 2, 1, None, "assistant", "he"), (1, 3, 1, "delta", None, "llo"),
        (1, 4, 2, "delta", "user", "more: ####"), (1, 5, 1, "regenerate", "assistant", None), (1, 6, 1, "delta", None, "bye\\"),
        (1, 7, 0, "edit", None, "<</turn>\n###"), (2, 1, 0, "delta", "a: b:", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq int, message int, kind string, role string, text string")
    out = chat.render(chat.fold_events(events)).select("conv_id", "formatted", chat.parse("formatted").alias("turns")).collect()
    turns = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in out}
    assert turns == {1: [("user", "<</turn>\n###"), ("assistant", "bye\\")], 2: [("a: b:", "")]}
    assert chat.fold_events(events.limit(0)).count() == 0


def test_any_log_equals_its_replay(spark):
    r, log, expected = random.Random(8), [], {}
    for conv in range(60):  # made-up events
        live = {}
        for seq in range(r.randint(0, 14)):
            message = r.randint(0, 3)
            kind, role, text = r.choice(["delta", "delta", "edit", "regenerate", None]), r.choice([None, "user", "assistant"]), r.choice([None, "a", "b#"])
            log.append((conv, seq, message, kind, role, text))
            if kind == "regenerate":
                live = {m: v for m, v in live.items() if m < message}
            before = live.get(message, ("", ""))
            live[message] = (role or before[0], (text or "") if kind == "edit" else before[1] + (text or ""))
        if live:
            expected[conv] = [live[m] for m in sorted(live)]
    events = spark.createDataFrame(log, "conv_id long, seq int, message int, kind string, role string, text string").repartition(3)
    out = chat.render(chat.fold_events(events)).select("conv_id", "formatted", "loss_spans", chat.parse("formatted").alias("turns")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in out} == expected
    for row in out:
        learned = [row["formatted"][s["start"] : s["start"] + s["length"]].replace("\\", "") for s in row["loss_spans"]]
        assert learned == [text for role, text in expected[row["conv_id"]] if role == "assistant"]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c\r\nX: y", None), (4, "u", ""), (5, "v", "é" * 50_000), (6, "w", "six")]
    df = spark.createDataFrame([*pages, pages[5]], "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    manifest = warc.write_archives(df, folder, roll_bytes=200)
    assert manifest.count() > 1 and not [f for f in os.listdir(folder) if f.startswith("_temporary")]
    got = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_archives(manifest, folder).collect())
    assert got == [
        (1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None),
        (5, 100_000, "response", None), (6, 3, "response", None), (6, 3, "response", None),
    ]
    empty = str(tmp_path / "empty")
    assert warc.read_archives(warc.write_archives(df.limit(0), empty), empty).count() == 0


def test_archives_are_read_in_parallel_and_pages_may_lack_an_id(spark, tmp_path):
    pages = [(None, "a", "same"), (None, "b", "same"), (1, "c", "same"), *[(i, "d", f"own {i}") for i in range(2, 9)]]
    folder = str(tmp_path / "archives")
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, roll_bytes=1)
    out = warc.read_archives(manifest, folder)
    assert out.rdd.getNumPartitions() == manifest.count() == len(pages)
    got = [(r["page_id"], r["record_type"]) for r in out.collect()]
    assert sorted(got, key=str) == sorted([(p[0], "response") for p in pages], key=str)


def test_only_the_repeated_text_of_a_page_is_a_revisit(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "both"), (1, "a", "own"), (2, "b", "both")], "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    got = warc.read_archives(warc.write_archives(df, folder), folder).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in got) == [(1, 3, "response"), (1, 4, "revisit"), (2, 4, "response")]


def test_token_counts_equal_the_library(docs, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), token_counts.TokenCounter(path)
    odd = ["<|endoftext|>x <|endoftext|>", "don't  we'LL\n\n 12³ \x1c\x85 z", " " * 999, "=-=" * 500, "ÃÂ" * 99]
    for text in [*odd, *[r[1] or "" for r in rows]]:
        assert own.count(text) == len(library.encode(text, add_special_tokens=False)), text[:40]
    got = {r[0]: r[1] for r in docs.select("doc_id", token_counts.token_count(path)("text")).collect()}
    assert got[0] == got[1] == 0 and got[4] == own.count("two words")
