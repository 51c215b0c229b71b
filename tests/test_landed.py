"""Landed JSON files against Python's own JSON parser."""

from __future__ import annotations

import json
from datetime import datetime

from marketlake import jobs
from marketlake.sources.tables import read_table


def expected(rows, columns):
    out = []
    for r in rows:
        try:
            articles = json.loads(r["content"] or "")
        except ValueError:
            continue
        if isinstance(articles, list):
            out += [tuple(r[c] for c in columns) + (a.get("url"), a.get("title")) for a in articles if isinstance(a, dict)]
    return sorted(out, key=str)


def got(df, columns):
    return sorted((tuple(r) for r in df.select(*columns, "url", "title").collect()), key=str)


def test_given_files(spark, small_root, tmp_path):
    files = read_table(spark, small_root, "landed_files").collect()
    want = expected(files, ["folder", "file_name"])
    for _ in range(2):  # a second conversion replaces the first
        assert got(jobs.json_feed_to_parquet(spark, small_root, str(tmp_path / "out")), ["folder", "file_name"]) == want
    newest = {}
    for r in files:
        newest[r["folder"]] = max(newest.get(r["folder"], r), r, key=lambda x: (x["modified_at"], x["file_name"], x["file_id"]))
    columns = ["folder", "file_name", "modified_at"]
    assert got(jobs.newest_landed_file(spark, small_root), columns) == expected(newest.values(), columns)


def test_damaged_and_tied_files(spark, tmp_path):
    # Made-up files: cut off, followed by more text, not an array, empty, and two of one time.
    texts = ["[{'url': 'q'}]", '[1, null, "x", {"url": "e"}]', '[{"url": "a"', '[{"url": "b"}] x', '[{"url": "b"}],[1]', '{"url": "c"}', "[]", " ", None, '[{"url": "d"}, {}]', '[\n{"url": "\\u00e9"}]']
    rows = [(i, "f", f"n{i:02}", datetime(2025, 1, 1), t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "file_id long, folder string, file_name string, modified_at timestamp, content string").write.parquet(
        str(tmp_path / "landed_files.parquet")
    )
    found = jobs.json_feed_to_parquet(spark, str(tmp_path))
    assert sorted((r["url"] for r in found.collect()), key=str) == [None, "d", "e", "é"]
    assert [r["url"] for r in jobs.newest_landed_file(spark, str(tmp_path)).collect()] == ["é"]
