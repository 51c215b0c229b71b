"""Operators on documents against brute force, over odd rows, repeated rows and an empty table."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marketlake.llm import decontamination, mixing, near_duplicates, quality, sharding

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures(docs, rows):
    def brute(text):
        words = WORD.findall(text or "")
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often, count = set(), Counter(grams)
        for i, g in enumerate(grams):
            if count[g] > 1:
                often |= {i, i + 1, i + 2}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(often)

    got = quality.measure(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted((r[0], *brute(r[1])) for r in rows)


def test_quality_keeps_prose_and_columns(docs, none):
    kept = quality.keep_good(docs, quality.BASE_RULES)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {5, 8, 9, 10} <= ids and not ids & {0, 1, 2, 3, 4, 12}
    assert quality.keep_good(none).count() == 0


def test_stop_words_are_asked_only_of_listed_languages(spark):
    text = prose(5, 100)  # made-up words, none of them a stop word
    table = spark.createDataFrame([(i, text, lang) for i, lang in enumerate(["ru", "pl-PL", "en", "de-AT", "und", None])], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality.keep_good(table).collect()} == {0, 1}
    assert quality.keep_good(table.drop("lang")).count() == 0


def test_near_duplicate_groups(docs, none):
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_groups(docs, width=4).collect()}
    assert {groups[i] for i in (5, 6, 7, 8)} == {5}
    assert all(groups[i] == i for i in groups if i not in (6, 7, 8))
    kept = near_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups) - 3
    assert near_duplicates.drop_duplicates(none).count() == 0


def test_documents_without_id_are_left_alone(spark, rows):
    table = spark.createDataFrame([(None, rows[5][1]), (None, rows[5][1]), (None, prose(77, 90)), (3, rows[5][1]), (4, None)], "doc_id long, text string")
    groups = near_duplicates.duplicate_groups(table).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups), key=str) == [(3, 3), (4, 4), (None, None), (None, None), (None, None)]
    assert near_duplicates.drop_duplicates(table).count() == 5


def test_groups_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(12)
    stories, texts = [prose(900 + i, 60).split() for i in range(15)], []
    for i in range(500):  # copies with few to many changed words, some with a passage that many share
        words = list(r.choice(stories)) + (stories[0][:40] if i % 5 == 0 else [])
        for _ in range(r.choice([0, 1, 2, 3, 5])):
            words[r.randrange(len(words))] = f"x{r.randrange(1000)}"
        texts.append(words)
    sets = [{tuple(t[i : i + 4]) for i in range(len(t) - 3)} for t in texts]
    root = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if root[i] != root[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {g["doc_id"]: g["component_id"] for g in near_duplicates.duplicate_groups(table, width=4).collect()}
    assert got == dict(enumerate(root))


def test_near_duplicates_among_form_letters(spark):
    r = random.Random(4)
    own = lambda n: [f"w{r.getrandbits(60)}" for _ in range(n)]
    form, texts = own(170), []
    for _ in range(1500):  # each letter is 0.74 similar to the others and 0.81 to its partner
        ending = own(30)
        texts += [form + ending, form + ending[:9] + own(21)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    groups = {g["doc_id"]: g["component_id"] for g in near_duplicates.duplicate_groups(table, width=1).collect()}
    assert groups == {i: i - i % 2 for i in range(len(texts))}


def test_a_chain_of_links_is_one_group(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 40)] + [(90, 80)], "u long, v long")
    roots = {r["node"]: r["root"] for r in near_duplicates.components(links).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {90: 80}


def test_benchmark_passages(spark, docs, rows, none):
    text = rows[9][1].split()
    items = [(1, " ".join(text[20:45]).upper()), (2, "two"), (3, None), (None, "one"), (4, "!!"), (5, "one two three")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc"]["doc_id"]: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert got[9]["items"] == ["1"] and [tuple(s) for s in got[9]["spans"]] == [(20, 45)]
    assert got[4]["items"] == ["2"] and sorted(i for i in got if got[i]["items"]) == [4, 9]
    assert (got[0]["n_words"], got[10]["n_words"]) == (0, 30_000)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 2
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.drop_contaminated(none, benchmark).count() == 0


def test_passages_found_block_by_block_equal_a_plain_search(spark):
    r = random.Random(21)
    say = lambda n: r.choices(["ab", "ba", "É", "7", "x" * 40], k=n)
    items = [(i, say(r.choice([1, 2, 4, 9, 12]))) for i in range(40)]
    texts = [say(r.choice([0, 1, 8, 60])) + r.choice(items)[1] + say(r.choice([0, 5, 60])) for _ in range(60)]
    texts += [texts[0]] * 3 + [["none"] * 9]
    want = []
    for i, words in enumerate(texts):
        hit, names = set(), set()
        for item, passage in items:
            size = min(len(passage), 4)
            windows = {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)}
            starts = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
            hit.update(k + n for k in starts for n in range(size))
            names |= {str(item)} if starts else set()
        want.append((i, len(words), sorted(hit), sorted(names)))
    table = spark.createDataFrame([(i, ", ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in items], "item_id long, text string")
    for size in (1000, 30):  # one block, and several
        got = decontamination.find_passages(table.repartition(3), benchmark, window=4, size=size).collect()
        covered = lambda spans: [k for s in spans for k in range(s["start"], s["end"])]
        assert sorted((g["doc"]["doc_id"], g["n_words"], covered(g["spans"]), g["items"]) for g in got) == want


def test_water_filling_stops_at_the_cap(spark):
    table = spark.createDataFrame([("a", 100, 1.0), ("b", 1000, 1.0), (None, 1000, 2.0)], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.water_fill(table, 1.0, 2.0).collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 200.0, "b": round(1900 / 3, 6), None: round(3800 / 3, 6)}


def test_mix_meets_its_targets(docs, none):
    mixed = mixing.mix(docs, F.lit(1))
    assert mixed.columns == docs.columns
    count = lambda df: {r[0]: r[1] for r in df.groupBy("doc_id").count().collect()}
    once, taken = count(docs), count(mixed)
    assert all(taken[i] <= 2 * once[i] for i in taken) and taken == count(mixing.mix(docs.repartition(5), F.lit(1)))
    assert mixing.mix(none, F.lit(1)).count() == 0


def test_a_source_of_one_document_is_drawn_by_its_share(spark):
    table = spark.createDataFrame([(i, f"s{i}", 100) for i in range(400)], "doc_id long, source string, size long")
    taken = mixing.plan_mix(table, F.lit(1), share=0.75).agg(F.sum("repeats")).first()[0]
    assert 260 < taken < 340


def test_shards_are_even_and_slots_gapless(docs, rows, none):
    out = sharding.shard(docs.where("doc_id NOT IN (10, 11)"), 3).collect()
    assert len(out) == len(rows) - 2
    sizes = Counter()
    for r in out:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 8
    largest = max(len((r["text"] or "").encode()) for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    for k in sizes:
        assert sorted(r["slot"] for r in out if r["shard"] == k) == list(range(sum(r["shard"] == k for r in out)))
    assert sharding.shard(none).count() == 0
