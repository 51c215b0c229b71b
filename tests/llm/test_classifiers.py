"""Held-out accuracy of the trained operators on small made-up languages, and their gradients."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketlake.llm import language_id, toxicity

from .conftest import prose


def test_languages_of_unseen_texts(docs):
    other = lambda seed: prose(seed, 40).translate(str.maketrans("aiou", "éüäö"))
    field = language_id.train([prose(i, 40) for i in range(30)] + [other(i) for i in range(30)], ["x"] * 30 + ["y"] * 30)
    texts = [prose(99, 60), other(98), prose(97, 10) + " " + other(97)]
    best = language_id.text_chances(field, pa.array(texts)).argmax(axis=1)
    assert [field.languages[k] for k in best] == ["x", "y", "y"]
    got = {r["doc_id"]: r for r in language_id.predict_languages(docs, field).collect()}
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (0, 1, 2, 14))
    assert got[9]["lang_pred"] == "x" and all(0 <= r["score"] <= 1 for r in got.values())


def test_texts_without_spaces_are_read_to_their_end():
    joined = lambda seed, letters: prose(seed, 60).translate(str.maketrans("aiou ", letters))[: -1]
    one, two = "かきくけこ", "ваеиу"
    field = language_id.train([joined(i, one) for i in range(30)] + [joined(i, two) for i in range(30)], ["x"] * 30 + ["y"] * 30)
    start = joined(90, one)
    texts = [start, start + joined(91, two) * 3, joined(92, two)]
    assert [field.languages[k] for k in language_id.text_chances(field, pa.array(texts)).argmax(axis=1)] == ["x", "y", "y"]


def test_without_labels_no_language_is_known(docs):
    field = language_id.learn_languages(docs.where("lang = 'xx'"))
    assert {(r["lang_pred"], r["score"]) for r in language_id.predict_languages(docs, field).collect()} == {("und", 0.0)}


def test_a_bad_word_is_found_in_a_long_text(docs):
    bad = lambda seed: prose(seed, 40) + " zzbad " + prose(seed + 500, 40)
    model = toxicity.train([prose(i, 80) for i in range(60)] + [bad(i) for i in range(100, 120)], [0] * 60 + [1] * 20)
    scores = toxicity.score_texts(model, pa.array([bad(900), prose(901, 900) + " zzbad", prose(902, 80), "", None]))
    assert scores[:2].min() >= 0.3 > scores[2:].max()
    got = toxicity.score_documents(docs, model).collect()
    assert all(0 <= r["score"] <= 1 for r in got)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in toxicity._new_network(rng).items()}
    x, truth = rng.normal(size=(4, 6, toxicity.INPUTS)), np.array([0, 1, 1, 0.0])
    loss = lambda n: np.mean(np.logaddexp(0, toxicity.window_logits(x, n)) - truth * toxicity.window_logits(x, n))
    for name, gradient in toxicity.gradients(x, truth, net).items():
        at, moved = tuple(0 for _ in gradient.shape), []
        for step in (1e-3, -1e-3):
            moved.append({k: v.copy() for k, v in net.items()})
            moved[-1][name][at] += step
        assert abs((loss(moved[0]) - loss(moved[1])) / 2e-3 - gradient[at]) < 1e-4, name
