"""Score texts for toxicity with a small bidirectional gated recurrent network, trained in numpy.

Inputs of a word are evidence values: how much more often than usual the word itself (word inputs) and its
letter sequences (character inputs) occur in toxic training texts.  The network reads overlapping windows of
``WINDOW`` words in both directions, attention pools its states into one score per window, and a text is as
toxic as its worst window, so a single insult in a long text counts.

While training, a text's own label is taken out of the evidence for its words; otherwise every rare word would
look decisive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.word_features import Shape, words_of
from marketlake.sources.tables import read_table

SHAPE = Shape(prefixes=(3, 4, 5), suffixes=(3, 5), grams=(), bits=20)
INPUTS = 6
WINDOW, STRIDE = 32, 16
HIDDEN = 8
PRIOR = 3.0  # texts' worth of average behaviour mixed into each evidence value
TRAIN_ROWS = 4000
TRAIN_CHARS = 20_000  # longer texts are not trained on; all are scored whole
ROUNDS, EPOCHS, BATCH, RATE = 3, 12, 64, 0.01
THRESHOLD = 0.3


@dataclass
class Model:
    """Evidence table and the network's parameters by name."""

    evidence: np.ndarray
    net: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    draw = lambda *size: (rng.normal(size=size) / np.sqrt(size[0])).astype(np.float32)
    net = {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
    for way in ("ahead", "back"):
        net |= {f"{way}_in": draw(INPUTS, 3 * HIDDEN), f"{way}_state": draw(HIDDEN, 3 * HIDDEN), f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
    return net


def _read(x: np.ndarray, net: dict, way: str, trace: list | None = None) -> np.ndarray:
    """States of one gated layer after each word: windows x words x HIDDEN."""
    h = np.zeros((len(x), HIDDEN), np.float32)
    given = x @ net[f"{way}_in"] + net[f"{way}_bias"]
    states = np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t in range(x.shape[1]) if way == "ahead" else reversed(range(x.shape[1])):
        own = h @ net[f"{way}_state"]
        gates = _sigmoid(given[:, t, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, t, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((t, h, keep, reset, new, own[:, 2 * HIDDEN :]))
        h = new + keep * (h - new)
        states[:, t] = h
    return states


def _pool(states: np.ndarray, net: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the words of a window: logits, attention and pooled states."""
    focus = states @ net["attend"]
    focus = np.exp(focus - focus.max(axis=1, keepdims=True))
    focus /= focus.sum(axis=1, keepdims=True)
    pooled = np.einsum("nt,nth->nh", focus, states)
    return pooled @ net["out"] + net["bias"], focus, pooled


def window_logits(x: np.ndarray, net: dict) -> np.ndarray:
    """Score of each window (windows x WINDOW x INPUTS)."""
    return _pool(np.concatenate([_read(x, net, "ahead"), _read(x, net, "back")], axis=2), net)[0]


def gradients(x: np.ndarray, truth: np.ndarray, net: dict) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss by every parameter."""
    traces = {"ahead": [], "back": []}
    states = np.concatenate([_read(x, net, way, trace) for way, trace in traces.items()], axis=2)
    logits, focus, pooled = _pool(states, net)
    error = (_sigmoid(logits) - truth) / len(x)
    out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    by_pooled = error[:, None] * net["out"]
    by_focus = np.einsum("nh,nth->nt", by_pooled, states)
    by_focus = focus * (by_focus - (focus * by_focus).sum(axis=1, keepdims=True))
    out["attend"] = np.einsum("nt,nth->h", by_focus, states)
    by_states = focus[..., None] * by_pooled[:, None] + by_focus[..., None] * net["attend"]
    for way, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
        own = net[f"{way}_state"]
        to_in, to_own, to_bias = np.zeros_like(net[f"{way}_in"]), np.zeros_like(own), np.zeros_like(net[f"{way}_bias"])
        dh = np.zeros((len(x), HIDDEN), np.float32)
        for t, h, keep, reset, new, recalled in reversed(traces[way]):
            dh = dh + by_states[:, t, part]
            d_new = dh * (1 - keep) * (1 - new**2)
            d_keep = dh * (h - new) * keep * (1 - keep)
            d_reset = d_new * recalled * reset * (1 - reset)
            given = np.concatenate([d_keep, d_reset, d_new], axis=1)
            through = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            to_in += x[:, t].T @ given
            to_bias += given.sum(axis=0)
            to_own += h.T @ through
            dh = dh * keep + through @ own.T
        out |= {f"{way}_in": to_in, f"{way}_state": to_own, f"{way}_bias": to_bias}
    return out


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of texts that begin at ``first``: text, word places and which of them exist."""
    lengths = np.diff(first)
    count = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (first[:-1][text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    return text, at, at < first[1:][text, None]


def _evidence(toxic: np.ndarray, seen: np.ndarray, share: float) -> np.ndarray:
    return np.log((toxic + PRIOR * share) / (seen + PRIOR) / share).astype(np.float32)


def train(texts: list[str], labels: list[int], seed: int = 3) -> Model:
    """Fit evidence and network to labelled texts (1 toxic, 0 not)."""
    rng, truth = np.random.default_rng(seed), np.asarray(labels, np.float32)
    docs = []
    for words in words_of(pa.array(texts, pa.string()), SHAPE):
        docs += [words.features[words.word[a:b]] for a, b in zip(words.first[:-1], words.first[1:])]
    toxic, seen = np.zeros(2**SHAPE.bits, np.float32), np.zeros(2**SHAPE.bits, np.float32)
    for doc, label in zip(docs, truth):
        own = np.unique(doc)
        seen[own] += 1
        toxic[own] += label
    share = float(np.clip(truth.mean() if len(truth) else 0.1, 0.01, 0.99))
    net = _new_network(rng)
    model = Model(_evidence(toxic, seen, share), net)
    if not 0 < truth.sum() < len(truth):
        return model
    views = []  # for each text its windows, seen without its own label
    for doc, label in zip(docs, truth):
        known = _evidence(toxic[doc] - label, seen[doc] - 1, share)
        _, at, real = _windows(np.array([0, len(doc)]))
        views.append(np.where(real[..., None], known[np.where(real, at, 0)], 0) if len(doc) else np.zeros((1, WINDOW, INPUTS), np.float32))
    owner = np.repeat(np.arange(len(views)), [len(v) for v in views])
    every = np.concatenate(views).astype(np.float32)
    scores = every.max(axis=2).max(axis=1)
    steps = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.items()}
    n = 0
    for _ in range(ROUNDS):
        order = np.lexsort((-scores, owner))
        worst = order[np.searchsorted(owner[order], np.arange(len(views)))]
        for _ in range(EPOCHS):
            for chosen in np.array_split(rng.permutation(worst), -(-len(worst) // BATCH)):
                n += 1
                for name, g in gradients(every[chosen], truth[owner[chosen]], net).items():
                    mean, square = steps[name]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    net[name] -= RATE * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-6)
        scores = np.concatenate([window_logits(every[a : a + 4096], net) for a in range(0, len(every), 4096)])
    return model


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """The highest window score of each whole text, from 0 to 1."""
    out = []
    for words in words_of(texts, SHAPE):
        known = np.concatenate([model.evidence[words.features], np.zeros((1, INPUTS), np.float32)])
        text, at, real = _windows(words.first)
        place = np.where(real, at, len(words.word))
        word = np.append(words.word, len(known) - 1)
        worst = np.full(len(words.first) - 1, -np.inf)
        for a in range(0, len(text), 2048):
            logits = window_logits(known[word[place[a : a + 2048]]], model.net)
            np.maximum.at(worst, text[a : a + 2048], logits)
        out.append(_sigmoid(worst))
    return np.concatenate(out) if out else np.zeros(0)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, chars: int = TRAIN_CHARS) -> Model:
    """Train on at most ``rows`` labelled texts of up to ``chars`` characters, chosen by the hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1, null skipped).
    """
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").where(F.length("text") <= chars)
    sample = texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["toxic"].astype(int).tolist())


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``.  A text without words, or null, gets the score of an empty window."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(sent.value, texts).astype(np.float64))

    return docs.withColumn("score", score(docs["text"]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of ``<root>/documents.parquet``, learned from three quarters of the labels."""
    docs, labels = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
