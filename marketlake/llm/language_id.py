"""Identify languages with a linear-chain conditional random field over words.

Every word gets a score per language from hashed features (the word itself as a lexicon entry, affixes and
letter n-grams) and neighbouring words are tied by learned transitions, so a foreign name does not flip a
sentence but a real switch of language does.  Forward-backward gives each word's probabilities; their mean
over the text decides.  Training sequences are spliced from two documents, which teaches the transitions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.word_features import Shape, words_of
from marketlake.sources.tables import read_table

SHAPE = Shape(prefixes=(1, 2, 3), suffixes=(1, 2, 3, 4), grams=(2, 3), bits=16, cut=True)
CHAIN = 64  # words labelled together; longer texts are several chains
TRAIN_ROWS = 2000
TRAIN_CHARS = 20_000  # longer texts are not trained on; all are labelled whole
STEPS, BATCH, RATE = 150, 96, 0.05
UNKNOWN = "und"


@dataclass
class Field:
    """Languages, feature weights (2 ** bits x languages) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the labels at every place, and expected transitions, of padded chains.

    ``scores`` is chains x places x labels; ``real`` marks places that hold a word, from the first on.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        a = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        b = (local[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] = np.where(real[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
    chance = ahead * behind
    chance /= chance.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (local * behind)[:, 1:, None, :]
    pairs *= (real[:, 1:] / pairs.sum(axis=(2, 3)))[..., None, None]
    return chance, pairs.sum(axis=(0, 1))


def train(texts: list[str], labels: list[str], seed: int = 5) -> Field:
    """Fit the field to whole-text labels by stochastic gradient ascent on the likelihood."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    weights, moves = np.zeros((2**SHAPE.bits, len(languages)), np.float32), np.eye(len(languages), dtype=np.float32)
    docs = []
    for words in words_of(pa.array(texts, pa.string()), SHAPE):
        docs += [words.features[words.word[a:b]] for a, b in zip(words.first[:-1], words.first[1:])]
    usable = [(d, languages.index(label)) for d, label in zip(docs, labels) if len(d)]
    if len(languages) < 2 or not usable:
        return Field(languages, weights, moves)
    by_language = [[d for d, k in usable if k == label] for label in range(len(languages))]
    present = [k for k, d in enumerate(by_language) if d]

    def excerpt(length: int) -> tuple[np.ndarray, np.ndarray]:
        k = present[rng.integers(len(present))]
        doc = by_language[k][rng.integers(len(by_language[k]))]
        start = rng.integers(max(1, len(doc) - length + 1))
        part = doc[start : start + length]
        return part, np.full(len(part), k)

    for n in range(STEPS):
        features = np.zeros((BATCH, CHAIN, docs[0].shape[1]), np.int32)
        truth, real = np.zeros((BATCH, CHAIN), np.int64), np.zeros((BATCH, CHAIN), bool)
        for row in range(BATCH):
            cut = int(rng.integers(1, CHAIN))
            parts = [excerpt(cut), excerpt(CHAIN - cut)]
            size = sum(len(p) for p, _ in parts)
            features[row, :size] = np.concatenate([p for p, _ in parts])
            truth[row, :size] = np.concatenate([k for _, k in parts])
            real[row, :size] = True
        chance, pairs = forward_backward(weights[features].sum(axis=2), real, moves)
        error = np.where(real[..., None], np.eye(len(languages), dtype=np.float32)[truth] - chance, 0)
        rate = RATE * (1 - n / STEPS)
        np.add.at(weights, features, rate * error[:, :, None, :])
        seen = np.zeros_like(moves)
        np.add.at(seen, (truth[:, :-1][real[:, 1:]], truth[:, 1:][real[:, 1:]]), 1)
        moves += rate * (seen - pairs) / BATCH
    return Field(languages, weights, moves)


def text_chances(field: Field, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over the words of each text; zeros for texts without words."""
    out = []
    for words in words_of(texts, SHAPE):
        scores = np.zeros((len(words.features), len(field.languages)), np.float32)
        for k in range(words.features.shape[1]):
            scores += field.weights[words.features[:, k]]
        lengths = np.diff(words.first)
        chains = -(-lengths // CHAIN)
        text = np.repeat(np.arange(len(lengths)), chains)
        number = np.arange(len(text)) - np.repeat(np.cumsum(chains) - chains, chains)
        at = (words.first[:-1][text] + number * CHAIN)[:, None] + np.arange(CHAIN)
        total = np.zeros((len(lengths), len(field.languages)))
        for a in range(0, len(text), 4096):
            real = at[a : a + 4096] < words.first[1:][text[a : a + 4096], None]
            known = scores[words.word[np.where(real, at[a : a + 4096], 0)]]
            chance, _ = forward_backward(known, real, field.moves)
            np.add.at(total, text[a : a + 4096], np.where(real[..., None], chance, 0).sum(axis=1))
        out.append(total / np.maximum(lengths, 1)[:, None])
    return np.concatenate(out) if out else np.zeros((0, len(field.languages)))


def learn_languages(labelled: DataFrame, rows: int = TRAIN_ROWS, chars: int = TRAIN_CHARS) -> Field:
    """Train on at most ``rows`` labelled texts (doc_id, text, lang) of up to ``chars`` characters, chosen by hash."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").where(F.length("text") <= chars)
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    sample = usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["lang"].tolist())


def predict_languages(docs: DataFrame, field: Field) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.  A text without letters, or null, is ``und``
    with score 0, and so is every text if no language was learned."""
    model = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("language string, score double")
    def best(texts: pa.Array) -> pa.Array:
        if not model.value.languages:  # nothing was labelled
            return pa.array([{"language": UNKNOWN, "score": 0.0}] * len(texts))
        chances = text_chances(model.value, texts)
        names = np.array(model.value.languages, object)[chances.argmax(axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.clip(chances.max(axis=1), 0, 1), pa.float64())], ["language", "score"]
        )

    letters = F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn("_best", best(docs["text"])).withColumn("_letters", letters).select(
        *kept,
        F.when(F.col("_letters"), F.col("_best.language")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("_best.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of ``<root>/documents.parquet``, learned from four fifths of its labels."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    field = learn_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text"), field).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
