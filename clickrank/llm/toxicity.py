"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word stems (so that inflected forms of a word share a weight), word
pairs and pairs that skip one word. FTRL-proximal keeps a
learning rate for each weight and sets most weights to exactly zero, so the trained model is
a short list that every executor can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tokens import WORD, mix, ngrams, slices, tokenize

DIMENSIONS = 1 << 20
#: Labelled texts used for training, chosen by hash; bounds the one task that trains.
TRAINING_TEXTS = 20_000
EPOCHS = 4
STEM_BYTES = (4, 5, 6)


@dataclass
class Settings:
    """Step size, its offset, and the strengths of the L1 and L2 penalties."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and text index, repeats included."""
    tokens = tokenize(texts, stem_bytes=STEM_BYTES)
    words = tokens.kinds == WORD
    codes, text = tokens.codes[words], tokens.text_of()[words]
    at = np.searchsorted(text, np.arange(len(tokens.at)))
    pairs, first = ngrams(codes, at, (1,))
    skips, first2 = ngrams(codes, at, (2,))
    stems = [mix(stem[words] + np.uint64(size)) for size, stem in zip(STEM_BYTES, tokens.stems)]
    numbers = np.concatenate([codes, pairs, skips, *stems]) & np.uint64(DIMENSIONS - 1)
    return numbers.astype(np.int64), np.concatenate([text, text[first], text[first2], *[text] * len(stems)])


def train(rows: list[np.ndarray], labels: np.ndarray, settings: Settings, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after passing the examples ``epochs`` times; each row lists the features present."""
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(i):
        zi = z[i]
        shrunk = np.sign(zi) * settings.l1 - zi
        return np.where(np.abs(zi) <= settings.l1, 0.0, shrunk / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2))

    for _ in range(epochs):
        for i, y in zip(rows, labels):
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / settings.alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return weights(np.arange(DIMENSIONS + 1))


def fit(docs: DataFrame, labels: DataFrame, settings: Settings | None = None, texts: int = TRAINING_TEXTS) -> dict[int, float]:
    """Train on labelled texts; the result maps feature numbers to non-zero weights.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and a 0/1 ``label``. Rows
    without an id or label are ignored. At most ``texts`` labelled texts are used. The last feature number is the intercept.
    """
    settings = settings or Settings()
    sample = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(texts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            order, label = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for start, texts in slices(batch.column(1)):
                numbers, text = _features(texts)
                keys = np.unique(text * (DIMENSIONS + 1) + numbers)
                cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * (DIMENSIONS + 1))
                for i in range(len(texts)):
                    present = keys[cuts[i] : cuts[i + 1]] - i * (DIMENSIONS + 1)
                    examples.append((order[start + i], np.append(present, DIMENSIONS).astype(np.int32), label[start + i]))
        examples.sort(key=lambda e: e[0])
        found = train([e[1] for e in examples], np.array([e[2] for e in examples]), settings)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["feature", "weight"])

    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.select(F.xxhash64("doc_id").alias("place"), "text", "label").repartition(1)
    return dict(map(tuple, examples.mapInArrow(learn, "feature long, weight double").collect()))


def score(spark: SparkSession, weights: dict[int, float], text: str = "text") -> Column:
    """Probability that a text is toxic, from 0 to 1; null and empty texts get the intercept's."""
    shared = spark.sparkContext.broadcast(weights)
    dense: list[np.ndarray] = []

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        if not dense:
            dense.append(np.zeros(DIMENSIONS + 1))
            dense[0][list(shared.value)] = list(shared.value.values())
        table, out = dense[0], np.zeros(len(texts))
        for start, part in slices(texts):
            numbers, text_index = _features(part)
            used = table[numbers] != 0
            keys = np.unique(text_index[used] * (DIMENSIONS + 1) + numbers[used])
            out[start : start + len(part)] = np.bincount(
                keys // (DIMENSIONS + 1), table[keys % (DIMENSIONS + 1)], minlength=len(part)
            )
        return pa.array(1 / (1 + np.exp(-np.clip(out + table[DIMENSIONS], -35, 35))))

    return probability(text)
