"""Text quality by a factorisation machine over words and structure.

A document is described by its hashed words, each weighted by its share of the
text, and by a few measurements of its structure and size.  Every feature has a
weight and a short vector; the interaction of two features is the product of
their vectors.  The sum over all pairs is found in linear time as half the
difference between the square of the summed vectors and the sum of their squares.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from climaframe.llm.text_tasks import WordNumbers, add_text_columns, labelled_sample

STRUCTURE = 12  # structure features, numbered before the hashed words
SYMBOLS = b"#*$%&|<>{}[]~^=_\\@+"
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one for each feature
    vectors: np.ndarray  # (features, rank)

    def raw(self, features: np.ndarray, values: np.ndarray) -> float:
        moved = self.vectors[features] * values[:, None]
        pairs = 0.5 * float((moved.sum(axis=0) ** 2 - (moved**2).sum(axis=0)).sum())
        return self.bias + float(self.weights[features] @ values) + pairs


def structure(text: str, words: list[str], numbers: np.ndarray) -> np.ndarray:
    """Measurements between 0 and about 1 of how a text is built."""
    raw = text.encode()
    size = max(1, len(raw))
    count = max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = numbers[:-1] * 1_000_003 + numbers[1:]
    return np.array(
        [
            1.0,
            min(1.0, 4 * (size - len(raw.translate(None, SYMBOLS))) / size),
            min(1.0, 2 * (size - len(raw.translate(None, UPPER))) / size),
            min(1.0, 4 * (size - len(raw.translate(None, DIGITS))) / size),
            min(1.0, 10 * raw.count(b"!") / size),
            min(1.0, 10 * raw.count(b"|") / size),
            1.0 - len(set(lines)) / max(1, len(lines)),
            1.0 - len(np.unique(numbers)) / count,
            1.0 - len(np.unique(pairs)) / max(1, len(pairs)),
            min(1.0, size / count / 20),
            min(1.0, np.log1p(count) / 12),
            float(count < 20),
        ]
    )


class Features:
    """Distinct feature numbers of texts and their values; remembers the buckets of words."""

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets
        self.words = WordNumbers()
        self.bucket_of = np.zeros(0, dtype=np.int64)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if self.words.full():
            self.__init__(self.buckets)
        words = (text or "").split()
        numbers = self.words.of(words)
        fresh = [zlib.crc32(w.encode()) % self.buckets for w in self.words.new_words()]
        if fresh:
            if self.words.described > len(self.bucket_of):
                more = np.zeros(max(self.words.described, 2 * len(self.bucket_of)), dtype=np.int64)
                more[: len(self.bucket_of)] = self.bucket_of
                self.bucket_of = more
            self.bucket_of[self.words.described - len(fresh) : self.words.described] = fresh
        measured = structure(text or "", words, numbers)
        features = np.concatenate([np.arange(STRUCTURE), self.bucket_of[numbers] + STRUCTURE])
        share = np.full(len(words), 1.0 / max(1, len(words)))
        # One value for each feature, so that no word interacts with itself.
        distinct, at = np.unique(features, return_inverse=True)
        return distinct, np.bincount(at, np.concatenate([measured, share]))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = 1000,
    buckets: int = 1 << 16,
    rank: int = 4,
    passes: int = 8,
) -> FactorisationMachine:
    """Fits the machine to at most ``per_class`` labelled documents of each class.

    Executors turn that bounded sample into features; the fit itself takes a
    moment and runs where the sample is gathered.  Without labelled documents
    every text scores one half.
    """
    kinds = T.StructType(
        [
            T.StructField("features", T.ArrayType(T.IntegerType())),
            T.StructField("values", T.ArrayType(T.DoubleType())),
        ]
    )

    def prepare():
        own = Features(buckets)

        def describe(texts: list) -> list:
            both = [own.of(text) for text in texts]
            return [[features for features, _ in both], [values for _, values in both]]

        return describe

    sample = labelled_sample(docs, labels, label, per_class)
    rows = add_text_columns(sample, "text", kinds, prepare).select("doc_id", "label", "features", "values").collect()
    rows.sort(key=lambda row: row["doc_id"])
    examples = [(np.array(r["features"]), np.array(r["values"]), 2 * r["label"] - 1) for r in rows]
    dice = np.random.default_rng(7)
    weights = np.zeros(buckets + STRUCTURE)
    vectors = dice.normal(0, 0.05, (buckets + STRUCTURE, rank))
    weight_steps, vector_steps = np.full(len(weights), 1e-4), np.full(vectors.shape, 1e-4)
    positive = sum(sign > 0 for *_, sign in examples)
    share = {1: len(examples) / (2 * max(1, positive)), -1: len(examples) / (2 * max(1, len(examples) - positive))}
    for _ in range(passes):
        for k in dice.permutation(len(examples)):
            features, values, sign = examples[k]
            own = vectors[features]
            summed = values @ own
            raw = weights[features] @ values + 0.5 * (summed @ summed - ((own * values[:, None]) ** 2).sum())
            slope = -sign * share[sign] / (1 + np.exp(np.clip(sign * raw, -30, 30)))
            by_weight = slope * values
            by_vector = slope * values[:, None] * (summed - own * values[:, None]) + 1e-4 * own
            weight_steps[features] += by_weight**2
            vector_steps[features] += by_vector**2
            weights[features] -= 0.2 * by_weight / np.sqrt(weight_steps[features])
            vectors[features] -= 0.05 * by_vector / np.sqrt(vector_steps[features])
    return FactorisationMachine(0.0, weights.astype(np.float32), vectors.astype(np.float32))


def score_quality(frame: DataFrame, model: FactorisationMachine, column: str = "text", threshold: float = 0.3) -> DataFrame:
    """Every row with ``score``, the probability of good quality, and ``predicted``.

    Null texts are scored as empty ones.
    """
    added = T.StructType(
        [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    )
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def prepare():
        own = shared.value
        features = Features(len(own.weights) - STRUCTURE)

        def score(texts: list) -> list:
            raw = np.array([own.raw(*features.of(text)) for text in texts], dtype=float)
            sure = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
            return [sure, (sure >= threshold).astype(np.int32)]

        return score

    return add_text_columns(frame, column, added, prepare)
