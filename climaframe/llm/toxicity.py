"""Toxic texts by logistic regression over hashed word n-grams and skip-grams.

Insults are inflected, so the stems of longer words (their first five and
seven letters) count as words too.  The weights are learned by the follow-the-regularised-leader method: every
feature has a learning rate of its own, and an L1 penalty keeps all weights at
zero that do not earn their place.  What remains is small enough to send to
every task.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from climaframe.llm.text_tasks import WordNumbers, add_text_columns, labelled_sample

WORDS = re.compile(r"\w+")
STEMS = (5, 7)


@dataclass(frozen=True)
class SparseWeights:
    bias: float
    features: np.ndarray  # those with a weight
    weights: np.ndarray
    buckets: int


class Grams:
    """Hashed words and stems, neighbouring pairs and pairs with one word between them."""

    def __init__(self, buckets: int, known: np.ndarray | None = None) -> None:
        self.buckets = buckets  # a power of two
        self.known = known  # marks the features to return; all if not given
        self.words = WordNumbers()
        # A hash of each word and of each of its stems; 0 for a stem it lacks.
        self.hash_of = np.zeros((1024, 1 + len(STEMS)), dtype=np.uint64)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The features of a text and how often each occurs, three times at most."""
        if self.words.full():
            self.__init__(self.buckets, self.known)
        numbers = self.words.of(WORDS.findall((text or "").lower()))
        fresh = self.words.new_words()
        if fresh:
            described = self.words.described
            if described > len(self.hash_of):
                more = np.zeros((described, self.hash_of.shape[1]), dtype=np.uint64)
                self.hash_of = np.concatenate([self.hash_of, more])
            self.hash_of[described - len(fresh) : described] = [
                [zlib.crc32(w.encode()), *(zlib.crc32(w[:n].encode(), n) * (len(w) > n) for n in STEMS)]
                for w in fresh
            ]
        hashes = self.hash_of[numbers]
        one, stems = hashes[:, 0], hashes[:, 1:].ravel()
        later = one * np.uint64(0x9E3779B97F4A7C15)
        alone = np.concatenate([one, stems[stems > 0]]) * np.uint64(0xD6E8FEB86659FD93)
        grams = [alone, later[1:] + one[:-1], later[2:] + one[:-2] * np.uint64(31)]
        mixed = np.concatenate(grams) * np.uint64(0xFF51AFD7ED558CCD)
        features = (mixed >> np.uint64(65 - self.buckets.bit_length())).astype(np.int64)
        if self.known is not None:
            features = features[self.known[features]]
        distinct, times = np.unique(features, return_counts=True)
        return distinct, np.minimum(times, 3)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    per_class: int = 1500,
    buckets: int = 1 << 20,
    passes: int = 8,
    rate: float = 0.3,
    l1: float = 5.0,
    l2: float = 0.1,
) -> SparseWeights:
    """Learns from at most ``per_class`` labelled documents of each class.

    Executors turn that bounded sample into features.  Without labelled
    documents all weights are zero and every text scores one half.
    """

    def prepare():
        grams = Grams(buckets)

        def describe(texts: list) -> list:
            both = [grams.of(text) for text in texts]
            return [[x[0] for x in both], [x[1] for x in both]]

        return describe

    kinds = T.StructType(
        [
            T.StructField("features", T.ArrayType(T.IntegerType())),
            T.StructField("times", T.ArrayType(T.IntegerType())),
        ]
    )
    sample = labelled_sample(docs, labels, label, per_class)
    rows = add_text_columns(sample, "text", kinds, prepare).select("doc_id", "label", "features", "times").collect()
    rows.sort(key=lambda row: row["doc_id"])
    # The last feature is the bias; it is not penalised.
    examples = [
        (np.array([*r["features"], buckets]), np.array([*r["times"], 1.0]), r["label"]) for r in rows
    ]
    sums, squares = np.zeros(buckets + 1), np.zeros(buckets + 1)
    penalty = np.full(buckets + 1, l1)
    penalty[buckets] = 0.0

    def weights_of(features: np.ndarray) -> np.ndarray:
        z = sums[features]
        shrunk = np.sign(z) * np.maximum(0.0, np.abs(z) - penalty[features])
        return -shrunk / ((1.0 + np.sqrt(squares[features])) / rate + l2)

    dice = np.random.default_rng(11)
    for _ in range(passes):
        for k in dice.permutation(len(examples)):
            features, times, wanted = examples[k]
            weights = weights_of(features)
            slope = (1 / (1 + np.exp(-np.clip(weights @ times, -30, 30))) - wanted) * times
            root = np.sqrt(squares[features])
            squares[features] += slope * slope
            sums[features] += slope - (np.sqrt(squares[features]) - root) / rate * weights
    learned = weights_of(np.arange(buckets + 1))
    used = np.flatnonzero(learned[:-1])
    return SparseWeights(float(learned[-1]), used, learned[used], buckets)


def score_toxicity(frame: DataFrame, model: SparseWeights, column: str = "text", threshold: float = 0.7) -> DataFrame:
    """Every row with ``score``, the probability of a toxic text, and ``predicted``.

    Each gram counts up to three times.  Null texts are scored as empty ones.
    """
    added = T.StructType(
        [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    )
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def prepare():
        own = shared.value
        weights = np.zeros(own.buckets)
        weights[own.features] = own.weights
        grams = Grams(own.buckets, known=weights != 0)

        def score(texts: list) -> list:
            raw = np.zeros(len(texts))
            for at, text in enumerate(texts):
                features, times = grams.of(text)
                raw[at] = own.bias + float(weights[features] @ times)
            sure = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
            return [sure, (sure >= threshold).astype(np.int32)]

        return score

    return add_text_columns(frame, column, added, prepare)
