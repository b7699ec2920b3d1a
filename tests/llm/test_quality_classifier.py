"""Scores of the quality classifier against the plain definition."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from climaframe.llm.quality_classifier import STRUCTURE, FactorisationMachine, Features


def test_repeated_words_do_not_interact_with_themselves():
    dice = np.random.default_rng(1)
    model = FactorisationMachine(0.5, dice.normal(size=64 + STRUCTURE), dice.normal(size=(64 + STRUCTURE, 4)))
    features, values = Features(64).of("one one one two two three")
    total: dict[int, float] = {}
    for feature, value in zip(features, values, strict=True):
        total[feature] = total.get(feature, 0) + value
    expected = 0.5 + sum(model.weights[f] * v for f, v in total.items())
    expected += sum(model.vectors[f] @ model.vectors[g] * total[f] * total[g] for f, g in combinations(total, 2))
    assert np.isclose(model.raw(features, values), expected)
