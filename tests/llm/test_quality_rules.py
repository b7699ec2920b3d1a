"""Repeated phrases are told by their words, not by their hashes."""

from __future__ import annotations

from pyspark.sql import functions as F

from climaframe.llm import quality_rules


def test_windows_with_equal_hashes_are_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *words: F.length(words[0]).cast("long"))
    texts = ["a b c d e f g h", "a b c x a b c y z", "a b c d a b c d a b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["n_repeat_words"] for row in quality_rules.measure(rows).collect()}
    assert found == {0: 0, 1: 6, 2: 10}
