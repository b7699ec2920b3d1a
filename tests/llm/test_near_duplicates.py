"""Near duplicates down to the similarity that the corpus pipeline removes."""

from __future__ import annotations

import corpus_pipeline
from climaframe.llm.minhash_signature import ROWS, bands_for


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    rows = []
    for i in range(0, 60, 2):
        words = [f"w{i}x{k}" for k in range(100)]
        # 86 of 106 shingles are shared, a similarity of 0.81.
        rows += [(i, " ".join(words)), (i + 1, " ".join([*words[:90], *(f"new{i}x{k}" for k in range(10))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(row["doc_id"] for row in kept) == list(range(0, 60, 2))


def test_bands_miss_few_pairs():
    for hundredths in (50, 80, 85, 99):
        assert (1 - (hundredths / 100) ** ROWS) ** bands_for(hundredths) <= 1e-5
    assert bands_for(100) >= 1
