"""Near vectors in tables with repeated ids."""

from __future__ import annotations

from climaframe.llm.embedding_dedup import find_near_vectors


def test_every_row_of_a_repeated_id_comes_back(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], None), (1, None, 0), (1, [0.0, 0.0], 0), (None, [1.0, 0.0], 0)]
    found = find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((row["vec_id"] or 0, row["n_links"], row["kept"]) for row in found) == [(0, 0, True)] + 4 * [(1, 0, True)]
