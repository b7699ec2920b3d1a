"""How pieces of documents are dealt into shards."""

from __future__ import annotations

from collections import Counter

from climaframe.llm import packing


def test_rows_with_one_id_or_none_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 100)
    large = 2**60 + 1  # not a float
    sizes = spark.createDataFrame([(None, 700)] * 300 + [(large, 700)] * 300, "doc_id long, n_tokens long")
    in_shard, ids = Counter(), Counter()
    for row in packing.pack_documents(sizes).collect():
        in_shard[row["sequence_id"] % 6] += len(row["pieces"])
        ids.update(piece["doc_id"] for piece in row["pieces"])
    assert ids == {None: 300, large: 300}
    assert len(in_shard) == 6 and max(in_shard.values()) < 200
