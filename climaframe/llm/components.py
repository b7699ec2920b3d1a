"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.session import scratch_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to the shared scratch folder and read back.

    Later steps then start from files that survive lost executors.
    """
    path = scratch_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``.

    The component is the smallest id that can be reached.  Stars of links are
    rebuilt around ever smaller ids until nothing changes, which takes a few
    rounds even for long chains.  Each round aggregates before it joins, so the
    links of a very common id are never gathered in one task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "links")  # each round reads its links several times
    while True:
        edges = stored(_to_lower(_to_smallest(edges)), "links")
        # Done when every id has one link at most to a smaller one, which has none itself.
        ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("b", F.lit(0), F.lit(1))
        )
        sides = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if sides.where("up + down > 1").isEmpty():
            break
    own = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(own)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of an id to the smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("id", "other")
    smallest = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("smallest"))
    return both.where("other > id").join(smallest, "id").select("other", "smallest").distinct().toDF("a", "b")


def _to_lower(edges: DataFrame) -> DataFrame:
    """Links an id and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    joined = edges.join(smallest, "a")
    moved = joined.where("b <> smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return moved.union(smallest.toDF("a", "b")).distinct()


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that can be reached."""
    first = np.arange(len(linked))
    while True:
        reached = np.array([min(own, first[row].min(initial=own)) for own, row in zip(first, linked, strict=True)])
        reached = reached[reached]
        if (reached == first).all():
            return first
        first = reached
