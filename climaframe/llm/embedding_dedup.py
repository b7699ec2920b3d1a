"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Vectors are assigned to the nearest of a set of centres learned from a bounded
sample.  Two vectors with a high cosine are at most a known distance apart, so if
they lie in different cells, both are close to the plane between the two
centres.  A vector therefore also visits every cell with a lower number whose
border is near enough, and no link across cells is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.llm.components import connected_components, local_components, stored

SAMPLE = 10_000  # vectors that the centres are learned from
CELL_VECTORS = 1000  # about the size of a cell of the largest label
MOST_CELLS = 1000
BLOCK_VECTORS = 1000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, passes: int = 10) -> np.ndarray:
    """Centres of length one; each is the direction of the sum of its vectors."""
    dice = np.random.default_rng(3)
    centres = vectors[dice.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> list[np.ndarray]:
    """For each vector its own cell, then the cells with lower numbers that it visits."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9  # the most that two linked vectors are apart
    near = vectors @ centres.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    to_border = near[np.arange(len(vectors)), own][:, None] - near
    visits = (to_border <= reach * apart[own]) & (np.arange(len(centres)) < own[:, None])
    return [np.array([home, *np.flatnonzero(row)]) for home, row in zip(own, visits, strict=True)]


def find_near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors of equal labels are linked if their cosine is at least ``cosine``.
    Null labels, null or zero vectors and those with null or non-finite
    components are linked with nothing; so are rows without a ``vec_id``, which
    are kept.  Equal vectors are compared once and counted as often as they occur.
    """
    given = vectors.select("vec_id", "embedding", "label")
    numbers = F.col("embedding").cast("array<double>")
    whole = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    comparable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.coalesce(whole & F.exists(numbers, lambda x: x != 0), F.lit(False))
    )
    usable = given.where(comparable)
    classes = stored(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    compared = stored(_compare(classes, cosine), "near-vectors")
    links = compared.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links).toDF("id", "component")
    counted = compared.groupBy("id").agg((F.sum("links")).alias("links"))
    named = (
        classes.join(counted, "id", "left")
        .join(components, "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    found = usable.join(named, ["label", "embedding"], "left").select("vec_id", "links", "component")
    others = given.where(~comparable).select(
        "vec_id", F.lit(0).cast("long").alias("links"), F.lit(None).cast("long").alias("component")
    )
    return found.union(others).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _compare(classes: DataFrame, cosine: float) -> DataFrame:
    """``(id, links, first)``: links found in one place, and the first id reached there."""
    largest = classes.groupBy("label", F.size("embedding").alias("size")).count().agg(F.max("count")).first()[0] or 0
    sizes = [row[0] for row in classes.select(F.size("embedding")).distinct().collect()]
    cells = int(min(MOST_CELLS, max(1, -(-largest // CELL_VECTORS))))
    centres = {}
    for size in sizes:
        sample = classes.where(F.size("embedding") == size).orderBy(F.xxhash64("id")).limit(SAMPLE)
        rows = np.array([r[0] for r in sample.select("embedding").collect()], dtype=np.float64)
        centres[size] = spherical_kmeans(unit_rows(rows), cells)
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def assign(batches):
        for batch in batches:
            lists = batch.column("embedding").to_pylist()
            places: list = [None] * len(lists)
            for size in {len(x) for x in lists}:
                at = [i for i, x in enumerate(lists) if len(x) == size]
                own = unit_rows(np.array([lists[i] for i in at], dtype=np.float64))
                for i, cells_ in zip(at, cells_of(own, shared.value[size], cosine), strict=True):
                    places[i] = cells_
            columns = [*batch.columns, pa.array(places, type=pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cells"])

    placed = classes.select("id", "copies", "label", "embedding").mapInArrow(
        assign, "id long, copies long, label int, embedding array<float>, cells array<long>"
    )
    inside = placed.select(
        "id", "copies", "label", "embedding", F.size("embedding").alias("size"), F.posexplode("cells").alias("visit", "cell")
    )
    cell = ["label", "size", "cell"]
    inside = stored(inside, "cells")
    blocks = inside.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    units = (
        inside.join(blocks, cell)
        .withColumn("block", block)
        .select("id", "copies", "embedding", "visit", "block", *cell, F.explode(pairs).alias("pair"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        home = rows["visit"].to_numpy() == 0
        own = unit_rows(np.array(rows["embedding"].tolist(), dtype=np.float64))
        # Each pair counts once: at home of one of the two, and in the unit of their two blocks.
        linked = (own @ own.T >= cosine) & (home[:, None] | home[None, :])
        if part.min() != part.max():
            linked &= part[:, None] != part[None, :]
        np.fill_diagonal(linked, False)
        first = ids[local_components(linked)]
        return pd.DataFrame({"id": ids, "links": linked @ copies, "first": first})[linked.any(axis=1)]

    return units.groupBy(*cell, "pair").applyInPandas(compare, "id long, links long, first long")
