"""Near-duplicate documents by MinHash bands and exact comparison.

1. Each text gets a circulant MinHash signature, cut into bands, and a digest of
   its whole shingle set.  Texts with equal sets are one class from here on.
2. Classes that share a band belong to one candidate group.
3. Inside a group, full sets are compared until every pair of texts is either
   compared or already in one component.  A group of near copies of one text soon
   becomes one component, so it takes few comparisons.  Large groups are cut into
   blocks that share some texts; what is still apart then meets every block.
   A block reports one link to each class's local component, never all pairs.
4. Links join classes into components; the smallest document id stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.llm.components import connected_components, stored
from climaframe.llm.minhash_signature import band_keys, bands_for, shingles, signature, word_hash, words_of
from climaframe.llm.text_tasks import REMEMBERED_WORDS, add_text_columns

BLOCK_SETS, BLOCK_SHINGLES = 4000, 1_000_000  # about the most that a block holds
SHARED_SETS = 32  # about as many texts of a large group are in all its blocks


class Sets:
    """Shingle sets of texts; remembers the hashes of words."""

    def __init__(self) -> None:
        self.hashes: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.hashes.clear()
        found = list(map(self.hashes.get, words))
        if None in found:
            for at, value in enumerate(found):
                if value is None:
                    found[at] = self.hashes[words[at]] = word_hash(words[at])
        return shingles(np.array(found, dtype=np.uint64))


def sign(docs: DataFrame, n_bands: int) -> DataFrame:
    """Every document's ``n_shingles``, ``digest`` of its set, and ``bands``; null for empty sets."""
    added = T.StructType(
        [
            T.StructField("n_shingles", T.LongType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )

    def prepare():
        sets = Sets()

        def describe(texts: list) -> list:
            sizes, digests, bands = [], [], []
            for text in texts:
                own = sets.of(text)
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                bands.append(band_keys(signature(own, n_bands)) if len(own) else None)
            return [sizes, digests, bands]

        return describe

    return add_text_columns(docs.select("doc_id", "text"), "text", added, prepare).drop("text")


def link_sets(sets: list[np.ndarray], hundredths: int, known: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first one that links lead to; a link has 100 * intersection >= hundredths * union.

    No set may be empty.  Sets with equal numbers in ``known`` are in one component
    from the start.  One set after another is compared with all the others, until
    those not yet taken are all in one component: links between them change nothing.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), sizes)[np.argsort(column, kind="stable")]
    ends = np.cumsum(holders)
    component = np.arange(count) if known is None else np.unique(known, return_inverse=True)[1]
    waiting = np.ones(count, dtype=bool)
    while True:
        largest = np.bincount(component[waiting], minlength=1).argmax()
        apart = waiting & (component != largest)
        if not apart.any():
            break
        at = apart.argmax()
        own = column[starts[at] : starts[at] + sizes[at]]
        met = np.concatenate([owner[ends[c] - holders[c] : ends[c]] for c in own])
        common = np.bincount(met, minlength=count)
        joined = np.zeros(count, dtype=bool)
        joined[component[100 * common >= hundredths * (sizes + sizes[at] - common)]] = True
        component[joined[component]] = joined.argmax()
        waiting[at] = False
    _, first, number = np.unique(component, return_index=True, return_inverse=True)
    return first[number]


def find_near_duplicates(docs: DataFrame, hundredths: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if 100 times the intersection of their sets of
    five-word shingles is at least ``hundredths`` times the union.  Null and
    empty texts have no shingles and are linked with nothing, as are rows
    without a ``doc_id``, which are all kept.  Repeated rows count as copies of
    one document, and rows with one id are one document; the query that drops
    duplicates keeps one row of them.
    """
    signed = stored(sign(docs, bands_for(hundredths)), "signatures")
    classes = (
        signed.where("doc_id IS NOT NULL AND digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    banded = stored(classes.select("id", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most")
    neighbours = banded.join(shared, "band").where("id <> b").select(F.col("id").alias("a"), "b")
    groups = connected_components(neighbours)
    links = _links_in_groups(docs, signed, groups, hundredths)
    components = connected_components(links).toDF("class_id", "component_id")
    of_digest = (
        signed.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    )
    named = of_digest.join(components, "class_id", "left").select(
        "digest", F.coalesce("component_id", "class_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _blocks(size: str = "size") -> Column:
    """Number of blocks for the rows of a group; rows whose ``size`` is null don't count."""
    return F.ceil(F.greatest(F.count(size) / BLOCK_SETS, F.sum(size) / BLOCK_SHINGLES)).cast("int")


def _links_in_groups(docs: DataFrame, signed: DataFrame, groups: DataFrame, hundredths: int) -> DataFrame:
    """Links ``(a, b)`` that join the same documents as all true links inside groups."""
    members = groups.join(
        signed.groupBy("doc_id").agg(F.max("n_shingles").alias("size")), F.col("id") == F.col("doc_id")
    ).select("doc_id", F.col("component").alias("group"), "size")
    cut = members.groupBy("group").agg(_blocks().alias("blocks"), F.count("*").alias("members"))
    one_in = F.greatest(F.lit(1), F.floor(F.col("members") / SHARED_SETS))
    placed = members.join(cut, "group").select(
        "doc_id",
        "group",
        "size",
        "blocks",
        F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"),
        (F.pmod(F.xxhash64("doc_id", F.lit("shared")), one_in) == 0).alias("shared"),
    )
    placed = stored(placed, "members")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    units = F.when(F.col("shared"), everywhere).otherwise(F.array("block"))
    found = _compare(docs, placed.select("doc_id", "group", F.col("doc_id").alias("known"), units.alias("units")), hundredths)
    found = stored(found, "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return found
    return found.union(_links_between_blocks(docs, large, found, hundredths))


def _links_between_blocks(docs: DataFrame, large: DataFrame, found: DataFrame, hundredths: int) -> DataFrame:
    """Links of groups with several blocks that the comparison inside blocks could not find.

    Only pairs in different components matter.  One of the two is outside the
    group's largest component, so those texts are brought to all blocks.
    """
    inside = found.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi")
    components = connected_components(inside).toDF("doc_id", "known")
    known = large.join(components, "doc_id", "left").withColumn("known", F.coalesce("known", "doc_id"))
    known = stored(known, "known")
    sizes = known.groupBy("group", "known").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("n", "known"))["known"].alias("largest"))
    apart = known.join(largest, "group").withColumn("apart", F.when(F.col("known") != F.col("largest"), F.col("size")))
    visits = apart.groupBy("group").agg(_blocks("apart").alias("visits")).where("visits > 0")
    # Unit (block, visit) holds the group's texts of that block and the visiting texts of that visit.
    visit = F.pmod(F.xxhash64("doc_id", F.lit("visit")), F.col("visits")).cast("int")
    at_home = F.transform(F.sequence(F.lit(0), F.col("visits") - 1), lambda v: F.col("block") * F.col("visits") + v)
    visiting = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b * F.col("visits") + visit)
    units = F.when(F.col("apart").isNull(), at_home).otherwise(F.array_union(at_home, visiting))
    return _compare(docs, apart.join(visits, "group").select("doc_id", "group", "known", units.alias("units")), hundredths)


def _compare(docs: DataFrame, placed: DataFrame, hundredths: int) -> DataFrame:
    """Links ``(a, b)`` from each text to the first of its component, for every unit of a group."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = Sets()
        sets = [own.of(text) for text in rows["text"]]
        filled = np.array([len(s) > 0 for s in sets])
        ids = rows["doc_id"].to_numpy()[filled]
        if not len(ids):
            return pd.DataFrame({"a": ids, "b": ids})
        first = ids[link_sets([s for s in sets if len(s)], hundredths, rows["known"].to_numpy()[filled])]
        return pd.DataFrame({"a": ids, "b": first})[ids != first]

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).where("text IS NOT NULL").join(placed, "doc_id")
    units = texts.select("doc_id", "text", "group", "known", F.explode("units").alias("unit"))
    return units.groupBy("group", "unit").applyInPandas(compare, "a long, b long")


def drop_near_duplicates(docs: DataFrame, hundredths: int = 85) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns.

    If several rows have the id that stays, any one of them stays.  Rows without
    an id all stay.
    """
    found = find_near_duplicates(docs, hundredths).where("doc_id IS NOT NULL")
    marked = (
        found.groupBy("doc_id")
        .agg(F.min("kept").alias("__kept"), F.count("*").alias("__rows"))
        .where("NOT __kept OR __rows > 1")
    )
    marked = stored(marked, "duplicates")
    single = docs.join(marked, "doc_id", "left_anti")
    repeated = docs.join(marked.where("__kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
