"""How document filters overlap, and what their order changes.

Each document gets one bit for each filter that it fails.  Documents with equal
bits are counted together, so every order of the filters is worked out from a few
counts for each part of the corpus, whatever its size.

Whether a text repeats an earlier one is an existential question: a left-semi join
looks for one document with the same hash, the same text and a smaller id.  Only
texts whose hash occurs under several ids take part, and copies on the other side
of the join are reduced to their smallest id first.
"""

from __future__ import annotations

import string
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.llm.components import stored
from climaframe.llm.text_tasks import add_text_columns

FILTERS = "ABCDE"
FEW_WORDS, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << at for at in range(len(FILTERS)))
LEAST_WORDS = 200
_OTHER_THAN_CAPITALS = bytes(set(range(256)) - set(string.ascii_uppercase.encode()))
_SYMBOLS = "#$%&*|"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_by_itself(text: str | None) -> int:
    """Bits of the filters that need no other document; null counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    bits = 0
    if len(words) < LEAST_WORDS:
        bits |= FEW_WORDS
    if 100 * len(set(words)) < 50 * len(words):
        bits |= REPETITIVE
    if 100 * len(data.translate(None, _OTHER_THAN_CAPITALS)) > 2 * len(text):
        bits |= CAPITALS
    if any(symbol in text for symbol in _SYMBOLS):
        bits |= SYMBOLS
    return bits


def find_failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """``(doc_id, part, failures)`` for every document, ``failures`` as bits.

    A: under 200 words; B: less than half of the words are distinct; C: more than
    2 % ASCII capitals; D: holds one of ``#$%&*|``; E: the text of a smaller
    doc_id.  Null texts and parts count as empty.  Rows with one doc_id are one
    document: it fails what any of them fails and belongs to their largest part.
    Rows without a doc_id are documents of their own that repeat nothing.
    """
    text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    texts = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    added = T.StructType([T.StructField("failures", T.IntegerType())])
    measured = add_text_columns(texts, "text", added, lambda: lambda rows: [list(map(failed_by_itself, rows))], keep_text=False)
    checked = stored(measured, "failures")
    copies = find_copies(texts, checked).select("doc_id", F.lit(None).cast("string").alias("part"), F.lit(COPY).alias("failures"))
    known = checked.where("doc_id IS NOT NULL").select("doc_id", "part", "failures").unionByName(copies)
    merged = known.groupBy("doc_id").agg(F.max("part").alias("part"), F.bit_or("failures").alias("failures"))
    return merged.unionByName(checked.where("doc_id IS NULL").select("doc_id", "part", "failures"))


def find_copies(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose text a smaller doc_id has too.

    ``keys`` holds ``doc_id`` and ``key``, the hash of the text, of the same rows.
    """
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Stored, so that the planner knows how few they are and sends them to the texts
    # while they are small, instead of shuffling every text.
    shared = stored(shared.where("first < last").select("key"), "shared")
    candidates = stored(texts.select("doc_id", "key", "text").join(shared, "key", "left_semi"), "candidates")
    earliest = candidates.groupBy("key", "text").agg(F.min("doc_id").alias("smaller"))
    # Read from storage, the join no longer shares the aggregate's partitions, so the
    # copies of one text can be spread over several tasks.
    earliest = stored(earliest, "earliest").withColumnsRenamed({"key": "_key", "text": "_text"})
    same = (F.col("key") == F.col("_key")) & (F.col("text") == F.col("_text"))
    return candidates.join(earliest, same & (F.col("smaller") < F.col("doc_id")), "left_semi")


def orders_of_part(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every filter order, from the counts of equal documents of one part."""
    failures = counts["failures"].to_numpy()
    number, good, toxic = (counts[c].to_numpy() for c in ("number", "good", "toxic"))
    removed_in_all = dict.fromkeys(FILTERS, 0)
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails, gone = failures & bit > 0, failures & before > 0
            removed = fails & ~gone
            before |= bit
            removed_in_all[name] += int(number[removed].sum())
            rows.append(
                (
                    counts["part"].iloc[0],
                    "".join(order),
                    step,
                    number[failures & before == 0].sum(),
                    number[removed].sum(),
                    number[fails & gone].sum(),
                    number[failures == bit].sum(),
                    good[removed].sum(),
                    toxic[removed].sum(),
                )
            )
    table = pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS[:-1]])
    last = [removed_in_all[order[step - 1]] for order, step in zip(table["filter_order"], table["step"], strict=True)]
    return table.assign(shapley=np.array(last, dtype=np.int64))


def audit_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, for every part.

    Counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing the filter but removed earlier), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (removed although of good quality, or
    toxic, by ``labels``) and ``shapley`` (removed by the filter, summed over all
    orders).  Documents without a label count as neither; one with contradicting
    labels counts as both.  An empty table gives no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    marked = failures.join(marks, "doc_id", "left")
    equal = marked.groupBy("part", "failures").agg(
        F.count("*").alias("number"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )
    columns = ", ".join(f"{name} long" for name in COUNTS)
    # At most 32 rows of counts for each part.
    return equal.groupBy("part").applyInPandas(orders_of_part, f"part string, filter_order string, step int, {columns}")
