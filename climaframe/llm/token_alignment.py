"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes, so each token is known by the place where it
ends.  Where tokens of both end, the text falls into groups.  Most groups hold one
token of each side, and in a stretch of them the two lists of ends are equal at one
shift of the index.  Such stretches are jumped: ever longer slices are compared at
the current shift until one differs.  The irregular group that follows is resolved
token by token, which gives the next shift.

Counts of linked token pairs come from the whole corpus.  The most frequent pairs,
whose number is bounded, are looked up in the tasks; each of the others has few
occurrences, so joining them can't gather many rows in one task.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.llm.components import stored
from climaframe.llm.piece_vocabulary import SPACE, default_model_path
from climaframe.llm.text_tasks import add_text_columns

BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FIRST_JUMP = 4  # groups of one token each that a jump tries first
FREQUENT_PAIRS = 1 << 18  # pairs whose counts every task holds
PAIRS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class TokenizerPaths:
    """Files of a byte-level BPE (ranks of its tokens) and of a SentencePiece BPE model."""

    byte_level: str
    pieces: str


def default_tokenizers() -> TokenizerPaths:
    """The 50,000-token and the 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return TokenizerPaths(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), default_model_path())


def common_runs(left: list[int], right: list[int]) -> list[tuple[int, int, int]]:
    """Where two ascending lists with the same last value are equal: ``(i, j, length)``.

    Every common value is in one run, ``left[i : i + length] == right[j : j + length]``.
    """
    runs = []
    i = j = 0
    count = len(left)
    while i < count:
        own, other = left[i], right[j]
        # An irregular group: its end is the next common value and gives the new shift.
        while own != other:
            if own < other:
                i += 1
                own = left[i]
            else:
                j += 1
                other = right[j]
        first, second, step = i, j, FIRST_JUMP
        while i < count and left[i : i + step] == right[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1 and i < count:
            step //= 2
            if left[i : i + step] == right[j : j + step]:
                i, j = i + step, j + step
        i = min(i, count)
        runs.append((first, second, i - first))
    return runs


@dataclass(frozen=True)
class Alignment:
    """Ids on both sides, and the index of each group's last token there."""

    left: np.ndarray
    right: np.ndarray
    left_ends: np.ndarray
    right_ends: np.ndarray


NOTHING = Alignment(*[np.zeros(0, dtype=np.int64)] * 4)


class TokenPairs:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, paths: TokenizerPaths) -> None:
        import sentencepiece
        import tiktoken

        with open(paths.byte_level, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.left = tiktoken.Encoding("left", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.left_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.left_sizes[list(ranks.values())] = list(map(len, ranks))
        self.right = sentencepiece.SentencePieceProcessor(model_file=paths.pieces)
        self.right_count = self.right.get_piece_size()
        self.right_sizes = np.array(
            [
                1 if self.right.is_byte(i) else len(self.right.id_to_piece(i).replace(SPACE, " ").encode())
                for i in range(self.right_count)
            ]
        )
        # Every id with each mark that can follow it.
        self.written_ids = [f"{i}{mark}" for i in range(max(len(ranks), self.right_count)) for mark in ",|;"]

    def align(self, text: str | None) -> Alignment:
        """The tokens of a space and the text; none if a tokenizer does not give its bytes back."""
        if not text:
            return NOTHING
        left = np.array(self.left.encode_ordinary(" " + text))
        right = np.array(self.right.encode(text))
        ends = self.left_sizes[left].cumsum().tolist(), self.right_sizes[right].cumsum().tolist()
        if ends[0][-1] != ends[1][-1]:
            return NOTHING
        first, second, length = np.array(common_runs(*ends)).T
        left_ends = np.arange(length.sum()) + np.repeat(first - length.cumsum() + length, length)
        return Alignment(left, right, left_ends, left_ends + np.repeat(second - first, length))

    def links(self, found: Alignment) -> np.ndarray:
        """The tokens that end together, as one number for each pair."""
        return found.left[found.left_ends] * self.right_count + found.right[found.right_ends]

    def written(self, found: Alignment) -> str:
        """Groups as text: ``,`` between tokens, ``|`` between sides, ``;`` between groups."""
        ids = np.zeros(len(found.left) + len(found.right), dtype=np.int64)
        # A token stands behind all tokens of its side before it and those of the other
        # side in earlier groups; on the right, in its own group too.
        sides = (found.left, found.left_ends, found.right_ends, 0), (found.right, found.right_ends, found.left_ends, 1)
        for own, own_ends, other_ends, side in sides:
            last = np.zeros(len(own), dtype=np.int64)
            last[own_ends] = 1
            group = last.cumsum() - last
            before = np.concatenate([[0], other_ends + 1])[group + side]
            ids[np.arange(len(own)) + before] = 3 * own + last * (1 + side)
        return "".join(map(self.written_ids.__getitem__, ids.tolist()))[:-1]


_token_pairs: dict[TokenizerPaths, TokenPairs] = {}


def token_pairs(paths: TokenizerPaths) -> TokenPairs:
    """One pair of tokenizers for each Python process, with what it remembers."""
    if paths not in _token_pairs:
        _token_pairs[paths] = TokenPairs(paths)
    return _token_pairs[paths]


def align_texts(frame: DataFrame, paths: TokenizerPaths, column: str = "text", into: str = "groups") -> DataFrame:
    """Every row with the groups of its text's tokens, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have none, nor have texts that a tokenizer changes (those
    with a literal ``▁``).
    """
    added = T.StructType([T.StructField(into, T.StringType())])

    def prepare():
        pairs = token_pairs(paths)
        return lambda texts: [[pairs.written(pairs.align(text)) for text in texts]]

    return add_text_columns(frame, column, added, prepare)


def _align_and_digest(docs: DataFrame, paths: TokenizerPaths) -> DataFrame:
    """Sizes and digest of every document's groups, and its distinct links with their number."""
    longs = T.ArrayType(T.LongType())
    names = {"n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(), "groups_sha256": T.StringType()}
    added = T.StructType([T.StructField(n, t) for n, t in (names | {"links": longs, "times": longs}).items()])

    def prepare():
        pairs = token_pairs(paths)

        def describe(texts: list) -> list:
            rows = []
            for text in texts:
                found = pairs.align(text)
                links = pairs.links(found)
                digest = hashlib.sha256(pairs.written(found).encode()).hexdigest() if len(links) else ""
                rows.append((len(found.left), len(found.right), len(links), digest, *np.unique(links, return_counts=True)))
            return list(zip(*rows, strict=True)) if rows else [[] for _ in added]

        return describe

    return add_text_columns(docs.select("doc_id", "text"), "text", added, prepare, keep_text=False)


def count_links(linked: DataFrame, right_count: int) -> DataFrame:
    """``(link, number, best)``: how often two tokens are linked in all of ``linked``.

    ``best`` marks the links that no other link of the same right token exceeds.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, numbers = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            links = np.concatenate([links, batch.column(0).flatten().to_numpy()])
            numbers = np.concatenate([numbers, batch.column(1).flatten().to_numpy()])
            if len(links) > PAIRS_AT_ONCE:
                links, numbers = _sum_equal(links, numbers)
                if len(links) > PAIRS_AT_ONCE // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(numbers)], names=["link", "number"])
                    links, numbers = links[:0], numbers[:0]
        yield pa.RecordBatch.from_arrays([*map(pa.array, _sum_equal(links, numbers))], names=["link", "number"])

    counts = linked.select("links", "times").mapInArrow(summed, "link long, number long")
    counts = counts.groupBy("link").agg(F.sum("number").alias("number"))
    counts = stored(counts.withColumn("right", F.col("link") % right_count), "links")
    highest = counts.groupBy("right").agg(F.max("number").alias("highest"))
    return counts.join(highest, "right").select("link", "number", (F.col("number") == F.col("highest")).alias("best"))


def _sum_equal(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, numbers = keys[order], numbers[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(numbers, first) if len(first) else numbers


def align_tokens(docs: DataFrame, paths: TokenizerPaths) -> DataFrame:
    """How the tokens of both tokenizers fit together in every document.

    One row for every row of ``docs``: ``doc_id``; tokens ``n_a`` and ``n_b``;
    ``n_groups`` between common ends; ``n_links`` (pairs of tokens that end together);
    ``n_best`` (links that are the most frequent of their right token in the whole
    corpus, ties included); ``count_sum`` (corpus-wide number of each link, summed); and
    the SHA-256 of the groups as ``align_texts`` writes them.  Documents without
    tokens have zeros and an empty digest.
    """
    right_count = token_pairs(paths).right_count
    linked = _align_and_digest(docs, paths).withColumn("row", F.monotonically_increasing_id())
    linked = stored(linked, "aligned")
    counts = stored(count_links(linked, right_count), "counts")
    frequent = counts.orderBy(F.desc("number"), "link").limit(FREQUENT_PAIRS).toPandas().sort_values("link")
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent["link"].to_numpy(np.int64), frequent["number"].to_numpy(np.int64), frequent["best"].to_numpy(bool))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, best = shared.value
        for batch in batches:
            links, times = (batch.column(at).flatten().to_numpy() for at in (1, 2))
            sizes = batch.column(1).value_lengths().to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            at = np.minimum(np.searchsorted(known, links), max(0, len(known) - 1))
            found = known[at] == links if len(known) else np.zeros(len(links), dtype=bool)

            def of_rows(values: np.ndarray, ends=ends) -> pa.Array:
                return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[ends]).astype(np.int64))

            if len(known):
                sums = of_rows(np.where(found, times * numbers[at], 0)), of_rows(np.where(found & best[at], times, 0))
            else:
                sums = of_rows(0 * times), of_rows(0 * times)
            rest_ends = pa.array(np.concatenate([[0], np.cumsum(~found)])[ends].astype(np.int32))
            rest = [pa.ListArray.from_arrays(rest_ends, pa.array(x[~found])) for x in (links, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *sums, *rest], names=["row", "count_sum", "n_best", "links", "times"]
            )

    looked_up = linked.select("row", "links", "times").mapInArrow(
        look_up, "row long, count_sum long, n_best long, links array<long>, times array<long>"
    )
    looked_up = stored(looked_up, "frequent")
    rest = looked_up.select("row", F.explode(F.arrays_zip("links", "times")).alias("rest"))
    rest = rest.select("row", F.col("rest.links").alias("link"), F.col("rest.times").alias("times")).join(counts, "link")
    of_rest = rest.select(
        "row", (F.col("times") * F.col("number")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best")
    )
    totals = looked_up.select("row", "count_sum", "n_best").union(of_rest).groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")
    )
    return linked.drop("links", "times").join(totals, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
