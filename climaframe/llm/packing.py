"""Documents packed into training sequences of several permitted lengths.

Documents are cut into numbered pieces and dealt into shards by a hash of that
number, so rows with equal or no ids spread out too.  A shard holds a bounded number
of pieces, so every task is small and more data means more shards.  Inside
a shard, the longest pieces are placed first, each into the open sequence that it
fills best.  If none has room, a new sequence is opened in the permitted length
that costs least for each token it is likely to hold.  In the end every sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.llm.components import stored
from climaframe.llm.text_tasks import add_text_columns

LENGTHS = (512, 1024, 2048, 4096, 8192)
FIXED_COST = 64  # what a sequence costs besides its tokens, in tokens
SHARD_PIECES = 20_000


def count_tokens(docs: DataFrame, model_path: str, column: str = "text") -> DataFrame:
    """Every row with ``n_tokens``, the number of SentencePiece ids of its whole text; 0 for null."""
    added = T.StructType([T.StructField("n_tokens", T.LongType())])

    def prepare():
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        return lambda texts: [[len(model.encode(text or "")) for text in texts]]

    return add_text_columns(docs, column, added, prepare)


def cost(length: int) -> float:
    """Cost of training on a sequence: its tokens, a share for attention, and a fixed part."""
    return length + length * length / 65_536 + FIXED_COST


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Sequences as (length, numbers of the pieces in it); no piece is longer than the longest length."""
    lengths = tuple(sorted(lengths))
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    left = sum(sizes)
    room: dict[int, list[int]] = defaultdict(list)  # free tokens -> open sequences
    rooms = 0  # bit n is set if a sequence with n free tokens is open
    opened: list[tuple[int, list[int]]] = []
    for i in order:
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                rooms &= ~(1 << free)
        else:
            # A sequence cannot be filled with more than what is still to come.
            usable = [n for n in lengths if n >= size]
            free = min(usable, key=lambda n: (cost(n) / min(n, left), n))
            at = len(opened)
            opened.append((free, []))
        opened[at][1].append(i)
        left -= size
        room[free - size].append(at)
        rooms |= 1 << (free - size)
    packed = []
    for _, inside in opened:
        used = sum(sizes[i] for i in inside)
        packed.append((next(n for n in lengths if n >= used), inside))
    return packed


def pack_documents(sizes: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row for each sequence: sequence_id, length, used, and the pieces in it.

    ``sizes`` has ``doc_id`` and ``n_tokens``.  A document longer than the longest
    permitted length is cut into pieces of that length and a rest; a piece tells
    its document, first token and number of tokens.  Documents without tokens
    are in no sequence.  Repeated rows are packed as often as they occur.
    """
    longest = max(lengths)
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))
    pieces = (
        sizes.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"))
        .where("n_tokens > 0")
        .select("doc_id", "n_tokens", F.explode(starts).alias("start"))
        .select("doc_id", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(longest)).alias("size"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    # Counted and then dealt out: texts are tokenized once, and numbers stay the same if a task runs again.
    pieces = stored(pieces, "pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    # Pandas would turn a column of ids with nulls into floats, which cannot hold every id.
    sharded = pieces.select(
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"),
        F.col("doc_id").isNotNull().alias("has_id"),
        "start",
        "size",
        "number",
        F.pmod(F.xxhash64("number"), F.lit(shards)).alias("shard"),
    )

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        ids = rows["doc_id"].astype(object).where(rows["has_id"], None)
        parts = list(zip(ids, rows["start"], rows["size"], strict=True))
        shard = int(rows["shard"].iloc[0])
        packed = best_fit([int(size) for *_, size in parts], lengths)
        return pd.DataFrame(
            {
                "sequence_id": [number * shards + shard for number in range(len(packed))],
                "length": [length for length, _ in packed],
                "used": [sum(int(parts[i][2]) for i in inside) for _, inside in packed],
                "pieces": [
                    [{"doc_id": parts[i][0], "start": parts[i][1], "size": parts[i][2]} for i in inside]
                    for _, inside in packed
                ],
            }
        )

    return sharded.groupBy("shard").applyInPandas(
        pack,
        "sequence_id long, length long, used long, pieces array<struct<doc_id: bigint, start: bigint, size: bigint>>",
    )
