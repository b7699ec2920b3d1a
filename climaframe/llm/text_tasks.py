"""Helpers for operators that read texts in Python tasks.

Spark deals the rows out as Arrow batches; each operator adds columns to the
batches it is given, so rows never leave their partition and a lost task is
simply run again.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct words a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000

# A function of one batch of texts (None for null) that returns one sequence
# of values for each added column.
TextFunction = Callable[[list], list]


def add_text_columns(
    frame: DataFrame,
    column: str,
    added: T.StructType,
    prepare: Callable[[], TextFunction],
    keep_text: bool = True,
) -> DataFrame:
    """Every row of ``frame`` with the columns ``added``, computed from ``column``.

    ``prepare`` runs once in each task and returns the function of a batch.
    Columns of ``frame`` that have the name of an added one are replaced.
    Without ``keep_text`` the text itself is left out.  Bytes of a text that are not valid UTF-8 count as replacement characters.
    """
    names = {field.name.lower() for field in added} | (set() if keep_text else {column.lower()})
    kept = [field for field in frame.schema if field.name.lower() not in names]
    arrow_types = [_arrow_type(field.dataType) for field in added]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            values = [
                pa.array(column_values, type=kind)
                for column_values, kind in zip(compute(texts), arrow_types, strict=True)
            ]
            own = batch.columns[: len(kept)]
            yield pa.RecordBatch.from_arrays(
                own + values, names=[f.name for f in kept] + [f.name for f in added]
            )

    given_column = F.col(column)
    if isinstance(frame.select(column).schema[0].dataType, T.StringType):
        given_column = F.make_valid_utf8(given_column)
    # The text travels last under a name of its own, so that it may itself be
    # among the kept or the replaced columns.
    given = frame.select(
        *[F.col(f"`{field.name}`") for field in kept], given_column.alias("__text")
    )
    return given.mapInArrow(task, T.StructType(kept + list(added)))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    plain = {
        T.LongType(): pa.int64(),
        T.IntegerType(): pa.int32(),
        T.DoubleType(): pa.float64(),
        T.FloatType(): pa.float32(),
        T.StringType(): pa.string(),
        T.BinaryType(): pa.binary(),
        T.BooleanType(): pa.bool_(),
    }
    return plain[kind]


class WordNumbers:
    """Numbers words in the order in which a task meets them.

    A vector of properties can then be kept for each word and looked up by
    number, so that only new words cost more than a dictionary lookup.
    """

    def __init__(self) -> None:
        self.numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        self.described = 0

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(
            map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words)
        )

    def new_words(self) -> list[str]:
        """Words met since the last call."""
        fresh = len(self.numbers) - self.described
        self.described = len(self.numbers)
        return list(itertools.islice(reversed(self.numbers), fresh))[::-1]

    def full(self) -> bool:
        return self.described > REMEMBERED_WORDS


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether the crc32 of an id, written as text, leaves the remainder ``fold``."""
    remainder = F.crc32(F.col(id_column).cast("string")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int
) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class: (text, label).

    Documents with contradicting labels are left out.  The choice follows a
    hash of the id, so it is the same in every run.  A document that is stored
    several times gives one row.
    """
    agreed = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where(F.col("label") == F.col("other"))
        .select("doc_id", "label")
    )
    order = F.xxhash64("doc_id")
    chosen = [
        agreed.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    # At most 2 * per_class rows of two numbers: bounded, so safe to broadcast.
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["doc_id"])
