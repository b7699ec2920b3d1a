"""Raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the shared tables,
and works on all that the stage before it kept.  ``run`` writes every result to the
shared scratch folder, so a stage starts from files that survive lost executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climaframe.llm import minhash_dedup, packing, quality_classifier, quality_rules
from climaframe.llm.components import stored
from climaframe.llm.piece_vocabulary import default_model_path


def _keep(docs: DataFrame, choose: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` keeps, given them and the name of the text column.

    Own columns have other names meanwhile, so that none is taken for one that
    an operator adds.
    """
    names = [f"__own_{at}" for at in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    return choose(docs.toDF(*names), text).select(*names).toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _keep(
        docs, lambda rows, text: quality_classifier.score_quality(rows, model, text).where("predicted = 1")
    )


def rules_kept(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that fail no rule of the current policy."""
    return _keep(docs, lambda rows, text: quality_rules.passing(quality_rules.ledger(rows, text)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    return minhash_dedup.drop_near_duplicates(docs, hundredths=80)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences that hold all tokens of the documents."""
    sizes = packing.count_tokens(docs.select("doc_id", "text"), default_model_path())
    return packing.pack_documents(sizes.drop("text"))


STAGES = [
    ("quality_classifier", good_quality),
    ("quality_rules", rules_kept),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
