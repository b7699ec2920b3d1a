"""One entry point for each text job, each a function of ``(spark, root)``.

``root`` holds ``<table>.parquet`` folders.  Every job works on the whole of its
tables and returns one row for each row, key or group that it judges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.llm import (
    class_model,
    embedding_dedup,
    filter_audit,
    language_id,
    minhash_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    token_alignment,
    toxicity,
    url_filter,
)
from climaframe.llm.piece_vocabulary import default_model_path
from climaframe.llm.text_tasks import in_fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, root, "documents")
    model = language_id.learn_languages(docs.where(~in_fold("doc_id", 4, 2)), default_model_path())
    texts = docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "text")
    return language_id.identify_languages(texts, model).drop("text")


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    texts = _table(spark, root, "documents").select("doc_id", "text")
    return sentencepiece_codec.round_trip_digests(texts, default_model_path()).drop("text")


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality_classifier.learn_quality(docs, labels.where(~in_fold("doc_id", 5, 0)))
    texts = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "text")
    return quality_classifier.score_quality(texts, model).drop("text")


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~in_fold("doc_id", 3, 1)))
    texts = docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "text")
    return toxicity.score_toxicity(texts, model).drop("text")


def quality_ledger_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    texts = _table(spark, root, "documents").select("doc_id", "text")
    base = quality_rules.passes("base")
    entries = quality_rules.ledger(texts).drop("text")
    return entries.withColumn("base_failed", ~base).withColumn("kept", quality_rules.passes())


URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def verdicts_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and verdict of every vector."""
    return embedding_dedup.find_near_vectors(_table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count, component and verdict of every document."""
    return minhash_dedup.find_near_duplicates(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences that hold every token of every document once."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return packing.pack_documents(packing.count_tokens(docs, default_model_path()).drop("text"))


def filter_orders_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove in every order, for each source."""
    failures = filter_audit.find_failures(_table(spark, root, "documents"))
    return filter_audit.audit_orders(failures, _table(spark, root, "labels"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document, learned from nine tenths of them."""
    texts = _table(spark, root, "documents").select("doc_id", in_fold("doc_id", 10, 0).alias("held_out"), "text")
    return class_model.score_texts(texts, training="NOT held_out")


def aligned_tokens_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    return token_alignment.align_tokens(_table(spark, root, "documents"), token_alignment.default_tokenizers())
