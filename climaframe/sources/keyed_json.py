"""A keyed JSON catalog: one object whose keys are entry names.

``{"<name>": {"url": ..., "db_name": ..., "alpha3": ...}, ...}``.  Each
file is one document, read whole; ``from_json`` to a map keeps the keys in
file order, so ``posexplode`` gives each entry its position.  Many catalog
files are read in parallel, one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_TYPE = "map<string, struct<url: string, db_name: string, alpha3: string>>"


def scan_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per key: name, zero-based position in its file, and the entry fields."""
    docs = spark.read.text(path, wholetext=True)
    entries = docs.select(F.posexplode(F.from_json("value", ENTRY_TYPE)).alias("pos", "name", "entry"))
    return entries.select(
        "name", F.col("pos").cast("long").alias("pos"),
        F.col("entry.url").alias("url"), F.col("entry.db_name").alias("db_name"),
        F.col("entry.alpha3").alias("alpha3"))
