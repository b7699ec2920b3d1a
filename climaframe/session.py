"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the package: adaptive execution re-plans
# joins and partition counts from runtime sizes, and skewed join partitions
# are split.  Timestamps are read and written in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the package defaults applied.

    ``master`` is only set when given, so that a cluster launcher keeps
    control of it.
    """
    builder = SparkSession.builder.appName("climaframe")
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so
    that the folder must be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
