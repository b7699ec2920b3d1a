"""Trend files ingested as they land, as a Structured Streaming query.

Landed files arrive as line tables (``file_name``, ``line_no``, ``line``),
each file whole, in any order and possibly more than once.  Every
micro-batch is parsed with the batch plan (``wrangle_country_temp``) and
appended to the staged temperature table.

Exactly-once output without a transactional table format:

* A batch's rows are written to the partition ``epoch=<batch id>`` with
  dynamic partition overwrite, so a replayed batch rewrites exactly its
  own output.
* Rows whose ``(country, date)`` is already staged by an *earlier* epoch
  are dropped, so a file that lands again adds nothing.  The staged table
  holds one row per country and month, so this check reads a table that
  stays small however much raw text arrives.
* Progress (which landed files were read) is kept in the checkpoint
  folder, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.plans.wrangle import wrangle_country_temp

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.BinaryType()),
])


def _staged_keys(spark: SparkSession, target: str, before_epoch: int) -> DataFrame | None:
    try:
        staged = spark.read.parquet(target)
    except AnalysisException:
        # Nothing staged yet: the first batch writes the table.
        return None
    if "epoch" not in staged.columns:
        return None
    return staged.filter(F.col("epoch") < before_epoch).select("country", "date")


def ingest_batch(batch: DataFrame, epoch_id: int, catalog: DataFrame, target: str) -> None:
    """Parse one micro-batch of landed lines and append its new months."""
    spark = batch.sparkSession
    rows = wrangle_country_temp(batch, catalog)
    known = _staged_keys(spark, target, epoch_id)
    if known is not None:
        rows = rows.join(known, ["country", "date"], "left_anti")
    (rows.withColumn("epoch", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(target))


def start_trend_ingest(spark: SparkSession, landing: str, catalog: DataFrame, target: str,
                       checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the streaming ingest of line tables landing under ``landing``.

    ``available_now`` processes what has landed and stops, which suits
    scheduled runs; otherwise the query keeps running.  Returns the
    ``StreamingQuery``.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)
    writer = lines.writeStream.foreachBatch(
        lambda batch, epoch_id: ingest_batch(batch, epoch_id, catalog, target)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_temperature(spark: SparkSession, target: str) -> DataFrame:
    """The staged monthly temperature table written by the stream."""
    return spark.read.parquet(target).select("date", "country", "monthly_anomaly")
