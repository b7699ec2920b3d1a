"""Station updates applied continuously, as a Structured Streaming query.

Updates arrive in roughly ``received_at`` order; some arrive late and some
batches are sent twice.  The result must equal the batch update over all
rows: for a new reading key the earliest received row wins, which is only
known once the input has ended.  So the stream stores what is probably final
by an event-time watermark on ``received_at``, and amends it in the end:

* Each micro-batch is appended to a received log, partitioned by day of
  arrival and batch id, with dynamic partition overwrite (a replayed batch
  rewrites its own rows only).  A progress table keeps the latest arrival
  of every batch.
* The watermark is the latest ``received_at`` seen minus the allowed
  lateness.  A reading key whose earliest received row is older than the
  watermark is final: its winner is chosen from the log and applied with
  the batch rules (``apply_station_updates``), which insert only keys not
  yet stored, so replays and repeats add nothing.
* Keys that were final at the previous watermark are already applied, and
  every row of a key that becomes final now arrived at or after that
  watermark.  So a micro-batch reads only the log days from the previous
  watermark on: its work follows the arrival window, not the whole log.
* A new station takes its coordinates from its earliest row that has any.
  Final rows of a station that is not stored and has no such row yet are
  kept in a waiting table, one folder for each batch, and join the next one.
* When the input is finished, ``flush`` applies the remaining keys.  Rows may
  have arrived later than the allowed lateness, so it also amends the readings
  and stations that the stream added if an earlier row of theirs came after
  they were stored.  A ledger beside the log tells which rows those are; rows
  stored by others never change.

Progress is kept in the checkpoint folder, the log and the progress table,
so a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.plans.warehouse import amend_station_updates, apply_station_updates, create_tables

UPDATE_SCHEMA = (
    "batch_id STRING, received_at TIMESTAMP, year INT, country STRING, alpha_3 STRING, region STRING, "
    "latitude DOUBLE, longitude DOUBLE, metric STRING, value DOUBLE"
)
KEY = ["country", "region", "metric", "year"]
STATION = ["country", "region"]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # Nothing received yet.
        return None


def _watermark_text(progress: DataFrame, epoch_filter, lateness: str):
    """The watermark over the batches chosen by ``epoch_filter``, as text
    (a session-time timestamp), or None before the first of them."""
    latest = F.max(F.when(epoch_filter, F.col("latest")))
    mark = progress.agg(F.date_format(latest - F.expr(f"INTERVAL {lateness}"),
                                      "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("w")).first()
    return mark["w"]


def apply_final(spark: SparkSession, log_dir: str, progress_dir: str, database: str,
                lateness: str | None, epoch: int | None = None) -> DataFrame | None:
    """Apply the reading keys that are final after batch ``epoch``: their
    earliest received row is older than the watermark.  With ``lateness``
    None every key is applied.  Returns the readings added."""
    log = _read(spark, log_dir)
    if log is None:
        return None
    ledger = f"{progress_dir}_added"
    if lateness is None:
        return apply_station_updates(spark, log.drop("epoch", "received_day"), database, ledger)
    progress = spark.read.parquet(progress_dir)
    now = _watermark_text(progress, F.col("epoch") <= epoch, lateness)
    before = _watermark_text(progress, F.col("epoch") < epoch, lateness)
    recent = log
    if before is not None:
        since = F.lit(before).cast("timestamp")
        recent = log.filter((F.col("received_day") >= F.to_date(since)) & (F.col("received_at") >= since))
    first_seen = recent.groupBy(*KEY).agg(F.min("received_at").alias("first_seen"))
    final_keys = first_seen.filter(F.col("first_seen") < F.lit(now).cast("timestamp")).select(*KEY)
    rows = recent.join(final_keys, KEY, "left_semi").drop("epoch", "received_day")
    placed = _placed_rows(rows, f"{progress_dir}_waiting", database, now, epoch)
    return apply_station_updates(spark, placed, database, ledger)


def _placed_rows(rows: DataFrame, waiting_dir: str, database: str, watermark: str | None, epoch: int) -> DataFrame:
    """Final rows, earlier waiting ones included, of stations that are stored
    or whose earliest coordinates are final; the others go on waiting."""
    waiting = _read(rows.sparkSession, f"{waiting_dir}/{epoch - 1}")
    if waiting is not None:
        rows = rows.unionByName(waiting)
    placed = rows.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & (F.col("received_at") < F.lit(watermark).cast("timestamp")))
    stored = create_tables(rows.sparkSession, database).table("locations")
    known = placed.select(*STATION).unionByName(stored.select(*STATION)).distinct()
    rows.join(known, STATION, "left_anti").write.mode("overwrite").parquet(f"{waiting_dir}/{epoch}")
    return rows.join(known, STATION, "left_semi")


def upsert_batch(batch: DataFrame, epoch_id: int, log_dir: str, progress_dir: str, database: str,
                 lateness: str) -> None:
    epoch = F.lit(epoch_id).cast("long")
    (batch.withColumn("received_day", F.to_date("received_at")).withColumn("epoch", epoch)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("received_day", "epoch").parquet(log_dir))
    (batch.agg(F.max("received_at").alias("latest")).withColumn("epoch", epoch)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(progress_dir))
    apply_final(batch.sparkSession, log_dir, progress_dir, database, lateness, epoch_id)


def start_station_upsert(spark: SparkSession, landing: str, database: str, log_dir: str, checkpoint: str,
                         lateness: str = "60 DAYS", available_now: bool = True):
    """Start applying station updates landing under ``landing`` (Parquet files).

    ``log_dir`` holds the received log and, beside it, the progress table
    (``<log_dir>_progress``).  Returns the ``StreamingQuery``; call
    ``flush`` once the input is complete.
    """
    progress_dir = f"{log_dir.rstrip('/')}_progress"
    updates = spark.readStream.schema(UPDATE_SCHEMA).parquet(landing)
    writer = updates.writeStream.foreachBatch(
        lambda batch, epoch_id: upsert_batch(batch, epoch_id, log_dir, progress_dir, database, lateness)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flush(spark: SparkSession, log_dir: str, database: str) -> None:
    """Apply all remaining keys, and amend added rows whose earliest update came late.

    To be called once the input is complete, or in any pause of the stream
    while nothing else loads the warehouse; it can be called again.
    """
    progress_dir = f"{log_dir.rstrip('/')}_progress"
    apply_final(spark, log_dir, progress_dir, database, None)
    log = _read(spark, log_dir)
    if log is not None:
        amend_station_updates(spark, log.drop("epoch", "received_day"), database, f"{progress_dir}_added")
