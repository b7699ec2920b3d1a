"""The reading fact table and its series view.

Readings are the large table; sensors and locations are dimensions.  The
two dimensions are joined to each other first, so that readings meet a
single dimension on ``sensor_id``.  Copies of a reading are removed with a
shuffle on the reading id, which spreads evenly however many readings one
sensor holds; per-series aggregates then combine map-side before they
shuffle on ``sensor_id``.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.functions.scalars import reading_value

READING_COLUMNS = [
    "sensor_reading_id", "timestamp", "int_reading", "float_reading", "bool_reading", "sensor_id",
]
LOCATION_COLUMNS = ["latitude", "longitude", "region", "country", "alpha_3"]

# Readings compress to a few bytes, so partitions sized by their bytes could hold
# millions of them, which take hundreds of times that memory once they are sorted.
TASK_READINGS = 1 << 20


def tasks_for(readings: DataFrame) -> int:
    """Partitions for about ``TASK_READINGS`` each; for Parquet files the count comes from their footers."""
    return max(readings.sparkSession.sparkContext.defaultParallelism, ceil(readings.count() / TASK_READINGS))


def sensor_dimension(sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """Sensors with their location columns; sensors without a location drop out."""
    return sensors.select("sensor_id", "sensor_type", "location_id").join(
        locations.select("location_id", *LOCATION_COLUMNS), "location_id", "inner"
    ).withColumn("level", F.when(F.col("region").isNull(), "country").otherwise("station"))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with each ``sensor_reading_id`` once.

    Rows that share an id are identical copies, so they also share their
    ``sensor_id``.  The deduplication shuffles on the reading id as well,
    which spreads the rows of a sensor with very many readings over all
    tasks; aggregates downstream then combine map-side.
    """
    return readings.dropDuplicates(["sensor_id", "sensor_reading_id"])


def reading_facts(readings: DataFrame, sensor_dim: DataFrame, prefilter: bool = False) -> DataFrame:
    """Every distinct reading with its sensor and location columns.

    Readings without a sensor, or whose sensor has no location, drop out.
    With ``prefilter``
    (for a dimension narrowed to a few sensors) readings are first
    semi-joined to the dimension's sensors, which adaptive execution
    broadcasts when they are few, so only the chosen readings reach the
    deduplication shuffle.
    """
    tasks = tasks_for(readings)
    if prefilter:
        readings = readings.join(sensor_dim.select("sensor_id"), "sensor_id", "left_semi")
    spread = readings.repartition(tasks, "sensor_id", "sensor_reading_id")
    facts = distinct_readings(spread).join(sensor_dim.repartition(tasks, "sensor_id"), "sensor_id", "inner")
    return facts.select(
        *READING_COLUMNS, "sensor_type", "location_id", *LOCATION_COLUMNS, "level",
    )


def series_values(readings: DataFrame, sensor_dim: DataFrame, prefilter: bool = False) -> DataFrame:
    """One row per distinct reading as a series point.

    ``value`` is the float reading, else the integer reading, else null.
    ``date`` is the reading's timestamp and ``year`` its calendar year.
    ``prefilter`` is passed to ``reading_facts``.
    """
    return reading_facts(readings, sensor_dim, prefilter).select(
        "sensor_id", "sensor_reading_id", "sensor_type", "location_id", "region", "country", "level",
        F.col("timestamp").alias("date"),
        F.year("timestamp").alias("year"),
        reading_value(F.col("float_reading"), F.col("int_reading")).alias("value"),
        "int_reading", "float_reading",
    )


# The same facts and series rows for DuckDB over the three tables; used to
# test the plans above and as the base of every query's test SQL.
FACTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT r.sensor_reading_id, r.timestamp, r.int_reading, r.float_reading, r.bool_reading,
       r.sensor_id, s.sensor_type, s.location_id, l.latitude, l.longitude, l.region,
       l.country, l.alpha_3
FROM r JOIN sensors s ON r.sensor_id = s.sensor_id
       JOIN locations l ON s.location_id = l.location_id
"""

SERIES_SQL = f"""
SELECT sensor_id, sensor_reading_id, sensor_type, location_id, region, country,
       CASE WHEN region IS NULL THEN 'country' ELSE 'station' END AS level,
       timestamp AS date, CAST(year(timestamp) AS INTEGER) AS year,
       coalesce(float_reading, CAST(int_reading AS DOUBLE)) AS value, float_reading
FROM ({FACTS_SQL}) f
"""
