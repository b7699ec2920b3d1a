"""Served series: the warehouse read back as dated series.

Each function takes the reading facts (``operators.facts.reading_facts``)
and returns a plan; nothing is collected.  The SQL constants state the
same results for DuckDB over the three warehouse tables and are used as
tests of the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.operators.facts import FACTS_SQL, SERIES_SQL
from climaframe.sources.connectors import write_csv

STATION_TYPES = ["new_snow", "precipitation", "sunshine", "temperature"]
COUNTRY_TYPES = ["temperature", "co2"]

READING_FACTS_SQL = FACTS_SQL


def station_series(facts: DataFrame) -> DataFrame:
    """Yearly station series of the four station metrics, one row per reading.

    ``value`` is the integer column for new snow and the float column for
    the others; readings without a value stay with a null.
    """
    rows = facts.filter(F.col("region").isNotNull() & F.col("sensor_type").isin(STATION_TYPES))
    value = F.when(F.col("sensor_type") == "new_snow", F.col("int_reading").cast("double")).otherwise(
        F.col("float_reading"))
    return rows.select(
        F.col("sensor_type").alias("metric"),
        F.year("timestamp").alias("year"),
        "country", "region",
        value.alias("value"),
    ).orderBy(F.asc_nulls_last("metric"), F.asc_nulls_last("region"), F.asc_nulls_last("year"))


STATION_SERIES_SQL = f"""
SELECT sensor_type AS metric, CAST(year(timestamp) AS INTEGER) AS year, country, region,
       CASE WHEN sensor_type = 'new_snow' THEN CAST(int_reading AS DOUBLE) ELSE float_reading END AS value
FROM ({FACTS_SQL}) f
WHERE region IS NOT NULL AND sensor_type IN ('new_snow', 'precipitation', 'sunshine', 'temperature')
ORDER BY metric, region, year
"""


def country_series(facts: DataFrame) -> DataFrame:
    """Monthly anomaly and yearly CO2 of every country, with its code."""
    rows = facts.filter(F.col("region").isNull() & F.col("sensor_type").isin(COUNTRY_TYPES))
    return rows.select(
        F.col("sensor_type").alias("metric"),
        F.col("timestamp").alias("date"),
        "country", "alpha_3",
        F.col("float_reading").alias("value"),
    ).orderBy(F.asc_nulls_last("metric"), F.asc_nulls_last("country"), F.asc_nulls_last("date"))


COUNTRY_SERIES_SQL = f"""
SELECT sensor_type AS metric, timestamp AS date, country, alpha_3, float_reading AS value
FROM ({FACTS_SQL}) f
WHERE region IS NULL AND sensor_type IN ('temperature', 'co2')
ORDER BY metric, country, date
"""


def country_readings(facts: DataFrame, country: str = "Valdoria", level: str = "country") -> DataFrame:
    """One country's raw temperature and CO2 readings in time order.

    ``level='country'`` keeps the whole-country location only; ``'all'``
    also keeps the country's stations, whose temperatures are absolute
    values rather than anomalies.
    """
    if level not in ("country", "all"):
        raise ValueError(f"level must be 'country' or 'all', not {level!r}")
    rows = facts.filter((F.col("country") == country) & F.col("sensor_type").isin(COUNTRY_TYPES))
    if level == "country":
        rows = rows.filter(F.col("region").isNull())
    return rows.select(
        "sensor_reading_id", "sensor_id", "country", "region", "sensor_type", "timestamp",
        "int_reading", "float_reading", "bool_reading",
    ).orderBy(F.asc_nulls_last("sensor_type"), F.asc_nulls_last("timestamp"), "sensor_reading_id")


COUNTRY_READINGS_SQL = f"""
SELECT sensor_reading_id, sensor_id, country, region, sensor_type, timestamp,
       int_reading, float_reading, bool_reading
FROM ({FACTS_SQL}) f
WHERE country = 'Valdoria' AND region IS NULL AND sensor_type IN ('temperature', 'co2')
ORDER BY sensor_type, timestamp, sensor_reading_id
"""


def station_snow_history(facts: DataFrame, country: str = "Valdoria") -> DataFrame:
    """One country's station new-snow readings ordered by time and station."""
    rows = facts.filter(
        (F.col("country") == country) & F.col("region").isNotNull() & (F.col("sensor_type") == "new_snow"))
    return rows.select(
        "timestamp", "region", F.col("int_reading").alias("new_snow"),
    ).orderBy(F.asc_nulls_last("timestamp"), F.asc_nulls_last("region"))


STATION_SNOW_HISTORY_SQL = f"""
SELECT timestamp, region, int_reading AS new_snow
FROM ({FACTS_SQL}) f
WHERE country = 'Valdoria' AND region IS NOT NULL AND sensor_type = 'new_snow'
ORDER BY timestamp, region
"""


def clean_series(facts: DataFrame, country: str = "Valdoria") -> tuple[DataFrame, DataFrame]:
    """One country's temperature and CO2 as dated series without missing values.

    Returns the series and a report of the readings left out: one row per
    metric and year with the number of readings that had no value.
    """
    rows = facts.filter(
        (F.col("country") == country) & F.col("region").isNull() & F.col("sensor_type").isin(COUNTRY_TYPES))
    series = rows.filter(F.col("float_reading").isNotNull()).select(
        F.col("sensor_type").alias("metric"),
        F.col("timestamp").alias("date"),
        F.col("float_reading").alias("value"),
    )
    dropped = rows.filter(F.col("float_reading").isNull()).groupBy(
        F.col("sensor_type").alias("metric"), F.year("timestamp").alias("year"),
    ).agg(F.count(F.lit(1)).alias("dropped"))
    return series, dropped


CLEAN_SERIES_SQL = f"""
SELECT sensor_type AS metric, timestamp AS date, float_reading AS value
FROM ({FACTS_SQL}) f
WHERE country = 'Valdoria' AND region IS NULL AND sensor_type IN ('temperature', 'co2')
  AND float_reading IS NOT NULL
"""


def served_rows(facts: DataFrame) -> DataFrame:
    """The six served series as one frame with a ``dataset`` column.

    Station rows are named by their sensor type and dated 1 January of
    their year; country rows are ``country_temperature`` and ``country_co2``.
    """
    station = facts.filter(F.col("region").isNotNull() & F.col("sensor_type").isin(STATION_TYPES)).select(
        F.col("sensor_type").alias("dataset"),
        F.make_date(F.year("timestamp"), F.lit(1), F.lit(1)).alias("date"),
        "country", "region",
        F.lit(None).cast("string").alias("alpha_3"),
        F.when(F.col("sensor_type") == "new_snow", F.col("int_reading").cast("double"))
        .otherwise(F.col("float_reading")).alias("value"),
    )
    country = facts.filter(F.col("region").isNull() & F.col("sensor_type").isin(COUNTRY_TYPES)).select(
        F.concat(F.lit("country_"), F.col("sensor_type")).alias("dataset"),
        F.col("timestamp").alias("date"),
        "country",
        F.lit(None).cast("string").alias("region"),
        "alpha_3",
        F.col("float_reading").alias("value"),
    )
    return station.unionByName(country)


EXPORT_DATASETS_SQL = f"""
SELECT sensor_type AS dataset, make_date(CAST(year(timestamp) AS INTEGER), 1, 1) AS date, country, region,
       CAST(NULL AS VARCHAR) AS alpha_3,
       CASE WHEN sensor_type = 'new_snow' THEN CAST(int_reading AS DOUBLE) ELSE float_reading END AS value
FROM ({FACTS_SQL}) f
WHERE region IS NOT NULL AND sensor_type IN ('new_snow', 'precipitation', 'sunshine', 'temperature')
UNION ALL
SELECT 'country_' || sensor_type, timestamp, country, CAST(NULL AS VARCHAR), alpha_3, float_reading
FROM ({FACTS_SQL}) f
WHERE region IS NULL AND sensor_type IN ('temperature', 'co2')
"""


def export_datasets(facts: DataFrame, out_dir: str) -> DataFrame:
    """Write the six served series as headed CSV folders below ``out_dir``.

    One folder per dataset (``out_dir/dataset=<name>``), written in a single
    pass over the facts; earlier output is replaced.  Returns the served rows.
    """
    rows = served_rows(facts)
    write_csv(rows, out_dir, partition_by="dataset")
    return rows


def station_year_panel(values: DataFrame) -> DataFrame:
    """One row per station and year with its four metrics side by side.

    ``values`` is ``series_values``; a metric is the mean of that year's
    non-null values of its type.
    """
    rows = values.filter(F.col("region").isNotNull())
    return rows.groupBy("location_id", "year").agg(
        F.first("country").alias("country"),
        F.first("region").alias("region"),
        *[F.avg(F.when(F.col("sensor_type") == t, F.col("value"))).alias(t)
          for t in ["new_snow", "precipitation", "temperature", "sunshine"]],
    )


STATION_YEAR_PANEL_SQL = f"""
SELECT location_id, year, any_value(country) AS country, any_value(region) AS region,
       avg(CASE WHEN sensor_type = 'new_snow' THEN value END) AS new_snow,
       avg(CASE WHEN sensor_type = 'precipitation' THEN value END) AS precipitation,
       avg(CASE WHEN sensor_type = 'temperature' THEN value END) AS temperature,
       avg(CASE WHEN sensor_type = 'sunshine' THEN value END) AS sunshine
FROM ({SERIES_SQL}) v
WHERE region IS NOT NULL
GROUP BY location_id, year
"""
