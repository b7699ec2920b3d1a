"""What newly landed files change in the stored country series, and storing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.functions.scalars import round_half_even
from climaframe.operators.facts import SERIES_SQL, sensor_dimension, series_values
from climaframe.plans.warehouse import Warehouse, check_before_write, create_tables
from climaframe.plans.wrangle import WRANGLE_COUNTRY_CO2_SQL, WRANGLE_COUNTRY_TEMP_SQL

DECIMALS = {"temperature": 3, "co2": 5}


def source_rows(temperature: DataFrame, co2: DataFrame) -> DataFrame:
    """Staged temperatures and emissions as ``(country, metric, date, value)``, rounded as they are stored."""
    parts = [("temperature", temperature, "date", "monthly_anomaly"), ("co2", co2, "year", "co2")]
    rows = [
        staged.select("country", F.lit(metric).alias("metric"), F.col(date).alias("date"),
                      round_half_even(F.col(value), DECIMALS[metric]).alias("value"))
        for metric, staged, date, value in parts
    ]
    return rows[0].unionByName(rows[1])


def source_revisions(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Values that are new, changed or gone in ``source`` against the stored country readings.

    Of several stored readings of one country, metric and date the smallest id counts.
    A null value equals a null one and differs from any number.  A country that has
    no source row of a metric is not compared in it: its file is missing, which
    revises nothing.
    """
    metric = F.col("sensor_type")
    rounded = F.when(metric == "co2", round_half_even(F.col("float_reading"), DECIMALS["co2"])).otherwise(
        round_half_even(F.col("float_reading"), DECIMALS["temperature"]))
    held = stored.select("country", metric.alias("metric"), "date", rounded.alias("value"), F.col("sensor_reading_id").alias("id"))
    # One shuffle brings both sides of a date together; each combines before it.
    both = source.withColumn("id", F.lit(None).cast("long")).unionByName(held)
    landed = F.col("id").isNull()
    compared = both.groupBy("country", "metric", "date").agg(
        F.max(landed).alias("in_source"), F.max(~landed).alias("in_stored"),
        F.max(F.when(landed, F.col("value"))).alias("source_value"), F.min_by("value", "id").alias("stored_value"))
    status = F.when(~F.col("in_stored"), "new").when(~F.col("in_source"), "gone").when(
        ~F.col("source_value").eqNullSafe(F.col("stored_value")), "changed")
    delivered = source.select("country", "metric").distinct()
    revised = compared.select("country", "metric", "date", status.alias("status"), "source_value", "stored_value")
    return revised.where("status IS NOT NULL").join(delivered, ["country", "metric"], "left_semi")


def _country_values(wh: Warehouse) -> DataFrame:
    """Stored temperature and CO2 readings of countries as series rows."""
    chosen = sensor_dimension(wh.table("sensors"), wh.table("locations")).where(
        F.col("region").isNull() & F.col("sensor_type").isin(*DECIMALS))
    return series_values(wh.table("sensor_readings"), chosen, prefilter=True)


def _add_country_sensors(wh: Warehouse, wanted: DataFrame, catalog: DataFrame) -> None:
    """Create the country locations, then the sensors, that ``(country, sensor_type)`` of ``wanted`` lack."""
    codes = catalog.groupBy(F.col("db_name").alias("country")).agg(F.min_by("alpha3", "entry_pos").alias("alpha_3"))
    held = wh.table("locations").where("region IS NULL")
    unplaced = wanted.select("country").distinct().join(held, "country", "left_anti").join(codes, "country", "left")
    nowhere = {column: F.lit(None).cast(kind) for column, kind in
               [("region", "string"), ("latitude", "double"), ("longitude", "double")]}
    places = wh.number("locations", unplaced.withColumns(nowhere))
    check_before_write(locations=places, lengths=False)
    wh.append("locations", places, numbered=True)
    homes = wh.table("locations").where("region IS NULL").groupBy("country").agg(F.min("location_id").alias("location_id"))
    lacking = wanted.join(_country_sensors(wh), ["country", "sensor_type"], "left_anti").join(homes, "country")
    sensors = wh.number("sensors", lacking.select("location_id", "sensor_type"))
    check_before_write(sensors=sensors, parent_locations=wh.table("locations"))
    wh.append("sensors", sensors, numbered=True)


def _country_sensors(wh: Warehouse) -> DataFrame:
    """The sensor that takes new readings of each country and type."""
    return sensor_dimension(wh.table("sensors"), wh.table("locations")).where("region IS NULL").groupBy(
        "country", "sensor_type").agg(F.min("sensor_id").alias("sensor_id"))


def refresh_country_series(source: DataFrame, catalog: DataFrame, database: str) -> DataFrame:
    """Bring the stored country series up to date with ``source`` (see ``source_rows``).

    New values are added, with the locations and sensors they need; changed ones, nulls
    too, replace the value of the stored reading that counts.  All other readings stay,
    also those the source no longer holds.  Replaced values are first appended to the
    table ``replaced_readings``; a refresh that is stopped right after that notes them
    again when it is repeated.  A finished refresh changes nothing when repeated.
    Returns the whole series, each row ``new``, ``changed`` or ``kept``.
    """
    wh = create_tables(source.sparkSession, database)
    before = _country_values(wh)
    revised = source_revisions(source, before).where("status <> 'gone'").checkpoint()

    counting = before.groupBy("country", F.col("sensor_type").alias("metric"), "date").agg(
        F.min("sensor_reading_id").alias("sensor_reading_id"), F.min_by("float_reading", "sensor_reading_id").alias("replaced"))
    changes = counting.join(revised.where("status = 'changed'"), ["country", "metric", "date"]).select(
        "sensor_reading_id", "country", "metric", "date", "replaced", F.col("source_value").alias("float_reading")).checkpoint()
    if not changes.isEmpty():
        changes.withColumn("replaced_at", F.current_timestamp()).write.mode("append").saveAsTable(wh.name("replaced_readings"))
        wh.amend("sensor_readings", changes.select("sensor_reading_id", F.col("date").alias("timestamp"), "float_reading"))

    new = revised.where("status = 'new'").withColumnRenamed("metric", "sensor_type")
    _add_country_sensors(wh, new.select("country", "sensor_type").distinct(), catalog)
    readings = new.join(_country_sensors(wh), ["country", "sensor_type"]).select(
        "sensor_id", F.col("date").alias("timestamp"), F.col("source_value").alias("float_reading"),
        F.lit(None).cast("int").alias("int_reading"), F.lit(None).cast("boolean").alias("bool_reading"))
    readings = wh.number("sensor_readings", readings)
    check_before_write(readings=readings, parent_sensors=wh.table("sensors"))
    wh.append("sensor_readings", readings, numbered=True)

    after = _country_values(wh).groupBy("country", F.col("sensor_type").alias("metric"), "date").agg(
        F.min_by("float_reading", "sensor_reading_id").alias("value"))
    return after.join(revised.select("country", "metric", "date", "status"), ["country", "metric", "date"], "left").select(
        "country", "metric", "date", "value", F.coalesce("status", F.lit("kept")).alias("status"))


def latest_known_value(values: DataFrame) -> DataFrame:
    """Every monthly anomaly of a country with the last CO2 value on record by then.

    ``values`` are series rows of countries.  A country's readings are first reduced
    to their distinct dates; emissions are carried forward over those, so only the
    calendar bounds what one task orders.  Of several emissions of one day the
    smallest reading id counts.
    """
    temperatures = values.where("sensor_type = 'temperature'")
    emitted = (F.col("sensor_type") == "co2") & F.col("float_reading").isNotNull()
    days = values.where(emitted | (F.col("sensor_type") == "temperature")).groupBy("country", "date").agg(
        F.min_by("float_reading", F.when(emitted, F.col("sensor_reading_id"))).alias("co2"))
    so_far = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    co2_date = F.when(F.col("co2").isNotNull(), F.col("date"))
    known = days.select("country", "date", F.last("co2", ignorenulls=True).over(so_far).alias("co2"),
                        F.last(co2_date, ignorenulls=True).over(so_far).alias("co2_date"))
    return temperatures.join(known, ["country", "date"], "left").select(
        "sensor_reading_id", "country", "date", F.col("float_reading").alias("anomaly"), "co2", "co2_date")


# DuckDB statements of the same results, used as tests of the plans above.
SOURCE_REVISIONS_SQL = f"""
WITH src AS (
  SELECT country, 'temperature' AS metric, date, round_even(monthly_anomaly * 1000, 0) / 1000 AS v FROM ({WRANGLE_COUNTRY_TEMP_SQL})
  UNION ALL SELECT country, 'co2', year, round_even(co2 * 100000, 0) / 100000 FROM ({WRANGLE_COUNTRY_CO2_SQL})),
st AS (
  SELECT country, sensor_type AS metric, date, CASE sensor_type WHEN 'co2' THEN round_even(float_reading * 100000, 0) / 100000
           ELSE round_even(float_reading * 1000, 0) / 1000 END AS v
  FROM ({SERIES_SQL}) WHERE level = 'country' AND sensor_type IN ('temperature', 'co2')
  QUALIFY row_number() OVER (PARTITION BY country, sensor_type, date ORDER BY sensor_reading_id) = 1)
SELECT coalesce(src.country, st.country) AS country, coalesce(src.metric, st.metric) AS metric,
       coalesce(src.date, st.date) AS date,
       CASE WHEN st.country IS NULL THEN 'new' WHEN src.country IS NULL THEN 'gone' ELSE 'changed' END AS status,
       src.v AS source_value, st.v AS stored_value
FROM src FULL JOIN st ON src.country = st.country AND src.metric = st.metric AND src.date = st.date
WHERE (src.country IS NULL OR st.country IS NULL OR src.v IS DISTINCT FROM st.v)
  AND (coalesce(src.country, st.country), coalesce(src.metric, st.metric)) IN (SELECT (country, metric) FROM src)
"""

REFRESH_COUNTRY_SERIES_SQL = f"""
WITH revised AS (SELECT * FROM ({SOURCE_REVISIONS_SQL}) WHERE status <> 'gone'),
stored AS (SELECT country, sensor_type AS metric, date, float_reading AS value FROM ({SERIES_SQL})
           WHERE level = 'country' AND sensor_type IN ('temperature', 'co2')
           QUALIFY row_number() OVER (PARTITION BY country, sensor_type, date ORDER BY sensor_reading_id) = 1)
SELECT country, metric, date, CASE WHEN status IS NULL THEN value ELSE source_value END AS value,
       coalesce(status, 'kept') AS status
FROM stored FULL JOIN revised USING (country, metric, date)
"""

LATEST_KNOWN_VALUE_SQL = f"""
WITH s AS (SELECT * FROM ({SERIES_SQL}) WHERE level = 'country'),
c AS (SELECT country, date, float_reading AS co2 FROM s WHERE sensor_type = 'co2' AND float_reading IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY country, date ORDER BY sensor_reading_id) = 1)
SELECT t.sensor_reading_id, t.country, t.date, t.float_reading AS anomaly, c.co2, c.date AS co2_date
FROM (SELECT * FROM s WHERE sensor_type = 'temperature') t ASOF LEFT JOIN c ON t.country = c.country AND t.date >= c.date
"""
