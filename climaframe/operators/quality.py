"""Integrity rules of the warehouse as operators that return violating rows.

Parquet tables cannot enforce keys or checks, so each rule is a plan that
lists the rows breaking it; a load stops or quarantines before writing
when any come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.schemas import ID_COLUMNS, STRING_LIMITS

VALUE_COLUMNS = ["int_reading", "float_reading", "bool_reading"]


def values_set(*cols: str):
    """How many of the given columns are non-null."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def check_one_reading(readings: DataFrame) -> DataFrame:
    """Readings with more than one value column set, once per id."""
    return readings.select("sensor_reading_id", values_set(*VALUE_COLUMNS).alias("set")).filter(
        F.col("set") > 1).dropDuplicates(["sensor_reading_id"]).select(
        "sensor_reading_id", F.col("set").cast("int").alias("set"))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids that are null or held by more than one row, per table.

    ``rows`` counts the rows holding the id, identical repeats included;
    all null ids of a table form one group.  The count is a partial
    aggregate, so a repeated id costs one row per task before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        key = ID_COLUMNS[name]
        parts.append(df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rows")).filter(
            F.col("id").isNull() | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(locations: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Sensors and readings whose non-null reference has no parent, once per child id."""
    bad_sensors = sensors.filter(F.col("location_id").isNotNull()).join(
        locations.select("location_id"), "location_id", "left_anti").select(
        F.lit("sensors").alias("table_name"), F.col("sensor_id").alias("id"),
        F.col("location_id").alias("ref"))
    bad_readings = readings.filter(F.col("sensor_id").isNotNull()).join(
        sensors.select("sensor_id"), "sensor_id", "left_anti").select(
        F.lit("sensor_readings").alias("table_name"), F.col("sensor_reading_id").alias("id"),
        F.col("sensor_id").alias("ref"))
    return bad_sensors.unionByName(bad_readings).dropDuplicates(["table_name", "id"])


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored strings longer than their declared length (nulls pass)."""
    parts = []
    for table, column, limit in STRING_LIMITS:
        if table not in tables:
            continue
        df = tables[table]
        parts.append(df.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(ID_COLUMNS[table]).cast("long").alias("id"),
            F.char_length(column).cast("int").alias("length"),
        ).filter(F.col("length") > limit))
    if not parts:
        any_table = next(iter(tables.values()))
        return any_table.sparkSession.createDataFrame(
            [], "table_name STRING, column_name STRING, id BIGINT, length INT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["table_name", "column_name", "id"])


def validate_warehouse(locations: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Every integrity rule at once: one row per (rule, table, row id)."""
    tables = {"locations": locations, "sensors": sensors, "sensor_readings": readings}
    one = check_one_reading(readings).select(
        F.lit("one_reading").alias("rule"), F.lit("sensor_readings").alias("table_name"),
        F.col("sensor_reading_id").alias("row_id"))
    pk = check_primary_key(tables).select(
        F.lit("primary_key").alias("rule"), "table_name", F.col("id").alias("row_id"))
    fk = check_foreign_key(locations, sensors, readings).select(
        F.lit("foreign_key").alias("rule"), "table_name", F.col("id").alias("row_id"))
    dom = check_domains(tables).select(
        F.lit("domain").alias("rule"), "table_name", F.col("id").alias("row_id"))
    return one.unionByName(pk).unionByName(fk).unionByName(dom).distinct()


def duplicate_natural_keys(readings: DataFrame) -> DataFrame:
    """Readings of one sensor and date stored under more than one id.

    ``values`` counts distinct non-null values of the integer and the float
    column separately and adds them.  Most dates have one id: they are left out by
    their smallest and largest id, before anything distinct is counted.
    """
    several = readings.groupBy("sensor_id", "timestamp").agg(
        F.min("sensor_reading_id").alias("least"), F.max("sensor_reading_id").alias("most")).where(
        "least < most").select(F.col("sensor_id").alias("_sensor"), F.col("timestamp").alias("_date"))
    repeated = readings.join(several, F.col("sensor_id").eqNullSafe(F.col("_sensor"))
                             & F.col("timestamp").eqNullSafe(F.col("_date")), "left_semi")
    return repeated.groupBy("sensor_id", "timestamp").agg(
        F.count_distinct("sensor_reading_id").alias("ids"),
        (F.count_distinct("int_reading") + F.count_distinct("float_reading")).alias("values"),
        F.min("sensor_reading_id").alias("min_id"),
        F.max("sensor_reading_id").alias("max_id"),
    ).select(
        "sensor_id", "timestamp", "ids", F.col("values").cast("long").alias("values"), "min_id", "max_id")


def table_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of each table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the same results, used as tests of the plans above.
CHECK_ONE_READING_SQL = """
SELECT DISTINCT sensor_reading_id,
       CAST((int_reading IS NOT NULL)::INT + (float_reading IS NOT NULL)::INT + (bool_reading IS NOT NULL)::INT
            AS INTEGER) AS set
FROM sensor_readings
WHERE (int_reading IS NOT NULL)::INT + (float_reading IS NOT NULL)::INT + (bool_reading IS NOT NULL)::INT > 1
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'locations' AS table_name, location_id AS id, count(*) AS rows FROM locations GROUP BY location_id
HAVING location_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'sensors', sensor_id, count(*) FROM sensors GROUP BY sensor_id HAVING sensor_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'sensor_readings', sensor_reading_id, count(*) FROM sensor_readings GROUP BY sensor_reading_id
HAVING sensor_reading_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT 'sensors' AS table_name, sensor_id AS id, location_id AS ref FROM sensors
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION
SELECT DISTINCT 'sensor_readings', sensor_reading_id, sensor_id FROM sensor_readings
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL)
"""

CHECK_DOMAINS_SQL = """
SELECT DISTINCT 'locations' AS table_name, 'region' AS column_name, location_id AS id,
       CAST(length(region) AS INTEGER) AS length FROM locations WHERE length(region) > 60
UNION SELECT DISTINCT 'locations', 'country', location_id, CAST(length(country) AS INTEGER) FROM locations
      WHERE length(country) > 60
UNION SELECT DISTINCT 'locations', 'alpha_3', location_id, CAST(length(alpha_3) AS INTEGER) FROM locations
      WHERE length(alpha_3) > 3
UNION SELECT DISTINCT 'sensors', 'sensor_type', sensor_id, CAST(length(sensor_type) AS INTEGER) FROM sensors
      WHERE length(sensor_type) > 100
"""

VALIDATE_WAREHOUSE_SQL = f"""
SELECT DISTINCT 'one_reading' AS rule, 'sensor_readings' AS table_name, sensor_reading_id AS row_id
FROM ({CHECK_ONE_READING_SQL}) a
UNION SELECT 'primary_key', table_name, id FROM ({CHECK_PRIMARY_KEY_SQL}) b
UNION SELECT 'foreign_key', table_name, id FROM ({CHECK_FOREIGN_KEY_SQL}) c
UNION SELECT 'domain', table_name, id FROM ({CHECK_DOMAINS_SQL}) d
"""

DUPLICATE_NATURAL_KEYS_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, timestamp, sensor_reading_id, int_reading, float_reading FROM sensor_readings)
SELECT sensor_id, timestamp, count(DISTINCT sensor_reading_id) AS ids,
       count(DISTINCT int_reading) + count(DISTINCT float_reading) AS values,
       min(sensor_reading_id) AS min_id, max(sensor_reading_id) AS max_id
FROM r GROUP BY sensor_id, timestamp HAVING count(DISTINCT sensor_reading_id) >= 2
"""

TABLE_COUNT_SQL = """
SELECT 'locations' AS table_name, count(*) AS row_count FROM locations
UNION ALL SELECT 'sensors', count(*) FROM sensors
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
"""
