"""A corrected copy of a warehouse, with all rows left out and why.

Rules apply from parents to children: a row whose parent is left out is left out
too.  The given tables stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaframe.operators import quality
from climaframe.schemas import ID_COLUMNS, STRING_LIMITS, WAREHOUSE

KEPT = "kept"


def _too_long(table: str) -> Column:
    """Whether a text column exceeds its declared length; nulls fit."""
    limits = [(column, limit) for owner, column, limit in STRING_LIMITS if owner == table]
    return reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > limit, F.lit(False)) for c, limit in limits])


def _once(table: str, rows: DataFrame) -> DataFrame:
    """The table's own columns, each id once.  Rows without an id can't be referred to and are left out."""
    key = ID_COLUMNS[table]
    return rows.select(*WAREHOUSE[table].fieldNames()).where(F.col(key).isNotNull()).dropDuplicates([key])


def _orphan(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows with ``orphan``: the parent they name is absent or left out.  No name is no fault."""
    present = parents.where(F.col("outcome") == KEPT).select(key, F.lit(True).alias("present"))
    return rows.join(present, key, "left").withColumn(
        "orphan", F.col(key).isNotNull() & F.col("present").isNull()).drop("present")


def judge_locations(locations: DataFrame) -> DataFrame:
    """Every location once, with its ``outcome``: ``domain`` if a text is too long, else ``kept``."""
    return _once("locations", locations).withColumn("outcome", F.when(_too_long("locations"), "domain").otherwise(KEPT))


def judge_sensors(sensors: DataFrame, judged_locations: DataFrame) -> DataFrame:
    """Every sensor once, with its ``outcome``: ``domain``, ``foreign_key`` or ``kept``."""
    rows = _orphan(_once("sensors", sensors), judged_locations, "location_id")
    outcome = F.when(_too_long("sensors"), "domain").when(F.col("orphan"), "foreign_key").otherwise(KEPT)
    return rows.withColumn("outcome", outcome).drop("orphan")


def judge_readings(readings: DataFrame, judged_sensors: DataFrame) -> DataFrame:
    """Every reading once, with its ``outcome``: ``foreign_key``, ``one_reading``, ``natural_key`` or ``kept``.

    Of the readings of one sensor and date that pass the first two rules, the one with
    the smallest id stays, even if it holds no value.
    """
    rows = _orphan(_once("sensor_readings", readings), judged_sensors, "sensor_id")
    crowded = quality.values_set(*quality.VALUE_COLUMNS) > 1
    rows = rows.withColumn("fault", F.when(F.col("orphan"), "foreign_key").when(crowded, "one_reading")).drop("orphan")
    # Few keys are held twice; only those are joined back.
    key = ["sensor_id", "timestamp"]
    repeated = rows.where(F.col("fault").isNull()).groupBy(*key).agg(
        F.min("sensor_reading_id").alias("first_id"), F.count("*").alias("held")).where("held > 1").drop("held")
    later = F.when(F.col("sensor_reading_id") > F.col("first_id"), "natural_key")
    return rows.join(repeated, key, "left").withColumn(
        "outcome", F.coalesce("fault", later, F.lit(KEPT))).drop("fault", "first_id")


def repair_warehouse(locations: DataFrame, sensors: DataFrame, readings: DataFrame, target: str) -> DataFrame:
    """Write the corrected copy below ``target`` and return what became of every row.

    ``<target>/<table>.parquet`` are the three corrected tables, a folder that every
    job of the package can read.  ``<target>/quarantine/<table>`` holds the rows left
    out with their ``outcome``.  The copy is checked against every integrity rule; a
    violation raises an error.  Returns one row for each table and id.
    """
    spark = readings.sparkSession

    def settled(table: str, judged: DataFrame) -> DataFrame:
        judged.write.parquet(f"{target}/judged/{table}")
        rows = spark.read.schema(judged.schema).parquet(f"{target}/judged/{table}")
        rows.where(F.col("outcome") == KEPT).drop("outcome").select(*WAREHOUSE[table].fieldNames()).write.parquet(
            f"{target}/{table}.parquet")
        rows.where(F.col("outcome") != KEPT).write.parquet(f"{target}/quarantine/{table}")
        return rows

    judged = {"locations": settled("locations", judge_locations(locations))}
    judged["sensors"] = settled("sensors", judge_sensors(sensors, judged["locations"]))
    judged["sensor_readings"] = settled("sensor_readings", judge_readings(readings, judged["sensors"]))

    copy = [spark.read.schema(WAREHOUSE[table]).parquet(f"{target}/{table}.parquet") for table in judged]
    found = quality.validate_warehouse(*copy).limit(20).collect()
    found += quality.duplicate_natural_keys(copy[2]).limit(20).collect()
    if found:
        raise ValueError(f"the corrected copy still breaks integrity rules: {found}")
    outcomes = [
        rows.select(F.lit(table).alias("table_name"), F.col(ID_COLUMNS[table]).alias("row_id"), "outcome")
        for table, rows in judged.items()
    ]
    return reduce(DataFrame.unionByName, outcomes)


# A DuckDB statement of the same result, used as a test of the plan above.
REPAIR_WAREHOUSE_SQL = """
WITH l AS (SELECT DISTINCT location_id AS id,
             CASE WHEN length(region) > 60 OR length(country) > 60 OR length(alpha_3) > 3 THEN 'domain' ELSE 'kept' END AS outcome
           FROM locations),
s AS (SELECT DISTINCT sensor_id AS id,
        CASE WHEN length(sensor_type) > 100 THEN 'domain'
             WHEN location_id NOT IN (SELECT id FROM l WHERE outcome = 'kept') THEN 'foreign_key' ELSE 'kept' END AS outcome
      FROM sensors),
r AS (SELECT DISTINCT sensor_reading_id AS id, sensor_id, timestamp,
        CASE WHEN sensor_id NOT IN (SELECT id FROM s WHERE outcome = 'kept') THEN 'foreign_key'
             WHEN (int_reading IS NOT NULL)::INT + (float_reading IS NOT NULL)::INT + (bool_reading IS NOT NULL)::INT > 1
             THEN 'one_reading' END AS fault
      FROM sensor_readings),
k AS (SELECT id, row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY id) AS n FROM r WHERE fault IS NULL)
SELECT 'locations' AS table_name, id AS row_id, outcome FROM l
UNION ALL SELECT 'sensors', id, outcome FROM s
UNION ALL SELECT 'sensor_readings', r.id, coalesce(fault, CASE WHEN n > 1 THEN 'natural_key' ELSE 'kept' END)
FROM r LEFT JOIN k ON r.id = k.id
"""
