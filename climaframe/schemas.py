"""Explicit schemas of the stored and staged tables."""

from pyspark.sql import types as T

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("alpha_3", T.StringType()),
])

SENSORS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("location_id", T.LongType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("sensor_reading_id", T.LongType()),
    T.StructField("timestamp", T.DateType()),
    T.StructField("int_reading", T.IntegerType()),
    T.StructField("float_reading", T.DoubleType()),
    T.StructField("bool_reading", T.BooleanType()),
    T.StructField("sensor_id", T.LongType()),
])

WAREHOUSE = {
    "locations": LOCATIONS,
    "sensors": SENSORS,
    "sensor_readings": SENSOR_READINGS,
}

# Children before parents: the order in which tables may be dropped.
DROP_ORDER = ["sensor_readings", "sensors", "locations"]

# Declared string lengths of the stored model, in characters.
STRING_LIMITS = [
    ("locations", "region", 60),
    ("locations", "country", 60),
    ("locations", "alpha_3", 3),
    ("sensors", "sensor_type", 100),
]

# Own id column of every warehouse table.
ID_COLUMNS = {
    "locations": "location_id",
    "sensors": "sensor_id",
    "sensor_readings": "sensor_reading_id",
}

STAGED_TEMPERATURE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("monthly_anomaly", T.DoubleType()),
])

STAGED_CO2 = T.StructType([
    T.StructField("year", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("co2", T.DoubleType()),
])

STAGED_STATION = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("alpha_3", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# The four workbook sheets, their stored sensor type and value column.
STATION_METRICS = [
    # (sheet name, sensor_type, value column)
    ("Neuschnee", "new_snow", "int_reading"),
    ("Jahresniederschlag", "precipitation", "float_reading"),
    ("Jahrestemperatur", "temperature", "float_reading"),
    ("Sonnenscheindauer", "sunshine", "float_reading"),
]
