"""The warehouse: locations, sensors and readings as catalog tables.

The three tables live in one catalog database.  Loads build new rows as
plans, check them with the integrity rules before anything is written,
and append parents before children.  Ids are unique 64-bit values above
those already stored: ``monotonically_increasing_id`` plus the stored
maximum, which needs no single-task numbering.  Each parent table is
written and read back before its children are built, so ids that children
refer to are fixed on storage and never recomputed.

Readings are stored in one partition for each year, so that an update reads and
an amendment rewrites only the years it concerns.

Updates insert only natural keys that are not stored yet (anti-joins on
the keys), so a repeated run adds nothing and stored rows never change.
Only rows that a stream of updates added itself are amended, when an earlier
update of theirs arrives late.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.functions.scalars import round_half_even, round_to_int, year_to_date
from climaframe.operators import quality
from climaframe.schemas import DROP_ORDER, ID_COLUMNS, STATION_METRICS, WAREHOUSE

# Sensor type and decimals of every staged dataset.  Station metrics keep
# their values unrounded, except new snow, which is stored as an integer.
DATASET_TYPES = {
    "temperature": ("temperature", 3),
    "co2": ("co2", 5),
    **{sheet: (sensor_type, None) for sheet, sensor_type, _ in STATION_METRICS},
}
INT_TYPES = {sensor_type for _, sensor_type, column in STATION_METRICS if column == "int_reading"}
NAME_LIMIT = 60
# Partition of a stored reading; readings without a date share partition 0.
YEAR = "coalesce(year(timestamp), 0)"
LARGEST_ID = "climaframe.largest_id"


@dataclass
class Warehouse:
    """The three tables of one catalog database."""

    spark: SparkSession
    database: str

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """The stored table as it is now.

        The file listing is refreshed first: another session (a streaming
        query's, for one) may have appended since this session last read it.
        """
        return self._open(table).drop("year")

    def _open(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def readings_of(self, dates: DataFrame) -> DataFrame:
        """Stored readings of every year in the ``timestamp`` column of ``dates``; no other year's files are read."""
        return self._open("sensor_readings").where(F.col("year").isin(_years(dates))).select(
            *WAREHOUSE["sensor_readings"].fieldNames())

    def create(self, location: str | None = None) -> None:
        """Create the database and the three tables if absent, parents first."""
        where = f" LOCATION '{location}'" if location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        for table in reversed(DROP_ORDER):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in WAREHOUSE[table].fields)
            by_year = table == "sensor_readings"
            statement = (f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}{', year INT' if by_year else ''}) "
                         f"USING parquet{' PARTITIONED BY (year)' if by_year else ''}")
            try:
                self.spark.sql(statement)
            except SparkRuntimeException as error:
                if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                    raise
                # A table that was amended and then dropped left its first folder.
                self.spark.sql(f"{statement} LOCATION '{self._new_folder(table)}'")

    def append(self, table: str, rows: DataFrame, numbered: bool = False) -> None:
        """Add rows.  Only rows that ``number`` gave their ids are ``numbered``."""
        if not numbered:
            self.spark.sql(f"ALTER TABLE {self.name(table)} UNSET TBLPROPERTIES IF EXISTS ('{LARGEST_ID}')")
        self._laid_out(table, rows).write.insertInto(self.name(table))

    def _laid_out(self, table: str, rows: DataFrame) -> DataFrame:
        """Rows with the columns of the stored table; readings of one year lie in few, evenly sized files."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE[table].fields])
        return typed.withColumn("year", F.expr(YEAR)).hint("rebalance", "year") if table == "sensor_readings" else typed

    def _new_folder(self, table: str) -> str:
        root = self.spark.catalog.getDatabase(self.database).locationUri
        return f"{root.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"

    def amend(self, table: str, changes: DataFrame) -> None:
        """Give stored rows the values in ``changes``: the table's id and some of its columns.

        Changes to readings also hold their ``timestamp``, and only the years they fall
        in are written anew.  The rows go to a new folder, to which the table or each
        year's partition is then pointed, so no stored file is touched.  Rows that others
        append meanwhile are carried over at the end; only an append that is still
        running when this returns would be left behind.
        """
        key, new = ID_COLUMNS[table], [c for c in changes.columns if c != ID_COLUMNS[table]]
        by_year = table == "sensor_readings"
        years = _years(changes) if by_year else []
        stored = self._open(table).where(F.col("year").isin(years)) if by_year else self._open(table)
        files = _files(stored)
        rows = self.spark.read.schema(WAREHOUSE[table]).parquet(*files)
        changed = changes.dropDuplicates([key]).select(key, F.struct(*new).alias("_new"))
        columns = [F.when(F.col("_new").isNotNull(), F.col(f"_new.{f.name}")).otherwise(F.col(f.name)).alias(f.name)
                   if f.name in new else F.col(f.name) for f in WAREHOUSE[table].fields]
        folder = self._new_folder(table)
        amended = self._laid_out(table, rows.join(changed, key, "left").select(*columns))
        amended.write.partitionBy(*["year"] * by_year).parquet(folder)
        for year in years:
            self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION (year={year}) SET LOCATION '{folder}/year={year}'")
        if not by_year:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        left = self.spark.read.schema(WAREHOUSE[table]).parquet(*{file.rpartition("/")[0] for file in files})
        late = sorted(set(_files(left)) - set(files))
        if late:
            self.append(table, self.spark.read.schema(WAREHOUSE[table]).parquet(*late))

    def max_id(self, table: str) -> int:
        """The largest id given so far (0 when there is none), noted with the table or else looked up in it."""
        noted = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").where(F.col("key") == LARGEST_ID).first()
        if noted:
            return int(noted["value"])
        return int(self.table(table).agg(F.coalesce(F.max(ID_COLUMNS[table]), F.lit(0))).first()[0])

    def number(self, table: str, rows: DataFrame) -> DataFrame:
        """Rows with new ids, fixed on storage.  The ids are taken from now on, even if the rows are never appended."""
        key, before = ID_COLUMNS[table], self.max_id(table)
        numbered = with_ids(rows, key, before).checkpoint()
        largest = numbered.agg(F.coalesce(F.max(key), F.lit(before))).first()[0]
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('{LARGEST_ID}'='{largest}')")
        return numbered


def _years(dates: DataFrame) -> list[int]:
    """The partitions of the dates in column ``timestamp``; the calendar bounds their number."""
    return [row["year"] for row in dates.selectExpr(f"{YEAR} AS year").distinct().collect()]


def _files(stored: DataFrame) -> list[str]:
    return [unquote(row["file_path"]) for row in stored.select("_metadata.file_path").distinct().collect()]


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> Warehouse:
    wh = Warehouse(spark, database)
    wh.create(location)
    return wh


def drop_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop the readings, sensors and locations tables if present, in that order.

    Returns one row per table with whether it existed before the drop.
    """
    wh = Warehouse(spark, database)
    existed = []
    for table in DROP_ORDER:
        present = spark.catalog.databaseExists(database) and wh.exists(table)
        if present:
            spark.sql(f"DROP TABLE IF EXISTS {wh.name(table)}")
        existed.append((table, present))
    return spark.createDataFrame(existed, "table_name STRING, existed BOOLEAN")


def with_ids(rows: DataFrame, column: str, offset: int) -> DataFrame:
    """Add unique 64-bit ids above ``offset``.

    ``monotonically_increasing_id`` is unique across partitions and needs
    no shuffle or single-task numbering; the ids are fixed by writing the
    rows before anything refers to them.
    """
    return rows.withColumn(column, F.lit(offset + 1) + F.monotonically_increasing_id())


def route_value(sensor_type: F.Column, value: F.Column, decimals: F.Column):
    """The three value columns of a reading of the given type.

    Integer types are rounded half-to-even into ``int_reading``; the others
    go to ``float_reading``, rounded half-to-even to ``decimals`` places
    (3 or 5) when given; ``bool_reading`` is never set.
    """
    is_int = sensor_type.isin(*INT_TYPES)
    rounded = (F.when(decimals == 3, round_half_even(value, 3))
               .when(decimals == 5, round_half_even(value, 5))
               .otherwise(value))
    return (
        F.when(is_int, round_to_int(value)).alias("int_reading"),
        F.when(~is_int, rounded).alias("float_reading"),
        F.lit(None).cast("boolean").alias("bool_reading"),
    )


def staged_for_load(temp: DataFrame, co2: DataFrame, stations: DataFrame) -> DataFrame:
    """The staged datasets in one shape: dataset, date, country, region,
    coordinates, value."""
    t = temp.select(F.lit("temperature").alias("dataset"), "date", "country",
                    F.lit(None).cast("string").alias("region"),
                    F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
                    F.col("monthly_anomaly").alias("value"))
    c = co2.select(F.lit("co2").alias("dataset"), F.col("year").alias("date"), "country",
                   F.lit(None).cast("string").alias("region"),
                   F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
                   F.col("co2").alias("value"))
    s = stations.select(F.col("metric").alias("dataset"), year_to_date(F.col("year")).alias("date"), "country",
                        "region", "latitude", "longitude", "value")
    return t.unionByName(c).unionByName(s)


def _dataset_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(k, v[0], v[1]) for k, v in DATASET_TYPES.items()], "dataset STRING, sensor_type STRING, decimals INT")


def _too_long():
    """Names longer than the stored limit; null names pass."""
    return (F.coalesce(F.char_length("region"), F.lit(0)) > NAME_LIMIT) | (
        F.coalesce(F.char_length("country"), F.lit(0)) > NAME_LIMIT)


def _stored_readings_view(wh: Warehouse, stored: DataFrame, added: DataFrame) -> DataFrame:
    readings = stored.join(added.select("sensor_reading_id"), "sensor_reading_id", "left_semi")
    return readings.join(wh.table("sensors"), "sensor_id").join(wh.table("locations"), "location_id").select(
        "country", "region", "sensor_type", "timestamp", "int_reading", "float_reading")


def initial_load(spark: SparkSession, staged: DataFrame, catalog: DataFrame, database: str,
                 scratch: str, location: str | None = None) -> DataFrame:
    """Load staged rows into the warehouse tables of ``database``.

    One location per distinct ``(country, region)`` (region null for
    country datasets) with the catalog code of its country and, for
    stations, the staged coordinates; one sensor per location and type;
    one reading per staged row, routed to its value column and rounded as
    its type requires.  Locations with names longer than the stored limit
    are quarantined with their sensors and readings under ``scratch``.
    All rules are checked before the first append; parents are written
    before children.  A new database keeps its tables under ``location``.
    Returns the stored readings with their names.
    """
    wh = create_tables(spark, database, location)
    # The staged rows come from parsing every landed file; they are written
    # once and every table below is built from that copy.
    staged.write.mode("overwrite").parquet(f"{scratch}/staged")
    staged = spark.read.parquet(f"{scratch}/staged")
    typed = staged.join(F.broadcast(_dataset_types(spark)), "dataset")

    codes = catalog.groupBy(F.col("db_name").alias("country")).agg(
        F.min_by("alpha3", "entry_pos").alias("alpha_3"))
    places = typed.groupBy("country", "region").agg(
        F.min_by(F.struct("latitude", "longitude"),
                 F.struct(F.col("latitude").isNull(), "date", "dataset")).alias("c"))
    places = places.join(codes, "country", "left").select(
        F.col("c.latitude").alias("latitude"), F.col("c.longitude").alias("longitude"),
        "region", "country", "alpha_3")
    candidates = with_ids(places, "location_id", wh.max_id("locations"))
    candidates.write.mode("overwrite").parquet(f"{scratch}/locations")
    locations = spark.read.parquet(f"{scratch}/locations")
    quarantined = locations.filter(_too_long())
    good_locations = locations.filter(~_too_long())

    keyed = typed.join(locations.select("location_id", "country", "region"),
                       (typed["country"] == locations["country"])
                       & typed["region"].eqNullSafe(locations["region"])).drop(locations["country"]).drop(
        locations["region"])
    sensor_rows = keyed.select("location_id", "sensor_type").distinct()
    with_ids(sensor_rows, "sensor_id", wh.max_id("sensors")).write.mode("overwrite").parquet(f"{scratch}/sensors")
    sensors = spark.read.parquet(f"{scratch}/sensors")

    readings = keyed.join(sensors, ["location_id", "sensor_type"]).select(
        "sensor_id", "location_id", F.col("date").alias("timestamp"),
        *route_value(F.col("sensor_type"), F.col("value"), F.col("decimals")))
    with_ids(readings, "sensor_reading_id", wh.max_id("sensor_readings")).write.mode("overwrite").parquet(
        f"{scratch}/sensor_readings")
    readings = spark.read.parquet(f"{scratch}/sensor_readings")

    bad = quarantined.select("location_id")
    good_sensors = sensors.join(bad, "location_id", "left_anti")
    good_readings = readings.join(bad, "location_id", "left_anti").drop("location_id")
    quarantined.write.mode("overwrite").parquet(f"{scratch}/quarantine/locations")
    sensors.join(bad, "location_id", "left_semi").write.mode("overwrite").parquet(f"{scratch}/quarantine/sensors")
    readings.join(bad, "location_id", "left_semi").write.mode("overwrite").parquet(
        f"{scratch}/quarantine/sensor_readings")

    check_before_write(good_locations, good_sensors, good_readings)
    wh.append("locations", good_locations)
    wh.append("sensors", good_sensors)
    wh.append("sensor_readings", good_readings)
    return _stored_readings_view(wh, wh.table("sensor_readings"), good_readings)


def check_before_write(locations: DataFrame | None = None, sensors: DataFrame | None = None,
                       readings: DataFrame | None = None, parent_locations: DataFrame | None = None,
                       parent_sensors: DataFrame | None = None, lengths: bool = True) -> None:
    """Raise when new rows break a key, reference, one-value or length rule.

    ``parent_*`` are the tables the new rows may refer to (stored and new);
    they default to the new rows themselves.  Updates store names of any length,
    so they leave out the length rule (``lengths``).
    """
    new = {name: df for name, df in
           [("locations", locations), ("sensors", sensors), ("sensor_readings", readings)] if df is not None}
    checks = [quality.check_primary_key(new).select(F.lit("primary_key").alias("rule"), "table_name", "id")]
    if lengths:
        checks.append(quality.check_domains(new).select(F.lit("domain").alias("rule"), "table_name", "id"))
    if sensors is not None:
        parents = parent_locations if parent_locations is not None else locations
        checks.append(sensors.filter(F.col("location_id").isNotNull()).join(
            parents.select("location_id"), "location_id", "left_anti").select(
            F.lit("foreign_key").alias("rule"), F.lit("sensors").alias("table_name"), F.col("sensor_id").alias("id")))
    if readings is not None:
        parents = parent_sensors if parent_sensors is not None else sensors
        checks.append(readings.filter(F.col("sensor_id").isNotNull()).join(
            parents.select("sensor_id"), "sensor_id", "left_anti").select(
            F.lit("foreign_key").alias("rule"), F.lit("sensor_readings").alias("table_name"),
            F.col("sensor_reading_id").alias("id")))
        checks.append(quality.check_one_reading(readings).select(
            F.lit("one_reading").alias("rule"), F.lit("sensor_readings").alias("table_name"),
            F.col("sensor_reading_id").alias("id")))
    found = checks[0]
    for c in checks[1:]:
        found = found.unionByName(c)
    sample = found.limit(20).collect()
    if sample:
        raise ValueError(f"load stopped before writing; rule violations: {sample}")


METRIC_TYPES = {sheet: sensor_type for sheet, sensor_type, _ in STATION_METRICS}


def _typed_updates(spark: SparkSession, updates: DataFrame) -> DataFrame:
    metric_types = spark.createDataFrame(list(METRIC_TYPES.items()), "metric STRING, sensor_type STRING")
    return updates.distinct().join(F.broadcast(metric_types), "metric").withColumn(
        "timestamp", year_to_date(F.col("year")))


def _winning_values(rows: DataFrame) -> DataFrame:
    """The value of the earliest received update of each reading key."""
    order = F.struct("received_at", "batch_id", F.col("value").isNull(), "value")
    return rows.groupBy("country", "region", "sensor_type", "timestamp").agg(
        F.min_by("value", order).alias("value"))


def _station_attributes(rows: DataFrame) -> DataFrame:
    """Code and coordinates of each station's earliest received row with coordinates."""
    attributes = F.struct("alpha_3", "latitude", "longitude")
    return rows.groupBy("country", "region").agg(
        F.min_by(attributes, F.struct(F.col("latitude").isNull() | F.col("longitude").isNull(), "received_at",
                                      "batch_id", attributes)).alias("a"))


def apply_station_updates(spark: SparkSession, updates: DataFrame, database: str,
                          ledger: str | None = None) -> DataFrame:
    """Append staged station updates, inserting only natural keys not yet stored.

    Natural keys: location ``(country, region)``, sensor ``(location,
    type)``, reading ``(sensor, 1 January of year)``.  For a new reading key
    the earliest received update wins (ties by batch id, then the smaller
    value, nulls last); stored rows always win.  New stations take
    country, code and coordinates from their earliest received row with
    coordinates.  Names longer than the declared length are stored as they are,
    for ``check_domains`` to list.  Returns the readings added.  Ids of added locations and
    readings are noted below the folder ``ledger``, if given, before they are
    stored; ``amend_station_updates`` changes no others.
    """
    wh = create_tables(spark, database)
    rows = _typed_updates(spark, updates)
    winners = _winning_values(rows)

    stored_locations = wh.table("locations").groupBy("country", "region").agg(
        F.min("location_id").alias("location_id"))
    station_attrs = _station_attributes(rows)
    new_places = station_attrs.join(
        stored_locations, (station_attrs["country"] == stored_locations["country"])
        & station_attrs["region"].eqNullSafe(stored_locations["region"]), "left_anti").select(
        F.col("a.latitude").alias("latitude"), F.col("a.longitude").alias("longitude"),
        "region", "country", F.col("a.alpha_3").alias("alpha_3"))
    new_locations = wh.number("locations", new_places)
    check_before_write(locations=new_locations, lengths=False)
    if ledger:
        new_locations.select("location_id").write.mode("append").parquet(f"{ledger}/locations")
    wh.append("locations", new_locations, numbered=True)

    all_locations = wh.table("locations").groupBy("country", "region").agg(
        F.min("location_id").alias("location_id"))
    keyed = winners.join(all_locations, (winners["country"] == all_locations["country"])
                         & winners["region"].eqNullSafe(all_locations["region"])).drop(
        all_locations["country"]).drop(all_locations["region"])
    stored_sensors = wh.table("sensors").groupBy("location_id", "sensor_type").agg(
        F.min("sensor_id").alias("sensor_id"))
    needed = keyed.select("location_id", "sensor_type").distinct().join(
        stored_sensors, ["location_id", "sensor_type"], "left_anti")
    new_sensors = wh.number("sensors", needed)
    check_before_write(sensors=new_sensors, parent_locations=wh.table("locations"))
    wh.append("sensors", new_sensors, numbered=True)

    all_sensors = wh.table("sensors").groupBy("location_id", "sensor_type").agg(
        F.min("sensor_id").alias("sensor_id"))
    proposed = keyed.join(all_sensors, ["location_id", "sensor_type"])
    # A station's name can have several stored locations and sensors; a reading
    # of any of them holds the key.  The semi-join lets adaptive execution
    # broadcast the (small) update keys and filter the stored readings before
    # anything of theirs is shuffled.
    places = wh.table("locations").select("location_id", "country", "region").distinct().join(
        all_locations.withColumnsRenamed({"location_id": "_kept", "country": "_country", "region": "_region"}),
        F.col("country").eqNullSafe(F.col("_country")) & F.col("region").eqNullSafe(F.col("_region")))
    namesakes = wh.table("sensors").join(places, "location_id").select(
        F.col("_kept").alias("location_id"), "sensor_type", F.col("sensor_id").alias("holder")).distinct()
    held = proposed.select("location_id", "sensor_type", "sensor_id", "timestamp").join(
        namesakes, ["location_id", "sensor_type"])
    dates = updates.select(year_to_date(F.col("year")).alias("timestamp"))
    stored = wh.readings_of(dates).select(F.col("sensor_id").alias("holder"), "timestamp")
    stored = stored.join(held.select("holder", "timestamp"), ["holder", "timestamp"], "left_semi")
    blocked = held.join(stored, ["holder", "timestamp"], "left_semi").select("sensor_id", "timestamp")
    candidates = proposed.join(blocked, ["sensor_id", "timestamp"], "left_anti")
    new_readings = candidates.select(
        "sensor_id", "timestamp", *route_value(F.col("sensor_type"), F.col("value"), F.lit(None).cast("int")))
    new_readings = wh.number("sensor_readings", new_readings)
    check_before_write(readings=new_readings, parent_sensors=wh.table("sensors"))
    if ledger:
        new_readings.select("sensor_reading_id").write.mode("append").parquet(f"{ledger}/sensor_readings")
    wh.append("sensor_readings", new_readings, numbered=True)
    return _stored_readings_view(wh, wh.readings_of(new_readings), new_readings)


def amend_station_updates(spark: SparkSession, updates: DataFrame, database: str, ledger: str) -> None:
    """Let the earliest of all ``updates`` decide the rows noted in ``ledger``.

    Readings take the value, stations the code and coordinates that one batch
    of all updates would have given them, although another update was stored
    first.  A table without such a row stays as it is.
    """
    wh = create_tables(spark, database)
    rows = _typed_updates(spark, updates)

    def differing(stored: DataFrame, right: DataFrame, keys: list[str], table: str, columns: list[str]) -> None:
        noted = spark.read.parquet(f"{ledger}/{table}").distinct()
        new = right.withColumnsRenamed({c: f"_{c}" for c in [*keys, *columns]})
        same_key = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
        kept = ["timestamp"] if "timestamp" in keys else []
        changes = stored.join(noted, ID_COLUMNS[table], "left_semi").join(new, same_key).where(~same).select(
            ID_COLUMNS[table], *kept, *[F.col(f"_{c}").alias(c) for c in columns]).checkpoint()
        if not changes.isEmpty():
            wh.amend(table, changes)

    places = _station_attributes(rows).select("country", "region", "a.*")
    differing(wh.table("locations"), places, ["country", "region"], "locations", ["alpha_3", "latitude", "longitude"])
    values = _winning_values(rows).select("country", "region", "sensor_type", "timestamp", *route_value(
        F.col("sensor_type"), F.col("value"), F.lit(None).cast("int"))).drop("bool_reading")
    readings = wh.readings_of(rows).join(wh.table("sensors"), "sensor_id").join(
        wh.table("locations").select("location_id", "country", "region"), "location_id")
    differing(readings, values, ["country", "region", "sensor_type", "timestamp"], "sensor_readings",
              ["int_reading", "float_reading"])


def sql_query(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict | None = None) -> DataFrame:
    """Run caller SQL against the warehouse tables, registered as views by name.

    Named parameters (``:name``) are bound from ``args``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args or {})
