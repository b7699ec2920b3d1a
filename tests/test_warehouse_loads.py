"""Loads, updates and drops on a warehouse built from the landed tables."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import functions as F

from climaframe import jobs, schemas
from climaframe.operators import facts, quality
from climaframe.plans import warehouse
from climaframe.streaming import station_upsert
from climaframe.tables import TableSet
from tests.conftest import data_root


def _db(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_initial_load_is_valid_and_round_trips(spark):
    root = os.path.join(data_root(), "odd")
    db = _db("load")
    stored = jobs.initial_load(spark, root, database=db)
    staged = jobs.stage_datasets(spark, root)
    wh = warehouse.Warehouse(spark, db)
    assert stored.count() == staged.count()
    violations = quality.validate_warehouse(wh.table("locations"), wh.table("sensors"), wh.table("sensor_readings"))
    assert violations.count() == 0
    # Normalizing and joining back gives the staged values (rounded as stored).
    back = stored.select(
        "country", "region", "sensor_type", "timestamp",
        F.coalesce(F.col("float_reading"), F.col("int_reading").cast("double")).alias("v"))
    assert back.filter(F.col("v").isNotNull()).count() == staged.filter(F.col("value").isNotNull()).count()
    ids = wh.table("sensor_readings").agg(F.count("*"), F.count_distinct("sensor_reading_id")).first()
    assert ids[0] == ids[1]


def test_updates_twice_add_nothing_the_second_time(spark):
    root = os.path.join(data_root(), "sf0.01")
    t = TableSet(spark, root)
    db = _db("upd")
    wh = warehouse.create_tables(spark, db)
    for name in ["locations", "sensors", "sensor_readings"]:
        wh.append(name, t[name])
    stored_before = wh.table("sensor_readings").count()
    before_max = wh.max_id("sensor_readings")
    added = warehouse.apply_station_updates(spark, t["station_updates"], db).count()
    assert added > 0
    assert wh.table("sensor_readings").count() == stored_before + added
    assert wh.table("sensor_readings").filter(F.col("sensor_reading_id") <= before_max).count() == stored_before
    assert warehouse.apply_station_updates(spark, t["station_updates"], db).count() == 0
    doubled = t["station_updates"].unionByName(t["station_updates"])
    assert warehouse.apply_station_updates(spark, doubled, db).count() == 0


def test_drop_tables_children_first_then_nothing(spark):
    db = _db("drop")
    warehouse.create_tables(spark, db)
    first = warehouse.drop_tables(spark, db).collect()
    assert [r["table_name"] for r in first] == ["sensor_readings", "sensors", "locations"]
    assert all(r["existed"] for r in first)
    assert not any(r["existed"] for r in warehouse.drop_tables(spark, db).collect())


def test_sql_query_binds_parameters(spark, sf001):
    got = jobs.sql_query(spark, sf001, "SELECT count(*) AS n FROM locations WHERE country = :c", {"c": "Valdoria"})
    assert got.first()["n"] > 0


def test_default_sql_query_bounds_the_readings_of_a_task(spark, out_dir, monkeypatch):
    monkeypatch.setattr(facts, "TASK_READINGS", 100)
    readings = spark.range(2000).selectExpr(
        "id AS sensor_reading_id", "id % 4 AS sensor_id", "CAST(NULL AS INT) AS int_reading",
        "IF(id % 10 = 0, NULL, 1.5D) AS float_reading")
    readings.union(readings).write.parquet(f"{out_dir}/sensor_readings.parquet")
    spark.range(4).selectExpr("id AS sensor_id", "IF(id < 2, 'co2', 'temperature') AS sensor_type",
                              "id % 2 AS location_id").write.parquet(f"{out_dir}/sensors.parquet")
    spark.range(2).selectExpr("id AS location_id", "IF(id = 0, 'A', 'B') AS country").write.parquet(
        f"{out_dir}/locations.parquet")
    got = jobs.sql_query(spark, out_dir)
    assert sorted(map(tuple, got.collect())) == [
        ("A", "co2", 500, 400), ("A", "temperature", 500, 400), ("B", "co2", 500, 500), ("B", "temperature", 500, 500)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(sensor_reading_id#\d+L?, 40\), REPARTITION_BY_NUM", plan)


LOCATED = ["country", "region", "alpha_3", "latitude", "longitude"]
UPDATES = station_upsert.UPDATE_SCHEMA


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_initial_load_stores_rounded_values_at_their_own_location(spark, out_dir):
    day, long_name = dt.date(2000, 1, 1), "x" * 61
    staged = spark.createDataFrame([
        ("temperature", day, "Aland", None, None, None, 0.0625),
        ("co2", day, "Aland", None, None, None, 1.2345678),
        ("Neuschnee", day, "Aland", "Hill", 46.5, 7.25, 2.5),
        ("Jahrestemperatur", day, "Aland", "Hill", 46.5, 7.25, 4.123456789),
        ("Jahrestemperatur", day, "Aland", long_name, 1.0, 2.0, 5.0),
    ], "dataset string, date date, country string, region string, latitude double, longitude double, value double")
    catalog = spark.createDataFrame([("Aland", "ALD", 1), ("Aland", "XXX", 2)],
                                    "db_name string, alpha3 string, entry_pos int")
    db = _db("values")
    stored = warehouse.initial_load(spark, staged, catalog, db, f"{out_dir}/scratch", f"{out_dir}/tables")
    assert _rows(stored, "region", "sensor_type", "int_reading", "float_reading") == sorted([
        (None, "temperature", None, 0.062), (None, "co2", None, 1.23457),
        ("Hill", "new_snow", 2, None), ("Hill", "temperature", None, 4.123456789)], key=str)
    assert _rows(warehouse.Warehouse(spark, db).table("locations"), *LOCATED) == sorted([
        ("Aland", None, "ALD", None, None), ("Aland", "Hill", "ALD", 46.5, 7.25)], key=str)
    assert _rows(spark.read.parquet(f"{out_dir}/scratch/quarantine/locations"), "region") == [(long_name,)]


def _update(batch, received, year, region, value, latitude=1.0, metric="Jahrestemperatur"):
    return (batch, received, year, "Aland", "ALD" if latitude else None, region, latitude, latitude, metric, value)


def test_the_earliest_update_wins_a_new_key_and_stored_rows_stay(spark):
    first, later = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    db = _db("winners")
    stored = warehouse.apply_station_updates(
        spark, spark.createDataFrame([_update("a", first, 1999, "Hill", 1.0)], UPDATES), db)
    assert stored.count() == 1
    added = warehouse.apply_station_updates(spark, spark.createDataFrame([
        _update("b", first, 1999, "Hill", 9.0),  # stored already
        _update("c", later, 2000, "Hill", 2.0), _update("d", first, 2000, "Hill", 3.0),  # the earlier one
        _update("b", first, 2001, "Hill", 5.0), _update("a", first, 2001, "Hill", 6.0),  # the first batch
        _update("a", first, 2002, "Hill", None), _update("a", first, 2002, "Hill", 8.0),  # nulls last
        _update("a", first, 2003, "Hill", None),
    ], UPDATES), db)
    assert _rows(added, "timestamp", "float_reading") == [
        (dt.date(2000, 1, 1), 3.0), (dt.date(2001, 1, 1), 6.0), (dt.date(2002, 1, 1), 8.0),
        (dt.date(2003, 1, 1), None)]


LONG_NAME = "Upper " * 12 + "Hill"


def test_updates_of_a_station_with_a_long_name_are_stored(spark):
    db = _db("long")
    updates = spark.createDataFrame([_update("a", dt.datetime(2020, 1, 1), 1999, LONG_NAME, 1.0),
                                     _update("a", dt.datetime(2020, 1, 1), 1999, "Hill", 2.0)], UPDATES)
    added = warehouse.apply_station_updates(spark, updates, db)
    assert _rows(added, "region", "float_reading") == [("Hill", 2.0), (LONG_NAME, 1.0)]
    assert warehouse.apply_station_updates(spark, updates, db).count() == 0


def test_streamed_updates_of_a_station_with_a_long_name_are_stored(spark, out_dir):
    db = _db("longstream")
    spark.createDataFrame([_update("a", dt.datetime(2020, 1, 1), 1999, LONG_NAME, 1.0)], UPDATES).write.parquet(
        f"{out_dir}/landing/0")
    station_upsert.start_station_upsert(
        spark, f"{out_dir}/landing/*", db, f"{out_dir}/log", f"{out_dir}/progress").awaitTermination()
    station_upsert.flush(spark, f"{out_dir}/log", db)
    wh = warehouse.Warehouse(spark, db)
    assert _rows(wh.table("locations"), "region") == [(LONG_NAME,)]
    assert _rows(wh.table("sensor_readings"), "float_reading") == [(1.0,)]


def test_streamed_stations_take_their_earliest_coordinates(spark, out_dir):
    """New stations are stored as the batch update stores them, whichever year their updates arrive."""
    drops = [
        [_update("a", dt.datetime(2019, 1, 1), 2000, "Hill", 1.0, None),
         _update("a", dt.datetime(2019, 1, 1), 2000, "Bare", 1.0, None)],
        [_update("b", dt.datetime(2020, 1, 1), 2001, "Hill", 2.0, 46.5)],
        [_update("c", dt.datetime(2022, 1, 1), 2002, "Hill", 3.0, 47.0),
         _update("c", dt.datetime(2022, 1, 1), 2000, "Hill", 9.0, 47.0)],
    ]
    streamed, batch = _db("streamed"), _db("batch")
    for number, rows in enumerate(drops):
        spark.createDataFrame(rows, UPDATES).coalesce(1).write.parquet(f"{out_dir}/landing/{number}")
        station_upsert.start_station_upsert(
            spark, f"{out_dir}/landing/*", streamed, f"{out_dir}/log", f"{out_dir}/progress").awaitTermination()
    station_upsert.flush(spark, f"{out_dir}/log", streamed)
    warehouse.apply_station_updates(spark, spark.createDataFrame(sum(drops, []), UPDATES), batch)
    stored = [warehouse.Warehouse(spark, db) for db in (streamed, batch)]
    places = [_rows(wh.table("locations"), *LOCATED) for wh in stored]
    assert places[0] == places[1] == [
        ("Aland", "Bare", None, None, None), ("Aland", "Hill", "ALD", 46.5, 46.5)]
    values = [_rows(wh.table("sensor_readings"), "timestamp", "float_reading") for wh in stored]
    assert values[0] == values[1] and len(values[0]) == 4


def test_an_earlier_update_wins_however_late_it_arrives(spark, out_dir):
    day = dt.datetime
    before = [_update("x", day(2022, 1, 1), 1999, "Hill", 1.0)]
    drops = [
        [_update("a", day(2020, 1, 1), 2000, "New", 1.0, 46.5), _update("a", day(2020, 1, 1), 2001, "New", 2.0, 46.5),
         _update("a", day(2021, 1, 1), 2002, "New", 3.0, 46.5)],
        # A year late: for a reading and a station already stored, and for a row of others.
        [_update("b", day(2019, 1, 1), 2000, "New", 9.0, 47.0), _update("b", day(2019, 1, 1), 1999, "Hill", 9.0, 47.0)],
    ]
    streamed, batch = _db("late"), _db("batch")
    for db in (streamed, batch):
        warehouse.apply_station_updates(spark, spark.createDataFrame(before, UPDATES), db)
    for number, rows in enumerate(drops):
        spark.createDataFrame(rows, UPDATES).coalesce(1).write.parquet(f"{out_dir}/landing/{number}")
        station_upsert.start_station_upsert(
            spark, f"{out_dir}/landing/*", streamed, f"{out_dir}/log", f"{out_dir}/progress").awaitTermination()
        if number == 0:
            assert warehouse.Warehouse(spark, streamed).table("sensor_readings").count() == 3
    for _ in range(2):
        station_upsert.flush(spark, f"{out_dir}/log", streamed)
    warehouse.apply_station_updates(spark, spark.createDataFrame(sum(drops, []), UPDATES), batch)
    stored = [warehouse.Warehouse(spark, db) for db in (streamed, batch)]
    places = [_rows(wh.table("locations"), *LOCATED) for wh in stored]
    assert places[0] == places[1] == [("Aland", "Hill", "ALD", 1.0, 1.0), ("Aland", "New", "ALD", 47.0, 47.0)]
    values = [_rows(wh.table("sensor_readings"), "timestamp", "float_reading") for wh in stored]
    assert values[0] == values[1] == [(dt.date(1999, 1, 1), 1.0), (dt.date(2000, 1, 1), 9.0),
                                      (dt.date(2001, 1, 1), 2.0), (dt.date(2002, 1, 1), 3.0)]
    warehouse.drop_tables(spark, streamed)
    assert warehouse.create_tables(spark, streamed).table("sensor_readings").count() == 0


def _readings(spark, rows):
    return spark.createDataFrame([(i, dt.date(year, 1, 1) if year else None, None, value, None, 1) for i, year, value in rows],
                                 schemas.SENSOR_READINGS)


def test_amending_touches_its_years_and_keeps_what_others_append(spark):
    db = _db("amend")

    class Busy(warehouse.Warehouse):
        """A warehouse to which another job appends while rows are being amended."""

        def _new_folder(self, table):
            warehouse.Warehouse(spark, db).append(table, _readings(spark, [(7, 2000, 7.0), (8, 2001, 8.0)]))
            return super()._new_folder(table)

    wh = warehouse.create_tables(spark, db)
    wh.append("sensor_readings", _readings(spark, [(1, 2000, 1.0), (2, 2000, 2.0), (3, 2001, 3.0), (4, None, 4.0)]))
    untouched = set(warehouse._files(wh._open("sensor_readings").where("year <> 2000 AND year <> 0")))
    Busy(spark, db).amend("sensor_readings", _readings(spark, [(1, 2000, None), (4, None, 5.0)]).select(
        "sensor_reading_id", "timestamp", "float_reading"))
    assert _rows(wh.table("sensor_readings"), "sensor_reading_id", "float_reading") == [
        (1, None), (2, 2.0), (3, 3.0), (4, 5.0), (7, 7.0), (8, 8.0)]
    assert untouched <= set(warehouse._files(wh._open("sensor_readings")))


def test_an_update_reads_only_its_years(spark):
    wh = warehouse.create_tables(spark, _db("years"))
    wh.append("sensor_readings", _readings(spark, [(at, 1990 + at, 1.0) for at in range(1, 6)]))
    some = wh.readings_of(_readings(spark, [(0, 1993, None)]))
    assert [file.split("/")[-2] for file in warehouse._files(wh._open("sensor_readings").where("year = 1993"))] == ["year=1993"]
    assert "PartitionFilters: [isnotnull(year" in some._jdf.queryExecution().toString() and some.count() == 1


def test_ids_are_never_given_twice(spark):
    wh = warehouse.create_tables(spark, _db("ids"))
    wh.append("sensors", spark.createDataFrame([(5, "co2", 1)], schemas.SENSORS))
    sensor = spark.createDataFrame([("co2", 1)], "sensor_type string, location_id long")
    first = wh.number("sensors", sensor).first()["sensor_id"]  # never appended
    second = wh.number("sensors", sensor).first()["sensor_id"]
    assert 5 < first < second
    wh.append("sensors", spark.createDataFrame([(second + 10, "co2", 1)], schemas.SENSORS))
    assert wh.max_id("sensors") == second + 10
