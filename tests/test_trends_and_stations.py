"""Trends, gaps, station comparisons, revisions and repairs against plain versions."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from climaframe import jobs
from climaframe.operators import quality, trends
from climaframe.operators.nearest import nearest_points
from climaframe.plans import repair, revisions, stations
from climaframe.tables import TableSet
from tests.compare import assert_matches_sql
from tests.conftest import data_root

CASES = {
    "climate_trends": (jobs.climate_trends, trends.CLIMATE_TRENDS_SQL),
    "robust_trend": (jobs.robust_trend, trends.ROBUST_TREND_SQL),
    "longest_gaps": (jobs.longest_gaps, trends.LONGEST_GAPS_SQL),
    "fill_station_gaps": (jobs.fill_station_gaps, stations.FILL_STATION_GAPS_SQL),
    "global_temperature": (jobs.global_temperature, stations.GLOBAL_TEMPERATURE_SQL),
    "latest_known_value": (jobs.latest_known_value, revisions.LATEST_KNOWN_VALUE_SQL),
    "source_revisions": (jobs.source_revisions, revisions.SOURCE_REVISIONS_SQL),
}
SERIES = ("sensor_id long, sensor_reading_id long, sensor_type string, location_id long, region string, "
          "country string, level string, date date, year int, value double, float_reading double")


def series(spark, rows: list[tuple]):
    """Series rows of stations from ``(station, country, year, value)``."""
    full = [(s, at, "temperature", s, f"r{s}", country, "station", None, year, value, value)
            for at, (s, country, year, value) in enumerate(rows)]
    return spark.createDataFrame(full, SERIES)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    root = os.path.join(data_root(), dataset)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, root), root, sql)


def test_trends_equal_numpy_and_ignore_a_constant(spark):
    dice = np.random.default_rng(1)
    rows = [(s, "a", year, float(v)) for s in range(4) for year, v in enumerate(dice.normal(size=40).cumsum(), 1950) if v < 3 or s]
    rows += [(8, "a", year, value) for year in range(1900, 1990) for value in [0.1] * (year % 12 + 1)]
    rows += [(9, "a", 2000, 1.0), (10, "a", 2000, None), (11, "a", 2000, 1.0), (11, "a", 2001, 2.0)]
    found = {r["sensor_id"]: r for r in trends.climate_trends(series(spark, rows)).collect()}
    moved = {r["sensor_id"]: r for r in trends.climate_trends(
        series(spark, [(s, c, y, None if v is None else v + 1e6) for s, c, y, v in rows])).collect()}
    for s in range(4):
        years, values = np.array([(y, v) for own, _, y, v in rows if own == s]).T
        (slope, _), covariance = np.polyfit(years - 1970, values, 1, cov=True)
        assert math.isclose(found[s]["slope_per_decade"], 10 * slope, rel_tol=1e-9)
        assert math.isclose(found[s]["std_error"], 10 * math.sqrt(covariance[0][0]), rel_tol=1e-9)
        assert math.isclose(moved[s]["slope_per_decade"], 10 * slope, abs_tol=1e-7)
    assert (found[8]["slope_per_decade"], found[8]["std_error"]) == (0.0, 0.0)
    assert (found[9]["n_years"], found[9]["slope_per_decade"]) == (1, None)
    assert (found[10]["n_years"], found[10]["first_year"]) == (0, None)
    assert (found[11]["slope_per_decade"], found[11]["std_error"]) == (10.0, None)


def test_rank_trend_ignores_the_size_of_the_largest_value(spark):
    rows = [(1, "a", 2000 + at, float(v)) for at, v in enumerate([3, 1, 2, 2, 5, 4])]
    found = trends.robust_trend(series(spark, rows)).first()
    extreme = trends.robust_trend(series(spark, [(s, c, y, 1e6 if v == 5 else v) for s, c, y, v in rows])).first()
    assert (found["s"], found["z"]) == (extreme["s"], extreme["z"])
    assert found["s"] == 6 and math.isclose(found["z"], 5 / math.sqrt((6 * 5 * 17 - 2 * 9) / 18))


def test_nearest_points_equal_brute_force(spark):
    dice = random.Random(4)
    places = [(dice.uniform(-90, 90), dice.uniform(-180, 180)) for _ in range(150)]
    places += [(dice.gauss(47, 0.01), dice.gauss(8, 0.01)) for _ in range(300)]  # a crowded city
    places += [(90.0, 0.0), (89.9, 170.0), (89.9, -10.0), (-90.0, 5.0), (0.0, 179.99), (0.0, -179.99), (0.1, 180.0)]
    places += [(10.0, 10.0)] * 40 + [(None, 1.0), (1.0, None)]
    points = [(at, *place) for at, place in enumerate(places)]
    table = spark.createDataFrame(points, "id long, latitude double, longitude double")
    found = defaultdict(set)
    for row in nearest_points(table, table, 5).collect():
        found[row["id"]].add(row["neighbour"])

    def distance(a, b):
        (la, lo), (lb, lp) = (map(math.radians, p[1:]) for p in (a, b))
        return round(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2, 15)

    usable = [p for p in points if None not in p]
    for p in usable:
        nearest = sorted((distance(p, q), q[0]) for q in usable if q is not p)[:5]
        assert found[p[0]] == {i for _, i in nearest}, p
    assert len(found) == len(usable)
    assert nearest_points(table, table.limit(3), 5).where("id = 20").count() == 3


def plain_breaks(rows: list[tuple], threshold: float) -> dict:
    """Break year and shift of each station, by a direct search."""
    value = {(s, y): v for s, _, y, v in rows}
    country = {s: c for s, c, _, _ in rows}
    normal = {s: np.mean([v for (o, _), v in value.items() if o == s]) for s in country}
    found = {}
    for s in country:
        d = {}
        for (own, y) in value:
            others = [value[o, y] - normal[o] for o in country if o != s and country[o] == country[s] and (o, y) in value]
            if own == s and others:
                d[y] = value[s, y] - normal[s] - np.mean(others)
        years = sorted(d)
        x = np.array([d[y] for y in years])
        if len(x) < 2 or np.ptp(x) <= 1e-9:
            continue
        z = (x - x.mean()) / x.std(ddof=1)
        t = [k * z[:k].mean() ** 2 + (len(z) - k) * z[k:].mean() ** 2 for k in range(1, len(z))]
        if max(t) > threshold:
            k = next(k for k, one in enumerate(t, 1) if one >= max(t) - 1e-9)
            found[s] = years[k], x[k:].mean() - x[:k].mean()
    return found


def test_breaks_equal_a_direct_search(spark):
    dice = np.random.default_rng(5)
    rows = [(s, "ab"[s % 2], y, float(10 + s + dice.normal(0, 0.3) + (2.0 if s == 4 and y >= 1980 else 0)))
            for s in range(8) for y in range(1950, 2010) if dice.random() > 0.1]
    rows += [(20, "alone", y, float(y % 3)) for y in range(1950, 1960)]
    wanted = plain_breaks(rows, 9.17)
    assert wanted[4][0] in (1980, 1981)
    value = {(s, y): v for s, _, y, v in rows}
    result = stations.station_breaks(series(spark, rows)).collect()
    assert len(result) == len(rows)
    for r in result:
        year, shift = wanted.get(r["location_id"], (None, 0.0))
        assert r["break_year"] == year
        before = year is not None and r["year"] < year
        assert math.isclose(r["adjusted"], value[r["location_id"], r["year"]] + (shift if before else 0), abs_tol=1e-9)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_repaired_warehouse_keeps_every_rule(spark, out_dir, dataset):
    root = os.path.join(data_root(), dataset)
    outcomes = jobs.repair_warehouse(spark, root, f"{out_dir}/copy")
    assert_matches_sql(outcomes, root, repair.REPAIR_WAREHOUSE_SQL)
    copy = TableSet(spark, f"{out_dir}/copy")
    assert quality.validate_warehouse(copy.locations, copy.sensors, copy.readings).count() == 0
    again = jobs.repair_warehouse(spark, f"{out_dir}/copy", f"{out_dir}/again")
    assert again.where("outcome <> 'kept'").count() == 0
    assert again.count() == outcomes.where("outcome = 'kept'").count()
    left_out = spark.read.parquet(f"{out_dir}/copy/quarantine/sensor_readings")
    assert left_out.count() == outcomes.where("outcome <> 'kept' AND table_name = 'sensor_readings'").count()


def test_revisions_of_small_tables(spark):
    source = spark.createDataFrame(
        [("a", "co2", 1, 1.0), ("a", "co2", 2, None), ("a", "co2", 3, None), ("a", "co2", 4, 2.0), ("a", "co2", 5, 3.0)],
        "country string, metric string, day int, value double").selectExpr(
        "country", "metric", "date_add(DATE'2000-01-01', day) AS date", "value")
    stored = spark.createDataFrame(
        [(9, "a", "co2", 1, 5.0), (2, "a", "co2", 1, 1.000001), (3, "a", "co2", 2, None), (4, "a", "co2", 3, 1.0),
         (5, "a", "co2", 4, None), (6, "a", "co2", 6, 7.0), (7, "no file", "co2", 1, 1.0), (8, "a", "temperature", 1, 1.0)],
        "sensor_reading_id long, country string, sensor_type string, day int, float_reading double").selectExpr(
        "*", "date_add(DATE'2000-01-01', day) AS date")
    found = revisions.source_revisions(source, stored).selectExpr(
        "datediff(date, DATE'2000-01-01') AS day", "status", "source_value", "stored_value").collect()
    assert sorted(map(tuple, found)) == [
        (3, "changed", None, 1.0), (4, "changed", 2.0, None), (5, "new", 3.0, None), (6, "gone", None, 7.0)]
