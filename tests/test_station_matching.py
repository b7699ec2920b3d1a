"""Proposed lookup entries, grouped climates and refreshed country series against plain versions."""

from __future__ import annotations

import os
import random
import re
import uuid

import numpy as np
import pytest

from climaframe import jobs
from climaframe.plans import revisions, stations, warehouse
from climaframe.tables import TableSet
from tests.compare import assert_matches_sql
from tests.conftest import data_root
from tests.test_trends_and_stations import series


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_groups(rows: list[tuple], k: int, rounds: int) -> dict:
    """Cluster and distance of each station, by a plain loop that watches the stations."""
    own: dict = {}
    for s, _, year, value in rows:
        if value is not None:
            own.setdefault(s, {})[year] = value
    own = {s: {y: v - np.mean(list(values.values())) for y, v in values.items()} for s, values in own.items()}
    centres = [dict(own[s]) for s in sorted(own, key=lambda s: (-len(own[s]), s))[:k]]
    joined: dict = {}
    for _ in range(rounds):
        before, joined = joined, {}
        for s, values in own.items():
            shared = [(np.mean([(values[y] - c[y]) ** 2 for y in values if y in c]), at)
                      for at, c in enumerate(centres, 1) if values.keys() & c.keys()]
            joined[s] = min(shared) if shared else (None, None)
        if {s: c for s, (_, c) in joined.items()} == {s: c for s, (_, c) in before.items()}:
            break
        for at in range(len(centres)):
            members = [own[s] for s, (_, c) in joined.items() if c == at + 1]
            if members:
                centres[at] = {y: np.mean([m[y] for m in members if y in m]) for y in set().union(*members)}
    return joined


@pytest.mark.parametrize("rounds", [1, 2, 20])
def test_groups_equal_a_plain_loop(spark, rounds):
    dice = np.random.default_rng(3)
    shapes = dice.normal(size=(3, 40))
    rows = [(s, "a", 1950 + y, float(s + shapes[s % 3][y] + dice.normal(0, 0.3)))
            for s in range(45) for y in range(40) if dice.random() > 0.3]
    rows += [(100, "a", 1800, 1.0), (101, "a", 1960, None)]
    wanted = plain_groups(rows, 4, rounds)
    found = {r["location_id"]: r for r in stations.similar_climates(series(spark, rows), 4, rounds).collect()}
    assert found.keys() == wanted.keys() and 101 not in found
    for s, (distance, cluster) in wanted.items():
        assert found[s]["cluster"] == cluster
        assert found[s]["distance"] == (None if distance is None else pytest.approx(distance, abs=1e-9))
    assert found[100]["cluster"] is None
    assert stations.similar_climates(series(spark, [])).count() == 0


def test_stations_stay_in_place_while_they_are_grouped(spark, capsys):
    rows = [(s, "a", 1950 + y, float(s * y % 7)) for s in range(9) for y in range(12)]
    stations.similar_climates(series(spark, rows), 2, 3).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Exchange" not in plan


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_refreshed_series_match_sql_and_stay(spark, dataset):
    root = os.path.join(data_root(), dataset)
    t, db = TableSet(spark, root), f"refresh_{uuid.uuid4().hex[:8]}"
    wh = warehouse.create_tables(spark, db)
    for name in ["locations", "sensors", "sensor_readings"]:
        wh.append(name, t[name])
    refreshed = jobs.refresh_country_series(spark, root, db)
    assert_matches_sql(refreshed, root, revisions.REFRESH_COUNTRY_SERIES_SQL)
    changed = refreshed.where("status = 'changed'").count()
    noted = wh.table("replaced_readings")
    assert changed > 0 and noted.count() == changed
    given = t.readings.selectExpr("sensor_reading_id", "float_reading AS given").distinct()
    assert noted.join(given, "sensor_reading_id").where("replaced <=> given").count() == changed
    stored = wh.table("sensor_readings").count()
    assert jobs.refresh_country_series(spark, root, db).where("status <> 'kept'").count() == 0
    assert wh.table("sensor_readings").count() == stored and wh.table("replaced_readings").count() == changed
