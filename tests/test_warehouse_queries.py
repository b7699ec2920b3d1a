"""Every warehouse query against its DuckDB statement, on two data sets.

``sf0.01`` is a regular sample; ``odd`` holds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from climaframe import jobs
from climaframe.operators import quality
from tests.compare import assert_matches_sql
from tests.conftest import data_root


def test_validate_warehouse_writes_quarantine(spark, out_dir):
    root = os.path.join(data_root(), "odd")
    got = jobs.validate_warehouse(spark, root, quarantine_dir=f"{out_dir}/quarantine")
    assert_matches_sql(got, root, quality.VALIDATE_WAREHOUSE_SQL)
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == got.count()


def test_only_dates_with_several_ids_are_counted(spark):
    day, other = dt.date(2000, 1, 1), dt.date(2001, 1, 1)
    rows = [(1, day, 3, None, 7), (2, day, 3, 1.5, 7), (2, day, 3, 1.5, 7), (3, other, 3, None, 7), (4, day, 5, None, 8)]
    readings = spark.createDataFrame(
        rows, "sensor_reading_id long, timestamp date, int_reading int, float_reading double, sensor_id long")
    found = quality.duplicate_natural_keys(readings)
    assert [tuple(row) for row in found.collect()] == [(7, day, 2, 2, 1, 2)]
    # Counting distinct values copies every row it is given, so it must come after the choice of dates.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Expand"):]
