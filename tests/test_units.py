"""Edge cases of single operators on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from climaframe.functions.scalars import parse_double, round_half_even, strip_footnote
from climaframe.operators import series
from climaframe.plans import analyses

SERIES_SCHEMA = ("sensor_id LONG, sensor_reading_id LONG, sensor_type STRING, location_id LONG, region STRING, "
                 "country STRING, level STRING, date DATE, year INT, value DOUBLE")


def points(spark, values, sensor_id=1, start_year=2000, monthly=False, **attrs):
    rows = []
    for i, v in enumerate(values):
        if monthly:
            d = dt.date(start_year + i // 12, i % 12 + 1, 1)
        else:
            d = dt.date(start_year + i, 1, 1)
        rows.append((sensor_id, sensor_id * 1000 + i, attrs.get("sensor_type", "temperature"),
                     attrs.get("location_id", 1), attrs.get("region"), attrs.get("country", "X"),
                     "station" if attrs.get("region") else "country", d, d.year, v))
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def test_round_half_even_matches_numpy(spark):
    values = [0.0025, 0.5015, 1.0005, -2.0015, 2.5, 0.125]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 3)).collect()]
    assert got == [float(np.round(v, 3)) for v in values]
    assert got[:2] == [0.002, 0.501]


def test_parse_double_turns_markers_into_null(spark):
    df = spark.createDataFrame([("...",), ("NaN",), ("",), (" 6.5",), ("x1",), (None,)], "t STRING")
    assert [r[0] for r in df.select(parse_double(F.col("t"))).collect()] == [None, None, None, 6.5, None, None]


def test_strip_footnote(spark):
    # Made-up station labels.
    df = spark.createDataFrame([("St. Xy 2)",), ("Ab 1)",), ("Cd",), ("Ef (2)",)], "l STRING")
    assert [r[0] for r in df.select(strip_footnote(F.col("l"))).collect()] == ["St. Xy", "Ab", "Cd", "Ef ("]


def test_rolling_mean_needs_full_windows(spark):
    df = points(spark, [1.0, 2.0, None, 4.0, 5.0, 6.0], monthly=True)
    got = series.rolling_mean(df, windows=(2,), start="1900-01-01").orderBy("date").collect()
    assert [r["mean_2"] for r in got] == [None, 1.5, None, None, 4.5, 5.5]


def test_rolling_mean_is_cut_after_the_start_only(spark):
    df = points(spark, [1.0, 2.0, 3.0, 4.0], monthly=True)
    got = series.rolling_mean(df, windows=(2,), start="2000-02-01").orderBy("date").collect()
    assert [(r["date"].month, r["mean_2"]) for r in got] == [(3, 2.5), (4, 3.5)]


def test_resample_fills_empty_years(spark):
    rows = points(spark, [1.0, 3.0]).withColumn(
        "year", F.when(F.col("year") == 2001, 2002).otherwise(F.col("year")))
    got = {r["year"]: (r["mean"], r["n"]) for r in series.resample_year(rows, "mean").collect()}
    assert got == {2000: (1.0, 1), 2001: (None, 0), 2002: (3.0, 1)}
    totals = {r["year"]: r["total"] for r in series.resample_year_sum(rows.select("year", "value")).collect()}
    assert totals == {2000: 1.0, 2001: 0.0, 2002: 3.0}


def test_autocorrelation_without_mean_removal(spark):
    x = [1.0, 2.0, 3.0]
    got = {r["lag"]: r["r"] for r in series.autocorrelation(points(spark, x, monthly=True), max_lag=4).collect()}
    den = sum(v * v for v in x)
    assert got[0] == 1.0
    assert got[1] == got[-1] == pytest.approx((1 * 2 + 2 * 3) / den)
    assert got[2] == pytest.approx(3 / den)
    assert got[3] == got[4] == 0.0


def test_baseline_delta_null_first_value(spark):
    df = points(spark, [None, 2.0, 3.0], region="A")
    assert [r["delta"] for r in series.baseline_delta(df).collect()] == [None, None, None]
    df = points(spark, [1.0, 2.0, None], region="A")
    assert sorted(r["delta"] for r in series.baseline_delta(df).collect() if r["delta"] is not None) == [0.0, 1.0]


def test_latest_readings_positions(spark):
    got = series.latest_readings(points(spark, [1.0, 2.0, 3.0]), n=2).orderBy("pos").collect()
    assert [(r["pos"], r["value"]) for r in got] == [(1, 3.0), (2, 2.0)]


def test_focus_inside_top_ten_appears_twice(spark):
    totals = spark.createDataFrame([(f"C{i:02d}", float(i)) for i in range(12)], "country STRING, total DOUBLE")
    focus = totals.filter("country = 'C11'").select("total")
    got = analyses.top_k_plus_focus(totals, focus, "FOC").orderBy("rank").collect()
    assert len(got) == 11 and got[0]["country"] == "C11" and got[10]["country"] == "FOC"
    assert got[10]["total"] == got[0]["total"] == 11.0
    assert sum(r["share"] for r in got) == pytest.approx(1.0)
    assert got[0]["color"] == 1.0


def test_missing_profile_single_year_in_bin_one(spark):
    df = points(spark, [None, None]).withColumn("year", F.lit(1990))
    bins = [r for r in series.missing_profile(df).collect() if r["kind"] == "bin"]
    assert len(bins) == 50 and [r["count"] for r in bins if r["count"]] == [2]
    assert [r["bin"] for r in bins if r["count"]] == [1]


def test_old_dates_survive_parquet(spark, out_dir):
    df = spark.createDataFrame([(dt.date(1750, 1, 1),)], "d DATE")
    df.write.parquet(f"{out_dir}/d")
    assert spark.read.parquet(f"{out_dir}/d").first()[0] == dt.date(1750, 1, 1)


def test_readings_per_task_are_bounded(spark, monkeypatch):
    from climaframe.operators import facts
    monkeypatch.setattr(facts, "TASK_READINGS", 100)
    ids = spark.range(4000)
    readings = ids.selectExpr("id AS sensor_reading_id", "DATE'2000-01-01' AS timestamp", "1 AS int_reading",
                              "2.0D AS float_reading", "true AS bool_reading", "id % 1000 AS sensor_id")
    sensors = spark.range(1000).selectExpr("id AS sensor_id", "'co2' AS sensor_type", "id AS location_id")
    places = spark.range(1000).selectExpr("id AS location_id", "0D AS latitude", "0D AS longitude",
                                          "'a' AS region", "'b' AS country", "'c' AS alpha_3")
    found = facts.reading_facts(readings.union(readings), facts.sensor_dimension(sensors, places))
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 200


def _uneven_series(spark):
    """Three series of different lengths with null values, repeated dates and
    reading ids out of date order; rows are shuffled before use."""
    rng = np.random.default_rng(7)
    rows = []
    for sensor_id, length in ((1, 23), (2, 5), (3, 1)):
        for i in range(length):
            value = None if i % 6 == 4 else float(rng.normal(10, 3))
            date = dt.date(2000 + i // 3, 1, 1)  # three readings share each date
            rows.append((sensor_id, sensor_id * 1000 + (length - i) * 7 % 101, "temperature", 1, None, "X",
                         "country", date, date.year, value))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SERIES_SCHEMA).repartition(5)


def _ordered(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["sensor_id"], r["date"], r["sensor_reading_id"])):
        out.setdefault(r["sensor_id"], []).append(r)
    return out


def test_series_positions_count_each_series_from_zero(spark):
    df = _uneven_series(spark)
    got = series.series_positions(df).select("sensor_id", "sensor_reading_id", "date", "pos")
    for rows in _ordered(got).values():
        assert [r["pos"] for r in rows] == list(range(len(rows)))


@pytest.mark.parametrize("block_rows", [4, 11, 1 << 20, None])
def test_blocked_rolling_mean_matches_direct(spark, block_rows):
    df = _uneven_series(spark)
    got = _ordered(series.rolling_mean(df, windows=(3, 2), start="1900-01-01", block_rows=block_rows))
    for rows in _ordered(df).values():
        values = [r["value"] for r in rows]
        result = got[rows[0]["sensor_id"]]
        for n in (3, 2):
            expected = []
            for i in range(len(values)):
                frame = values[max(0, i - n + 1):i + 1]
                full = len(frame) == n and all(v is not None for v in frame)
                expected.append(sum(frame) / n if full else None)
            assert [r[f"mean_{n}"] for r in result] == pytest.approx(expected, nan_ok=True)


@pytest.mark.parametrize("block_rows", [4, 11, 1 << 20, None])
def test_blocked_autocorrelation_matches_direct(spark, block_rows):
    df = _uneven_series(spark)
    got = {(r["sensor_id"], r["lag"]): r["r"]
           for r in series.autocorrelation(df, max_lag=3, block_rows=block_rows).collect()}
    for sensor_id, rows in _ordered(df).items():
        x = np.array([r["value"] for r in rows if r["value"] is not None])
        denominator = float(np.sum(x * x))
        for lag in range(-3, 4):
            k = abs(lag)
            expected = float(np.sum(x[:len(x) - k] * x[k:])) / denominator if k < len(x) else 0.0
            assert got[(sensor_id, lag)] == pytest.approx(expected)


def test_blocks_need_a_halo_shorter_than_a_block(spark):
    df = series.series_positions(_uneven_series(spark))
    with pytest.raises(ValueError):
        series.in_blocks(df, before=4, after=0, block_rows=4)
